"""Store freshness: is a store silent because data is late, or because it is closed?

The baseline is the historical ticket count per store, weekday and UTC hour.
A store that normally trades at this hour and has been silent for 90 minutes
is a WARNING; 120 minutes is CRITICAL.  Closed hours are inferred from an
empty history for that slot, an approximation while no store calendar exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date, utc_hour, week_start
from .base import kept_tickets, master

HOURS_PER_WEEK = 168
WARNING_MINUTES = 90
CRITICAL_MINUTES = 120


def _slot(ts: str = "transaction_ts") -> tuple[Column, Column]:
    return F.dayofweek(utc_date(ts)).alias("day_of_week"), utc_hour(ts).alias("hour")


def store_hourly_baseline(tickets: DataFrame) -> DataFrame:
    """Tickets per store, weekday (1 = Sunday) and UTC hour, over the store's active weeks.

    Every one of the 168 slots is listed per store: the slot grid is generated
    per store row with ``explode(sequence)``, then the observed counts are
    joined on.
    """
    kept = kept_tickets(tickets)
    dow, hour = _slot()
    counts = kept.groupBy("store_id", dow, hour).agg(F.count(F.lit(1)).alias("tickets"))
    stores = (
        kept.groupBy("store_id")
        .agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
        .withColumn("weeks", F.datediff(week_start("last_day"), week_start("first_day")) / 7 + 1)
        .select("store_id", "weeks", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot"))
        .select("store_id", "weeks", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("day_of_week"),
                (F.col("slot") % 24).cast("int").alias("hour"))
    )
    return (
        stores.join(counts, ["store_id", "day_of_week", "hour"], "left")
        .withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("long"))
        .select("store_id", "day_of_week", "hour", "tickets",
                (F.col("tickets") / F.col("weeks")).alias("mean_per_week"),
                (F.col("tickets") > 0).alias("open"))
    )


def freshness_status(last_ts: Column, minutes: Column, hist_mean: Column) -> Column:
    return (F.when(last_ts.isNull(), "NO_HISTORY")
            .when(hist_mean == 0, "CLOSED_HOUR")
            .when(minutes >= CRITICAL_MINUTES, "CRITICAL")
            .when(minutes >= WARNING_MINUTES, "WARNING")
            .otherwise("OK"))


def store_freshness(tickets: DataFrame, shops: DataFrame, now=None) -> DataFrame:
    """Minutes since the last completed sale per store at ``now``, judged against the usual trade.

    ``now`` defaults to the latest ``transaction_ts`` of the feed.  The usual
    trade is the mean number of tickets in now's weekday and hour over the
    store's complete weeks before now's week.
    """
    now_col = (F.lit(now).cast("timestamp") if now is not None
               else tickets.agg(F.max("transaction_ts")).scalar())
    now_day = utc_date(now_col)
    now_week = week_start(now_day)
    kept = kept_tickets(tickets).filter(F.col("transaction_ts") <= now_col)
    dow, hour = _slot()
    in_slot = ((dow == F.dayofweek(now_day)) & (hour == utc_hour(now_col))
               & (week_start("sale_date") < now_week))
    per_store = kept.groupBy("store_id").agg(
        F.max("transaction_ts").alias("last_sale_ts"),
        F.min("sale_date").alias("first_day"),
        F.count(F.when(in_slot, F.lit(1))).alias("slot_tickets"))
    weeks = F.datediff(F.date_sub(now_week, 7), week_start("first_day")) / 7 + 1
    minutes = F.floor((F.unix_micros(now_col) - F.unix_micros("last_sale_ts")) / 60_000_000).cast("long")
    return (
        master(shops.select("store_id"), "shops").join(per_store, "store_id", "left")
        .withColumn("minutes_silent", minutes)
        .withColumn("hist_mean", F.when(weeks > 0, F.col("slot_tickets") / weeks))
        .withColumn("status", freshness_status(F.col("last_sale_ts"), F.col("minutes_silent"),
                                               F.col("hist_mean")))
        .select("store_id", "last_sale_ts", "minutes_silent", "hist_mean", "status")
    )
