"""Alerts for stores that fall silent during their opening hours.

Every micro-batch, whichever stores it comes from, moves the clock of the whole
chain, and all open stores are then checked against it.  So an alert is raised
while a store is still silent, and also for one that never sends anything.

Arrivals are kept as one row for each store and half hour: the first and last
arrival and the latest sale.  That is enough for silences of an hour and more, and
its size depends on stores and days only, not on the number of tickets.  Both
the arrivals and the alerts of a micro-batch are written under its number, so a
replay after a restart overwrites them with the same rows, and each alert is raised
once.  Rows must come in the order of their arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from ..operators.base import bounded_broadcast, master
from ..operators.freshness import CRITICAL_MINUTES, WARNING_MINUTES
from ..plans.tables import read_if_exists, write_partitioned
from ..session import checkpoint_dir
from ..sources.schemas import POS_TICKETS
from .feed import _run
from .sales import open_feed

HALF_HOUR = 1800
ARRIVALS_SCHEMA = "store_id string, half_hour bigint, first_ts timestamp, last_ts timestamp, sale_ts timestamp, batch_id bigint"
ALERTS_SCHEMA = ("store_id string, calendar_date date, silent_from timestamp, last_sale_ts timestamp, event string, event_ts timestamp, "
                 "batch_id bigint")
WARNING, CRITICAL, ENDED = "WARNING", "CRITICAL", "ENDED"


def half_hour(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(ts) / HALF_HOUR)


def after(ts: str, minutes: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + minutes * 60_000_000)


def weekly_hour(half: Column) -> tuple[Column, Column]:
    """(week, hour within it) of a half hour, in weeks from Sunday; 1970-01-01 was a Thursday."""
    hours = F.floor(half / 2) + 4 * 24
    return F.floor(hours / 168), hours % 168


def arrivals_by_half_hour(tickets: DataFrame) -> DataFrame:
    return (tickets.groupBy("store_id", half_hour("ingestion_ts").alias("half_hour"))
            .agg(F.min("ingestion_ts").alias("first_ts"), F.max("ingestion_ts").alias("last_ts"), F.max("transaction_ts").alias("sale_ts")))


def silences(arrivals: DataFrame, shops: DataFrame, calendar: DataFrame, closing_after=None) -> DataFrame:
    """Silent stretches as known at the newest arrival: ``silent_from``, ``warning_ts``, ``critical_ts``, ``ended_ts``.

    Only opening hours that end after ``closing_after`` are looked at (None: all).  An opening, or the last arrival in a half
    hour, begins a stretch; the first arrival of a later half hour ends it.
    """
    arrivals = (arrivals.groupBy("store_id", "half_hour")
                .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("sale_ts").alias("sale_ts")))
    start, now = arrivals.agg(F.min("first_ts"), F.max("last_ts")).first()
    hours = (calendar.where("closes_at > opens_at").join(master(shops.select("store_id"), "shops"), "store_id", "left_semi")
             .select("store_id", "calendar_date", F.greatest("opens_at", F.lit(start)).alias("opens"), F.least("closes_at", F.lit(now)).alias("closes"))
             .where("closes > opens"))
    if closing_after is not None:
        hours = hours.where(F.col("closes") > F.lit(closing_after))

    # Latest sale that the store had sent by each arrival and each opening.
    moments = (arrivals.select("store_id", "half_hour", "first_ts", "last_ts", "sale_ts", F.lit(None).cast("date").alias("opening"))
               .unionByName(hours.select("store_id", half_hour("opens").alias("half_hour"), F.col("calendar_date").alias("opening")),
                            allowMissingColumns=True))
    so_far = Window.partitionBy("store_id").orderBy("half_hour", F.asc_nulls_first("opening")).rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("last_sale_ts", F.max("sale_ts").over(so_far))
    opened = (moments.where("opening is not null").select("store_id", F.col("opening").alias("calendar_date"), "last_sale_ts")
              .join(hours, ["store_id", "calendar_date"]).withColumn("silent_from", F.col("opens")))

    inside = lambda ts: (F.col(ts) > F.col("opens")) & (F.col(ts) < F.col("closes"))
    days = F.explode(F.sequence(utc_date("opens"), utc_date("closes"))).alias("day")
    sent = (moments.where("opening is null").withColumn("day", utc_date("first_ts")).join(hours.select("*", days), ["store_id", "day"])
            .select("store_id", "calendar_date", "last_sale_ts", "opens", "closes",
                    F.when(inside("last_ts"), F.col("last_ts")).when(inside("first_ts"), F.col("first_ts")).alias("silent_from"),
                    F.when(inside("first_ts"), F.col("first_ts")).when(inside("last_ts"), F.col("last_ts")).alias("sent_ts"))
            .where("silent_from is not null"))
    following = F.lead("sent_ts").over(Window.partitionBy("store_id", "calendar_date").orderBy("silent_from"))
    stretches = (opened.unionByName(sent, allowMissingColumns=True).withColumn("ended_ts", following)
                 .withColumn("until", F.coalesce("ended_ts", "closes")).withColumn("warning_ts", after("silent_from", WARNING_MINUTES))
                 .withColumn("critical_ts", after("silent_from", CRITICAL_MINUTES)).where("until >= warning_ts"))

    week, hour = weekly_hour(F.col("half_hour"))
    usual = arrivals.groupBy("store_id", hour.alias("hour")).agg(F.min(week).alias("first_week"))
    week, hour = weekly_hour(half_hour("critical_ts"))
    critical = (F.col("until") >= F.col("critical_ts")) & (F.col("first_week") < F.col("week"))
    return (stretches.withColumns({"week": week, "hour": hour}).join(usual, ["store_id", "hour"], "left")
            .select("store_id", "calendar_date", "last_sale_ts", "silent_from", "warning_ts",
                    F.when(critical, F.col("critical_ts")).alias("critical_ts"), "ended_ts"))


def watch_stores(spark: SparkSession, tickets_path: str, shops: DataFrame, calendar: DataFrame, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Reads the arrivals that are new since the last run with the same ``folder``, and returns all alerts raised so far.

    ``folder`` gets the ``alerts``, one row for each warning, critical alert and end of a silence, by micro-batch.
    """
    checkpoint_dir(spark)

    def check(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(arrivals_by_half_hour(batch).withColumn("batch_id", F.lit(batch_id)), f"{folder}/arrivals", "batch_id")
        arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{folder}/arrivals").where(F.col("batch_id") <= batch_id)
        before = arrivals.where(F.col("batch_id") < batch_id).agg(F.max("last_ts")).first()[0]
        now = arrivals.agg(F.max("last_ts")).first()[0]
        if now is None:
            return
        events = F.explode(F.array(*[F.struct(F.lit(name).alias("event"), F.col(column).alias("event_ts")) for name, column in
                                     ((WARNING, "warning_ts"), (CRITICAL, "critical_ts"), (ENDED, "ended_ts"))])).alias("e")
        new = F.col("event_ts") <= F.lit(now)
        new = new if before is None else new & (F.col("event_ts") > F.lit(before))
        raised = (silences(arrivals, shops, calendar, before).select("store_id", "calendar_date", "silent_from", "last_sale_ts", events)
                  .select("store_id", "calendar_date", "silent_from", "last_sale_ts", "e.*").where(new))
        write_partitioned(raised.withColumn("batch_id", F.lit(batch_id)), f"{folder}/alerts", "batch_id")

    _run(open_feed(spark, tickets_path, POS_TICKETS, files_per_batch).writeStream.foreachBatch(check), f"{folder}/checkpoint")
    alerts = read_if_exists(spark, f"{folder}/alerts", ALERTS_SCHEMA)
    return current_alerts(spark.createDataFrame([], ALERTS_SCHEMA) if alerts is None else alerts, shops)


def current_alerts(alerts: DataFrame, shops: DataFrame) -> DataFrame:
    """One row for each silence, with the times of its events so far."""
    at = lambda event: F.max(F.when(F.col("event") == event, F.col("event_ts")))
    return (alerts.groupBy("store_id", "calendar_date", "silent_from")
            .agg(F.max("last_sale_ts").alias("last_sale_ts"), at(WARNING).alias("warning_ts"), at(CRITICAL).alias("critical_ts"),
                 at(ENDED).alias("ended_ts"))
            .join(bounded_broadcast(shops.select("store_id", "country", "region"), 100_000), "store_id")
            .select("store_id", "calendar_date", "country", "region", "last_sale_ts", "silent_from", "warning_ts", "critical_ts", "ended_ts"))
