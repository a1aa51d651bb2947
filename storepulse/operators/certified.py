"""The certified store ranking: quality rules carried out before the figures are published.

Invalid tickets and lines are left out, tickets that don't match their lines
take the lines' value, and stores without data on a day they were open are
marked instead of ranked.  ``remediation`` lists every row concerned with the
rule it breaks and what was done, so that someone can mend the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import money, money_sum
from .base import COMPLETED, kept_lines, latest_tickets, line_gmv, master
from .sales import per_sqm

TOLERANCE = 0.01
KNOWN_STATUS = (COMPLETED, "CANCELLED", "VOIDED", "RETURNED")
EXCLUDED, REVALUED = "EXCLUDED", "REVALUED"


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks."""
    return F.filter(F.array(*[F.when(broken, name) for name, broken in rules.items()]), lambda x: x.isNotNull())


def judged_tickets(tickets: DataFrame, lines: DataFrame, shops: DataFrame) -> DataFrame:
    """The newest row of every ticket with the rules it breaks, the value of its valid lines, and its certified ``value``."""
    valued = (judged_lines(lines).where(F.size("broken") == 0).groupBy("transaction_id").agg(money_sum(line_gmv()).alias("lines_value")))
    known = master(shops.select("store_id", F.lit(True).alias("known")), "shops")
    differs = F.abs(F.col("total_amount") - F.col("lines_value")) > F.lit(TOLERANCE)
    return (latest_tickets(tickets).select("transaction_id", "store_id", "sale_date", "status", "total_amount")
            .join(valued, "transaction_id", "left").join(known, "store_id", "left")
            .withColumn("broken", broken_rules({"STATUS_UNKNOWN": ~F.col("status").isin(*KNOWN_STATUS),
                                                "STORE_NOT_IN_SHOPS": F.col("known").isNull(),
                                                "TOTAL_NOT_POSITIVE": F.col("total_amount") <= 0}))
            .withColumn("revalued", F.coalesce(differs, F.lit(False)))
            .withColumn("value", money(F.when(F.col("revalued"), F.col("lines_value")).otherwise(F.col("total_amount")))))


def judged_lines(lines: DataFrame) -> DataFrame:
    return kept_lines(lines).withColumn("broken", broken_rules({"QUANTITY_NOT_POSITIVE": F.col("quantity") <= 0, "PRICE_NEGATIVE": F.col("unit_price") < 0}))


def valid_tickets(judged: DataFrame) -> DataFrame:
    return judged.where((F.size("broken") == 0) & (F.col("status") == COMPLETED))


def remediation(judged: DataFrame, lines: DataFrame) -> DataFrame:
    """``(record, record_id, rule, action, value)`` for every excluded ticket and line and every revalued ticket.

    Cancelled, voided and returned tickets are no sales, but nothing is wrong with them unless they break a rule.
    """
    row = lambda record, key, rule, action, value: (F.lit(record).alias("record"), F.col(key).alias("record_id"), rule.alias("rule"),
                                                    F.lit(action).alias("action"), money(value).alias("value"))
    return (judged.select(*row("TICKET", "transaction_id", F.explode("broken"), EXCLUDED, F.col("total_amount")))
            .union(judged_lines(lines).select(*row("LINE", "transaction_item_id", F.explode("broken"), EXCLUDED, line_gmv())))
            .union(valid_tickets(judged).where("revalued").select(*row("TICKET", "transaction_id", F.lit("TICKET_MISMATCH"), REVALUED, F.col("total_amount")))))


def certified_store_ranking(judged: DataFrame, shops: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every store on every day since it opened: its certified sales and rank, or why it has none."""
    days = (valid_tickets(judged).groupBy("store_id", "sale_date").agg(money_sum("value").alias("gmv"), F.count("*").alias("tickets")))
    first, last = days.agg(F.min("sale_date")).scalar(), days.agg(F.max("sale_date")).scalar()
    since = F.greatest("opening_date", first)
    open_days = (shops.where(F.col("opening_date").isNotNull()).select("store_id", F.when(since <= last, F.sequence(since, last)).alias("days"))
                 .select("store_id", F.explode("days").alias("sale_date")))
    closed = (calendar.where("opens_at is null or closes_at is null")
              .select("store_id", F.col("calendar_date").alias("sale_date"), F.lit(True).alias("closed")).distinct())
    place = F.rank().over(Window.partitionBy("sale_date", "format").orderBy(F.desc_nulls_last("gmv_per_sqm")))
    return (open_days.join(days, ["store_id", "sale_date"], "full").join(closed, ["store_id", "sale_date"], "left")
            .join(master(shops.select("store_id", "format", "size_sqm"), "shops"), "store_id")
            .withColumn("status", F.when(F.col("tickets") > 0, "CERTIFIED").when(F.col("closed"), "CLOSED").otherwise("DATA_DELAYED"))
            .withColumn("gmv_per_sqm", per_sqm("gmv"))
            .select("sale_date", "store_id", "format", "status", money(F.coalesce("gmv", F.lit(0))).alias("gmv"),
                    F.coalesce("tickets", F.lit(0)).alias("tickets"), "gmv_per_sqm", F.when(F.col("gmv_per_sqm").isNotNull(), place).alias("rank")))
