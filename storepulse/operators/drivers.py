"""Why weekly sales changed: opening hours, traffic in them, and what a ticket is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_sum, week_start
from ..functions.exprs import money
from .base import kept_tickets, master


def weekly_change_drivers(tickets: DataFrame, shops: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each format's change of GMV from week to week, split into three effects that add up to it.

    Hours change first, then tickets per open hour, then the average ticket; each takes the earlier ones at their new and
    the later ones at their old value.  Weeks that the data cover only in part, at either end, are left out.
    """
    stores = master(shops.select("store_id", "format").join(calendar.select("store_id").distinct(), "store_id", "left_semi"), "shops")
    sales = (kept_tickets(tickets).join(stores, "store_id").groupBy("format", "sale_date")
             .agg(money_sum("total_amount").alias("gmv"), F.count("*").alias("n")))
    first, last = sales.agg(F.min("sale_date")).scalar(), sales.agg(F.max("sale_date")).scalar()
    begin, end = week_start(F.date_add(first, 6)), F.date_sub(week_start(F.date_add(last, 1)), 7)
    weeks = (stores.select("format").distinct().select("format", F.when(begin <= end, F.sequence(begin, end, F.expr("interval 7 days"))).alias("weeks"))
             .select("format", F.explode("weeks").alias("week_start")))
    week = week_start("sale_date").alias("week_start")
    sold = sales.groupBy("format", week).agg(money_sum("gmv").alias("gmv"), F.sum("n").alias("n"))
    seconds = F.sum((F.unix_micros("closes_at") - F.unix_micros("opens_at")) / 1e6)
    hours = (calendar.where("closes_at > opens_at").join(stores, "store_id")
             .groupBy("format", week_start("calendar_date").alias("week_start")).agg((seconds / 3600).alias("h")))

    before = lambda c: F.lag(c).over(Window.partitionBy("format").orderBy("week_start"))
    found = (weeks.join(sold, ["format", "week_start"], "left").join(hours, ["format", "week_start"], "left")
             .select("format", "week_start", money(F.coalesce("gmv", F.lit(0))).alias("gmv"), F.nullif("n", F.lit(0)).cast("double").alias("n1"),
                     F.nullif("h", F.lit(0.0)).alias("h1"))
             .withColumns({"gmv0": before("gmv"), "n0": before("n1"), "h0": before("h1")}).where("gmv0 is not null")
             .withColumns({"r0": F.expr("n0 / h0"), "r1": F.expr("n1 / h1"), "a0": F.expr("double(gmv0) / n0"), "a1": F.expr("double(gmv) / n1")}))
    all_known = F.expr("r0 is not null and r1 is not null")
    effect = lambda name, value: F.when(all_known, F.expr(value)).alias(name)
    return found.select("format", "week_start", "gmv", money(F.col("gmv") - F.col("gmv0")).alias("change"),
                        effect("hours_effect", "(h1 - h0) * r0 * a0"), effect("traffic_effect", "h1 * (r1 - r0) * a0"),
                        effect("ticket_effect", "h1 * r1 * (a1 - a0)"))
