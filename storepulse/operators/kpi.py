"""Store KPIs, their targets and composite scores.

Every window in this module runs on store-period rows (one per store and
week) or store rows, never on raw tickets: the feed is aggregated first, so
partitions are bounded by the number of stores in a format or the number of
weeks in the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio, week_start
from ..functions.exprs import money_sum
from .base import COMPLETED, item_sales, latest_tickets, store_tickets
from .sales import per_sqm, store_productivity
from .stock import availability, gap_rows, store_lost_gmv

PERIODS = {
    "day": lambda d: d,
    "week": week_start,
    "month": lambda d: F.trunc(d, "month"),
}


def store_period_kpis(tickets: DataFrame, shops: DataFrame, grain: str = "week") -> DataFrame:
    """GMV, tickets, GMV/m2, tickets/m2 and average ticket per store and period.

    ``grain`` is 'day', 'week' (Sunday weeks, the default) or 'month'; the
    period column keeps the name ``week_start`` for the weekly grain and is
    ``period_start`` otherwise.
    """
    period_col = "week_start" if grain == "week" else "period_start"
    stores = shops.select("store_id", "format", "size_sqm")
    return (
        store_tickets(tickets, stores)
        .groupBy("store_id", "format", "size_sqm", PERIODS[grain](F.col("sale_date")).alias(period_col))
        .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
        .withColumn("gmv_per_sqm", per_sqm("gmv"))
        .withColumn("tickets_per_sqm", per_sqm("tickets"))
        .withColumn("avg_ticket", ratio("gmv", "tickets"))
        .select("store_id", "format", period_col, "gmv", "tickets", "gmv_per_sqm", "tickets_per_sqm",
                "avg_ticket")
    )


def store_target_bands(kpis: DataFrame) -> DataFrame:
    """Position of each store-week GMV/m2 against P25/P50/P75 of its format that week."""
    cell = Window.partitionBy("format", "week_start")
    x = F.col("gmv_per_sqm")
    return (
        kpis.select("store_id", "format", "week_start", "gmv_per_sqm")
        .withColumn("p25", F.percentile(x, 0.25).over(cell))
        .withColumn("p50", F.percentile(x, 0.50).over(cell))
        .withColumn("p75", F.percentile(x, 0.75).over(cell))
        .withColumn("band",
                    F.when(x.isNull(), F.lit(None).cast("string"))
                    .when(x < F.col("p25"), "BELOW_P25")
                    .when(x < F.col("p50"), "P25_P50")
                    .when(x < F.col("p75"), "P50_P75")
                    .otherwise("AT_OR_ABOVE_P75"))
    )


def _week_index(c: str = "week_start") -> Column:
    return F.floor(F.unix_date(F.col(c)) / 7).cast("int")


def sustained_bands(bands: DataFrame, low_weeks: int = 2, high_weeks: int = 4) -> DataFrame:
    """Runs of consecutive weeks below P25 (alerts) or at/above P75 (recognitions).

    Gaps and islands: within one store and band, consecutive calendar weeks
    share ``week_index - row_number``; a missing week or another band breaks it.
    """
    kinds = {"BELOW_P25": ("LOW_2W", low_weeks), "AT_OR_ABOVE_P75": ("HIGH_4W", high_weeks)}
    kind = F.when(F.col("band") == "BELOW_P25", "LOW_2W").when(F.col("band") == "AT_OR_ABOVE_P75", "HIGH_4W")
    min_len = F.when(F.col("kind") == "LOW_2W", low_weeks).otherwise(high_weeks)
    w = Window.partitionBy("store_id", "kind").orderBy("week_start")
    return (
        bands.filter(F.col("band").isin(*kinds))
        .withColumn("kind", kind)
        .withColumn("island", _week_index() - F.row_number().over(w))
        .groupBy("store_id", "kind", "island")
        .agg(F.min("week_start").alias("run_start"), F.max("week_start").alias("run_end"),
             F.count(F.lit(1)).cast("int").alias("weeks"))
        .filter(F.col("weeks") >= min_len)
        .select("store_id", "kind", "run_start", "run_end", "weeks")
    )


def ticket_vs_moving_avg(kpis: DataFrame, weeks: int = 8, drop: float = 0.05) -> DataFrame:
    """Store-weeks whose average ticket is more than ``drop`` below the mean of the prior ``weeks`` weeks.

    A range frame over the week index skips missing weeks instead of
    counting rows, and excludes the current week.
    """
    prior = Window.partitionBy("store_id").orderBy(_week_index()).rangeBetween(-weeks, -1)
    return (
        kpis.select("store_id", "week_start", "avg_ticket")
        .withColumn("ma8", F.avg("avg_ticket").over(prior))
        .filter(F.col("ma8").isNotNull() & (F.col("avg_ticket") < F.lit(1 - drop) * F.col("ma8")))
        .withColumn("drop_pct", F.col("avg_ticket") / F.col("ma8") - 1)
    )


def store_totals(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Per store with sales over all kept COMPLETED tickets: GMV, tickets and per-m2 measures."""
    stores = shops.select("store_id", "format", "country", "size_sqm")
    return (
        store_tickets(tickets, stores)
        .groupBy("store_id", "format", "country", "size_sqm")
        .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
        .withColumn("gmv_per_sqm", per_sqm("gmv"))
        .withColumn("tickets_per_sqm", per_sqm("tickets"))
        .withColumn("avg_ticket", ratio("gmv", "tickets"))
    )


def _percent_rank(x: str, w: Window) -> Column:
    """(rank ascending - 1) / (stores - 1) within the window; null input gives null."""
    return F.when(F.col(x).isNull(), F.lit(None).cast("double")).otherwise(
        F.percent_rank().over(w.orderBy(F.col(x).asc_nulls_last())))


def productivity_index(tickets: DataFrame, shops: DataFrame,
                       weights: tuple[float, float, float] = (0.50, 0.30, 0.20)) -> DataFrame:
    """Composite of percentile ranks within format: GMV/m2, tickets/m2 and average ticket."""
    fmt = Window.partitionBy("format")
    w1, w2, w3 = weights
    index = (F.lit(w1) * _percent_rank("gmv_per_sqm", fmt) + F.lit(w2) * _percent_rank("tickets_per_sqm", fmt)
             + F.lit(w3) * _percent_rank("avg_ticket", fmt))
    return (
        store_totals(tickets, shops)
        .withColumn("index", index)
        .withColumn("level",
                    F.when(F.col("index").isNull(), F.lit(None).cast("string"))
                    .when(F.col("index") >= 0.75, "HIGH")
                    .when(F.col("index") >= 0.60, "TARGET")
                    .when(F.col("index") < 0.25, "LOW")
                    .otherwise("MID"))
        .select("store_id", "format", "index", "level")
    )


def store_line_margin(sales: DataFrame) -> DataFrame:
    """Per store: line GMV, and margin, cost and GMV over lines with a known cost."""
    known = F.col("cost").isNotNull()
    return sales.groupBy("store_id").agg(
        money_sum("gmv").alias("line_gmv"),
        money_sum(F.when(known, F.col("gmv"))).alias("costed_gmv"),
        money_sum(F.when(known, F.col("cost_total"))).alias("line_cost"))


def north_star(tickets, lines, shops, products, gaps: DataFrame | None = None) -> DataFrame:
    """GMV per m2 x margin rate x availability per store with sales.

    Availability = 1 - lost / (line GMV + lost), lost being the estimated lost
    GMV of the store's stock gaps.
    """
    sales = item_sales(tickets, lines, products, ("store_id", "sale_date"), shops)
    gaps = gaps if gaps is not None else gap_rows(sales)
    lost = store_lost_gmv(gaps).select("store_id", "lost_gmv")
    margin = store_line_margin(sales)
    return (
        store_totals(tickets, shops)
        .join(margin, "store_id", "left")
        .join(lost, "store_id", "left")
        .withColumn("lost", F.coalesce("lost_gmv", F.lit(0.0)))
        .withColumn("margin_rate", ratio(F.col("costed_gmv") - F.col("line_cost"), "costed_gmv"))
        .withColumn("availability", availability(F.col("line_gmv"), F.col("lost")))
        .withColumn("north_star", F.col("gmv_per_sqm") * F.col("margin_rate") * F.col("availability"))
        .select("store_id", "gmv_per_sqm", "margin_rate", "availability", "north_star")
    )


def north_star_indexed(tickets, lines, shops, products, target_margin: float = 0.25,
                       gaps: DataFrame | None = None) -> DataFrame:
    """Normalised north-star index per store.

    Four factors, each in [0, 1]:

    * productivity: percentile rank of GMV/m2 within the store's format;
    * margin index: margin rate over the target margin, capped at 1;
    * availability: 1 - lost / potential GMV (from stock gaps);
    * experience: share of the store's final tickets that completed (not
      cancelled, voided or returned), a proxy while no survey data exists.

    ``index`` is their product; null when any factor is unknown.
    """
    base = north_star(tickets, lines, shops, products, gaps)
    fmt = Window.partitionBy("format")
    totals = store_totals(tickets, shops).select("store_id", "format")
    outcome = (latest_tickets(tickets)
               .groupBy("store_id")
               .agg(ratio(F.count(F.when(F.col("status") == COMPLETED, F.lit(1))), F.count(F.lit(1)))
                    .alias("experience")))
    return (
        base.join(totals, "store_id").join(outcome, "store_id", "left")
        .withColumn("productivity", _percent_rank("gmv_per_sqm", fmt))
        .withColumn("margin_index", F.least(F.lit(1.0), F.col("margin_rate") / F.lit(target_margin)))
        .withColumn("index", F.col("productivity") * F.col("margin_index") * F.col("availability")
                    * F.col("experience"))
        .select("store_id", "format", "productivity", "margin_index", "availability", "experience", "index")
    )


def store_diagnosis(tickets, lines, shops, products, months: int = 3) -> DataFrame:
    """First failing cause, in a fixed order, for stores below their cell's P25 of GMV/m2.

    Causes: TRAFFIC (tickets/m2 below the cell median), TICKET_MIX (average
    ticket below median), STOCK_GAPS (lost GMV of gaps starting in the window
    above median), GMROI (line margin / cost below 1), else UNEXPLAINED.  The
    cell is (country, format) and the window the last ``months`` months, as in
    the productivity ranking.
    """
    prod = store_productivity(tickets, shops, months=months)
    end = latest_tickets(tickets).agg(F.max("sale_date")).scalar()
    start = F.date_add(F.add_months(end, -months), 1)
    sales = item_sales(tickets, lines, products, ("store_id", "sale_date"), shops)
    window_sales = sales.filter(F.col("sale_date").between(start, end))
    lost = (gap_rows(sales).filter(F.col("gap_start").between(start, end))
            .groupBy("store_id").agg(F.sum("lost_gmv").alias("lost_gmv")))
    margin = store_line_margin(window_sales).withColumn(
        "store_gmroi", ratio(F.col("costed_gmv") - F.col("line_cost"), "line_cost"))
    cell = Window.partitionBy("country", "format")
    med = {c: F.percentile(c, 0.5).over(cell) for c in ("tickets_per_sqm", "avg_ticket", "lost")}
    scored = (
        prod.join(lost, "store_id", "left").join(margin.select("store_id", "store_gmroi"), "store_id", "left")
        .withColumn("lost", F.coalesce("lost_gmv", F.lit(0.0)))
        .withColumn("m_traffic", med["tickets_per_sqm"])
        .withColumn("m_ticket", med["avg_ticket"])
        .withColumn("m_lost", med["lost"])
    )
    cause = (F.when(F.col("tickets_per_sqm") < F.col("m_traffic"), "TRAFFIC")
             .when(F.col("avg_ticket") < F.col("m_ticket"), "TICKET_MIX")
             .when(F.col("lost") > F.col("m_lost"), "STOCK_GAPS")
             .when(F.col("store_gmroi") < 1, "GMROI")
             .otherwise("UNEXPLAINED"))
    return (scored.filter(F.col("flag") == "BAJO_RENDIMIENTO")
            .select("store_id", "country", "format", cause.alias("cause")))


__all__ = ["north_star", "north_star_indexed", "productivity_index",
           "store_diagnosis", "store_period_kpis", "store_target_bands", "sustained_bands",
           "ticket_vs_moving_avg"]
