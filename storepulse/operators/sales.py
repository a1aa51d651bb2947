"""Store and format sales analyses: comparable sales, floor productivity,
weekly seasonality and category Pareto.

All money is summed exactly as decimals; ratios are taken in double at the
end.  Windows run only after aggregation to store or week grain, so their
partitions stay small whatever the size of the feed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_sum, ratio, week_start
from ..functions.exprs import exact_mean, money_sum_over
from .base import COMPLETED, latest_tickets, master, sales_lines, store_tickets


def store_day_sales(tickets: DataFrame) -> DataFrame:
    """Kept tickets reduced to one row per store and UTC day, over every final status.

    ``gmv`` and ``tickets`` count only COMPLETED tickets; days that only saw
    other statuses stay as rows, so the latest day over all statuses can be
    read from this small frame.  Both readers of a query share one plan, whose shuffle Spark reuses.
    """
    done = F.col("status") == COMPLETED
    return (
        latest_tickets(tickets)
        .groupBy("store_id", "sale_date")
        .agg(money_sum(F.when(done, F.col("total_amount"))).alias("gmv"),
             F.count(F.when(done, F.col("transaction_id"))).alias("tickets"))
    )


def _anchor(daily: DataFrame, anchor) -> Column:
    """Latest UTC sale day over tickets of any status, or the caller's date."""
    if anchor is not None:
        return F.lit(anchor).cast("date")
    return daily.agg(F.max("sale_date")).scalar()


def per_sqm(value: str | Column, size: str = "size_sqm") -> Column:
    """value / floor size; null when the size is 0 or unknown."""
    return ratio(value, F.col(size))


def comp_sales(tickets: DataFrame, shops: DataFrame, min_age_months: int = 13,
               anchor=None) -> DataFrame:
    """Like-for-like year-to-date ticket GMV per comparable store.

    Current period: 1 January of the anchor's year through the anchor (the
    latest sale day over all statuses, unless given).  Prior period: the same
    dates one year earlier (29 February maps to 28 February).  A store is
    comparable when it opened at least ``min_age_months`` before the current
    period starts and sold in both periods.
    """
    daily = store_day_sales(tickets)
    end = _anchor(daily, anchor)
    start = F.trunc(end, "year")
    prior_start, prior_end = F.add_months(start, -12), F.add_months(end, -12)
    in_current = F.col("sale_date").between(start, end)
    in_prior = F.col("sale_date").between(prior_start, prior_end)
    per_store = (
        daily.filter(in_current | in_prior)
        .groupBy("store_id")
        .agg(money_sum(F.when(in_current, F.col("gmv"))).alias("store_gmv_current"),
             money_sum(F.when(in_prior, F.col("gmv"))).alias("store_gmv_prior"))
    )
    stores = master(shops.select("store_id", "store_name", "country", "format", "opening_date"),
                    "shops")
    cell = Window.partitionBy("country", "format")
    return (
        per_store.join(stores, "store_id")
        .filter(F.col("opening_date").isNotNull()
                & (F.col("opening_date") <= F.add_months(start, -min_age_months))
                & (F.col("store_gmv_current") > 0) & (F.col("store_gmv_prior") > 0))
        .withColumn("store_growth",
                    ratio(F.col("store_gmv_current") - F.col("store_gmv_prior"), "store_gmv_prior"))
        .withColumn("format_gmv_current", money_sum_over("store_gmv_current", cell))
        .withColumn("format_gmv_prior", money_sum_over("store_gmv_prior", cell))
        .withColumn("format_growth",
                    ratio(F.col("format_gmv_current") - F.col("format_gmv_prior"), "format_gmv_prior"))
        .withColumn("growth_rank", F.rank().over(cell.orderBy(F.col("store_growth").desc_nulls_last())))
        .select("country", "format", "format_gmv_current", "format_gmv_prior", "format_growth",
                "store_id", "store_name", "store_gmv_current", "store_gmv_prior", "store_growth",
                "growth_rank")
    )


def store_productivity(tickets: DataFrame, shops: DataFrame, months: int = 3, quantile: float = 0.25,
                       anchor=None) -> DataFrame:
    """Last-``months`` GMV and tickets per m2, ranked and flagged within (country, format)."""
    daily = store_day_sales(tickets)
    end = _anchor(daily, anchor)
    start = F.date_add(F.add_months(end, -months), 1)
    per_store = (
        daily.filter(F.col("sale_date").between(start, end) & (F.col("tickets") > 0))
        .groupBy("store_id")
        .agg(money_sum("gmv").alias("gmv"), F.sum("tickets").alias("tickets"))
    )
    stores = master(shops.select("store_id", "store_name", "country", "format", "size_sqm"), "shops")
    cell = Window.partitionBy("country", "format")
    return (
        per_store.join(stores, "store_id")
        .withColumn("gmv_per_sqm", per_sqm("gmv"))
        .withColumn("tickets_per_sqm", per_sqm("tickets"))
        .withColumn("avg_ticket", ratio("gmv", "tickets"))
        .withColumn("rank", F.rank().over(cell.orderBy(F.col("gmv_per_sqm").desc_nulls_last())))
        .withColumn("p25_gmv_per_sqm", F.percentile("gmv_per_sqm", quantile).over(cell))
        .withColumn("flag", F.when(F.col("gmv_per_sqm") < F.col("p25_gmv_per_sqm"), "BAJO_RENDIMIENTO")
                    .otherwise("NORMAL"))
        .select("country", "format", "store_id", "store_name", "size_sqm", "gmv", "gmv_per_sqm",
                "tickets", "tickets_per_sqm", "avg_ticket", "rank", "p25_gmv_per_sqm", "flag")
    )


def weekly_gmv_by_format(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Ticket GMV and ticket count per store format and Sunday week (edge weeks kept)."""
    return (
        store_tickets(tickets, shops.select("store_id", "format"))
        .groupBy("format", week_start("sale_date").alias("week_start"))
        .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
    )


def seasonality_sensitivity(weekly: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of weekly GMV per format."""
    return (
        weekly.groupBy("format")
        .agg(F.count(F.lit(1)).alias("weeks"),
             exact_mean("gmv").alias("mean_weekly_gmv"),
             F.stddev_samp(F.col("gmv").cast("double")).alias("sd_weekly_gmv"))
        .withColumn("cv", ratio("sd_weekly_gmv", "mean_weekly_gmv"))
    )


def wow_peaks_drops(weekly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest week-over-week rises and falls of total chain GMV.

    Change is taken against the previous *observed* week.  The global window
    runs on one row per week, a series whose length is bounded by the calendar.
    """
    chain = weekly.groupBy("week_start").agg(money_sum("gmv").alias("gmv"))
    by_week = Window.orderBy("week_start")
    changes = (
        chain.withColumn("prev", F.lag("gmv").over(by_week))
        .withColumn("change", (F.col("gmv") - F.col("prev")).cast("decimal(38,2)"))
        .withColumn("change_pct", ratio("change", "prev"))
        .filter(F.col("change").isNotNull())
    )
    peaks = changes.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("change").desc(), F.col("week_start").asc()))).withColumn("kind", F.lit("PEAK"))
    drops = changes.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("change").asc(), F.col("week_start").asc()))).withColumn("kind", F.lit("DROP"))
    cols = ["kind", "rank", "week_start", "gmv", "change", "change_pct"]
    return peaks.filter(F.col("rank") <= k).select(*cols).unionByName(
        drops.filter(F.col("rank") <= k).select(*cols))


def seasonality_report(weekly: DataFrame, k: int = 3) -> DataFrame:
    """Format sensitivity and chain peaks/drops as one sectioned report table."""
    sens = seasonality_sensitivity(weekly).select(
        F.lit("SENSITIVITY").alias("section"), F.col("format").alias("dimension"),
        F.lit(None).cast("date").alias("week_start"),
        F.col("mean_weekly_gmv").alias("metric_1"), F.col("cv").alias("metric_2"))
    moves = wow_peaks_drops(weekly, k).select(
        F.col("kind").alias("section"), F.lit("TOTAL").alias("dimension"), "week_start",
        F.col("change").cast("double").alias("metric_1"), F.col("change_pct").alias("metric_2"))
    return sens.unionByName(moves)


def category_gmv_by_format(lines: DataFrame) -> DataFrame:
    return lines.groupBy("format", "category").agg(money_sum("gmv").alias("gmv"))


def pareto_categories(sales: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Per format, the categories that together reach ``cutoff`` of line GMV.

    Categories are ordered by GMV descending then name, accumulated one row
    at a time (ties never merge), and the row that crosses the cut-off is kept.
    """
    fmt = Window.partitionBy("format")
    ordered = fmt.orderBy(F.col("gmv").desc(), F.col("category").asc())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        category_gmv_by_format(sales)
        .withColumn("position", F.row_number().over(ordered))
        .withColumn("cum_gmv", money_sum_over("gmv", running))
        .withColumn("total_gmv", money_sum_over("gmv", fmt))
        .withColumn("cum_pct", ratio("cum_gmv", "total_gmv"))
        .withColumn("prev_pct", F.lag("cum_pct", 1, 0.0).over(ordered))
        .filter(F.col("prev_pct") < cutoff)
        .select("format", "category", "position", "gmv", "cum_gmv", "total_gmv", "cum_pct")
    )


def pareto_from_tables(tickets, lines, shops, products, cutoff: float = 0.8, sold: DataFrame | None = None) -> DataFrame:
    return pareto_categories(sales_lines(tickets, lines, shops, products, sold), cutoff)
