"""Margin and assortment analyses: GMROI per vendor and category, targets,
SKU velocity and the low-GMROI vendor review sheet.

All inputs are kept lines of kept COMPLETED tickets, summed per item before the
product catalog is joined.  Aggregations are single-level ``groupBy`` with partial aggregation;
category medians are windows over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio
from ..functions.exprs import money, money_sum
from .base import item_sales, kept_tickets, sale_span_days
from .stock import UNKNOWN_VENDOR, with_vendor_name


def _margin_aggs() -> list:
    return [money_sum("gmv").alias("gmv"), money_sum("cost_total").alias("cost")]


def gmroi_vendor_category(tickets, lines, products, vendors) -> DataFrame:
    """GMROI = margin / cost per (vendor, category) over the whole completed period."""
    days = sale_span_days(tickets)
    per_cell = (
        item_sales(tickets, lines, products)
        .groupBy("vendor_id", "category")
        .agg(*_margin_aggs(), F.count_distinct("item_id").alias("active_skus"),
             F.sum("quantity").alias("units"))
        .withColumn("margin", money(F.col("gmv") - F.col("cost")))
        .withColumn("gmroi", ratio("margin", "cost"))
        .withColumn("units_per_day", ratio("units", days))
        .withColumn("flag", F.when(F.col("gmroi") < 1, "GMROI_MENOR_1").otherwise("OK"))
    )
    return with_vendor_name(per_cell, vendors).select(
        "vendor_id", "vendor_name", "category", "gmv", "cost", "margin", "gmroi", "active_skus",
        "units_per_day", "flag")


def gmroi_targets(gmroi: DataFrame) -> DataFrame:
    """GMROI against the 1.0 floor and the median GMROI of its category."""
    p50 = F.percentile("gmroi", 0.5).over(Window.partitionBy("category"))
    below_floor = F.coalesce(F.col("gmroi") < 1, F.lit(False))
    below_median = F.coalesce(F.col("gmroi") < F.col("category_p50"), F.lit(False))
    return (
        gmroi.select("vendor_id", "category", "gmroi")
        .withColumn("category_p50", p50)
        .withColumn("below_floor", below_floor)
        .withColumn("below_median", below_median)
        .withColumn("status",
                    F.when(F.col("below_floor") & F.col("below_median"), "CRITICAL")
                    .when(F.col("below_floor"), "FLOOR")
                    .when(F.col("below_median"), "MEDIAN")
                    .otherwise("OK"))
    )


def sku_velocity(tickets, lines, products) -> DataFrame:
    """Units per day per SKU on a days-with-sale basis and a days-in-period basis."""
    days = sale_span_days(tickets)
    return (
        item_sales(tickets, lines, products, ("sale_date",))
        .groupBy("item_id", "vendor_id", "category")
        .agg(F.sum("quantity").alias("units"), F.count_distinct("sale_date").alias("sale_days"))
        .withColumn("velocity_sale_days", ratio("units", "sale_days"))
        .withColumn("velocity_period", ratio("units", days))
    )


def sku_velocity_drop(tickets, lines, products, weeks: int = 4, drop: float = 0.30) -> DataFrame:
    """SKUs whose last-week velocity fell more than ``drop`` below their prior ``weeks``-week average.

    Weeks without sales count as zero velocity, so the average is the prior
    units divided by (7 * weeks) rather than a mean over observed rows.
    """
    anchor = kept_tickets(tickets).agg(F.max("sale_date")).scalar()
    last_week = F.date_sub(anchor, F.dayofweek(anchor) - 1)
    first_week = F.date_sub(last_week, 7 * weeks)
    wk = F.col("week_start")
    per_item = (
        item_sales(tickets, lines, products, ("week_start",))
        .filter(wk.between(first_week, last_week))
        .groupBy("item_id", "category")
        .agg(F.sum(F.when(wk == last_week, F.col("quantity"))).alias("last_units"),
             F.sum(F.when(wk < last_week, F.col("quantity"))).alias("prior_units"))
        .withColumn("velocity_last_week", F.coalesce("last_units", F.lit(0)) / F.lit(7.0))
        .withColumn("avg4", F.coalesce("prior_units", F.lit(0)) / F.lit(7.0 * weeks))
        .filter(F.col("avg4") > 0)
    )
    medians = per_item.groupBy("category").agg(F.percentile("avg4", 0.5).alias("category_p50"))
    return (
        per_item.join(medians, "category").filter(F.col("velocity_last_week") < F.lit(1 - drop) * F.col("avg4"))
        .withColumn("drop_pct", F.col("velocity_last_week") / F.col("avg4") - 1)
        .select("item_id", "category", "velocity_last_week", "avg4", "drop_pct", "category_p50")
    )


def vendor_review(tickets, lines, products, vendors, gaps: DataFrame) -> DataFrame:
    """Review sheet for vendors with a GMROI below one in any category.

    ``gaps`` is the stock-gap set carrying the item's ``vendor_id``.
    """
    flagged = (gmroi_vendor_category(tickets, lines, products, vendors)
               .filter((F.col("flag") == "GMROI_MENOR_1") & F.col("vendor_id").isNotNull())
               .select("vendor_id").distinct())
    days = sale_span_days(tickets)
    promo = F.col("was_on_promo")
    q, gmv = F.col("quantity"), F.col("gmv")
    known_cost = F.col("cost").isNotNull()
    per_vendor = (
        item_sales(tickets, lines, products, ("was_on_promo",))
        .filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.sum(F.when(known_cost, F.col("cost_total"))).alias("cost_sum"),
             F.sum(F.when(known_cost, q)).alias("cost_units"),
             F.sum(gmv).alias("gmv"), F.sum(q).alias("units"),
             F.sum(F.when(promo, gmv)).alias("promo_gmv"), F.sum(F.when(promo, q)).alias("promo_units"),
             F.sum(F.when(~promo, gmv)).alias("base_gmv"), F.sum(F.when(~promo, q)).alias("base_units"),
             F.count_distinct("category").alias("categories"))
    )
    gap_sums = (gaps.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
                .agg(F.count(F.lit(1)).alias("gaps"), F.sum("lost_gmv").alias("lost_gmv")))
    out = (
        flagged.join(per_vendor, "vendor_id", "left").join(gap_sums, "vendor_id", "left")
        .withColumn("avg_unit_cost", ratio("cost_sum", "cost_units"))
        .withColumn("avg_unit_price", ratio("gmv", "units"))
        .withColumn("promo_depth", F.lit(1.0) - ratio(ratio("promo_gmv", "promo_units"),
                                                      ratio("base_gmv", "base_units")))
        .withColumn("units_per_day", ratio("units", days))
        .withColumn("gaps", F.coalesce("gaps", F.lit(0)).cast("long"))
        .withColumn("lost_gmv", F.coalesce("lost_gmv", F.lit(0.0)))
    )
    return with_vendor_name(out, vendors).select(
        "vendor_id", "vendor_name", "avg_unit_cost", "avg_unit_price", "promo_depth", "categories",
        "units_per_day", "gaps", "lost_gmv")


__all__ = ["UNKNOWN_VENDOR", "gmroi_targets", "gmroi_vendor_category", "sku_velocity",
           "sku_velocity_drop", "vendor_review"]
