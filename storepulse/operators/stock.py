"""Stock gaps: runs of days without sales per store and item, with lost-sales estimates.

Plan (windows only, no calendar explosion):

1. Daily store-item sales from the kept sales lines: a partial aggregate
   before the shuffle, so a hot item collapses to one row per store and day.
2. One window partitioned by (store, item) and ordered by the UTC day
   number gives the next sale day (``lead``, defaulting to anchor + 1 for
   the trailing gap) and the sums of the 28 days ending on the sale day
   (``rangeBetween(-27, 0)``), which are exactly the 28 days before the gap.
   Every window partition holds at most one row per calendar day.
3. Names and vendors are attached to the (much smaller) gap rows at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio
from ..functions.exprs import money_sum
from .base import item_sales, master, ordered_row_number, products_side

UNKNOWN_VENDOR = "VENDOR_NO_ENCONTRADO"


def daily_item_sales(sales: DataFrame) -> DataFrame:
    """Units and GMV per (store, item, UTC day) with sales."""
    return (sales.groupBy("store_id", "item_id", "sale_date")
            .agg(F.sum("quantity").alias("units"), money_sum("gmv").alias("gmv")))


def _anchor(daily: DataFrame, anchor) -> Column:
    if anchor is not None:
        return F.lit(anchor).cast("date")
    return daily.agg(F.max("sale_date")).scalar()


def _with_history(daily: DataFrame, lookback: int) -> DataFrame:
    """Adds next sale day and the sums of the ``lookback`` days ending on each sale day."""
    pair = Window.partitionBy("store_id", "item_id").orderBy(F.unix_date("sale_date"))
    frame = pair.rangeBetween(-(lookback - 1), 0)
    return (daily.withColumn("next_sale", F.lead("sale_date").over(pair))
            .withColumn("units_window", F.sum("units").over(frame))
            .withColumn("gmv_window", F.sum("gmv").over(frame)))


def gap_rows(sales: DataFrame, min_gap: int = 3, lookback: int = 28, anchor=None,
             keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per gap: store_id, item_id, gap bounds, prior daily averages and lost GMV.

    The daily sales are read twice, for the last day of all and for the gaps.  A job may write them once with ``keep``,
    which returns them read back.
    """
    daily = daily_item_sales(sales)
    if keep is not None:
        daily = keep(daily)
    end = _anchor(daily, anchor)
    hist = _with_history(daily, lookback)
    next_sale = F.coalesce(F.col("next_sale"), F.date_add(end, 1))
    return (
        hist.withColumn("gap_days", (F.datediff(next_sale, F.col("sale_date")) - 1).cast("int"))
        .filter(F.col("gap_days") >= min_gap)
        .withColumn("avg_daily_units", F.col("units_window") / F.lit(float(lookback)))
        .withColumn("avg_daily_gmv", F.col("gmv_window").cast("double") / F.lit(float(lookback)))
        .filter(F.col("avg_daily_units") > 0)
        .select("store_id", "item_id",
                F.date_add("sale_date", 1).alias("gap_start"),
                F.date_sub(next_sale, 1).alias("gap_end"),
                "gap_days", "avg_daily_units", "avg_daily_gmv",
                (F.col("avg_daily_gmv") * F.col("gap_days")).alias("lost_gmv"))
    )


def vendor_names(vendors: DataFrame) -> DataFrame:
    return master(vendors.select("vendor_id", "vendor_name"), "vendor_master")


def with_vendor_name(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor name on exact id; unknown or null ids get the not-found label."""
    return (df.join(vendor_names(vendors), "vendor_id", "left")
            .withColumn("vendor_name", F.coalesce("vendor_name", F.lit(UNKNOWN_VENDOR))))


GAP_COLUMNS = ["store_id", "store_name", "item_id", "item_name", "category", "vendor_id",
               "vendor_name", "gap_start", "gap_end", "gap_days", "avg_daily_units",
               "avg_daily_gmv", "lost_gmv"]


def stock_gaps(tickets, lines, shops, products, vendors, min_gap: int = 3, lookback: int = 28,
               anchor=None, sold: DataFrame | None = None) -> DataFrame:
    """Every stock gap with store, item and vendor descriptions."""
    gaps = gap_rows(item_sales(tickets, lines, products, ("store_id", "sale_date"), shops, sold), min_gap, lookback, anchor)
    stores = master(shops.select("store_id", "store_name"), "shops")
    items = products_side(products.select("item_id", "item_name", "category", "vendor_id"))
    return with_vendor_name(gaps.join(stores, "store_id").join(items, "item_id"), vendors).select(*GAP_COLUMNS)


def gaps_with_category(tickets, lines, shops, products, min_gap: int = 3, lookback: int = 28,
                       keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    gaps = gap_rows(item_sales(tickets, lines, products, ("store_id", "sale_date"), shops), min_gap, lookback, keep=keep)
    items = products_side(products.select("item_id", "category", "vendor_id"))
    return gaps.join(items, "item_id")


def stock_gap_totals(gaps: DataFrame) -> DataFrame:
    return gaps.agg(F.count(F.lit(1)).alias("gaps"),
                    F.coalesce(F.sum("lost_gmv"), F.lit(0.0)).alias("lost_gmv"))


def stock_gaps_top(gaps: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` gaps with the largest lost GMV (a distributed top-k, no full sort)."""
    return gaps.orderBy(F.col("lost_gmv").desc(), "store_id", "item_id", "gap_start").limit(k)


def stock_gaps_by_category(gaps: DataFrame, k: int = 10) -> DataFrame:
    return (gaps.groupBy("category")
            .agg(F.count(F.lit(1)).alias("gaps"), F.sum("lost_gmv").alias("lost_gmv"))
            .orderBy(F.col("lost_gmv").desc(), F.col("category").asc()).limit(k))


def stock_gaps_by_vendor(gaps: DataFrame, vendors: DataFrame, k: int = 10) -> DataFrame:
    per_vendor = (gaps.groupBy("vendor_id")
                  .agg(F.count(F.lit(1)).alias("gaps"), F.sum("lost_gmv").alias("lost_gmv")))
    return (with_vendor_name(per_vendor, vendors)
            .orderBy(F.col("lost_gmv").desc(), F.col("vendor_id").asc_nulls_first()).limit(k)
            .select("vendor_id", "vendor_name", "gaps", "lost_gmv"))


def stock_risk_leading(tickets, lines, shops, products, days_without_sale: int = 2,
                       lookback: int = 28) -> DataFrame:
    """Pairs exactly ``days_without_sale`` full days without a sale at the anchor, ranked by prior GMV.

    The rank is a distributed row number (range-partitioned sort), not a
    single-task window, since flagged pairs grow with stores times items.
    """
    daily = daily_item_sales(item_sales(tickets, lines, products, ("store_id", "sale_date"), shops))
    end = _anchor(daily, None)
    daily = daily.filter(F.col("sale_date") >= F.date_sub(end, days_without_sale + lookback))  # all that the windows need
    pair = Window.partitionBy("store_id", "item_id").orderBy(F.unix_date("sale_date"))
    frame = pair.rangeBetween(-(lookback - 1), 0)
    flagged = (
        daily.withColumn("units_window", F.sum("units").over(frame))
        .withColumn("gmv_window", F.sum("gmv").over(frame))
        .withColumn("is_last", F.lead("sale_date").over(pair).isNull())
        .filter(F.col("is_last") & (F.col("sale_date") == F.date_sub(end, days_without_sale + 1)))
        .select("store_id", "item_id", F.col("sale_date").alias("last_sale"),
                (F.col("units_window") / F.lit(float(lookback))).alias("avg_daily_units"),
                (F.col("gmv_window").cast("double") / F.lit(float(lookback))).alias("avg_daily_gmv"))
        .filter(F.col("avg_daily_units") > 0)
    )
    return ordered_row_number(flagged, [F.col("avg_daily_gmv").desc(), "store_id", "item_id"])


def stock_gaps_by_store(gaps: DataFrame, shops: DataFrame) -> DataFrame:
    """Every store with stock gaps: gap count and lost GMV, largest loss first.

    The store manager's view of the stock gaps.  One partial aggregation per
    store, then a join to the bounded store master.
    """
    stores = master(shops.select("store_id", "store_name", "format"), "shops")
    return (store_lost_gmv(gaps).join(stores, "store_id")
            .select("store_id", "store_name", "format", F.col("gaps").cast("long").alias("gaps"), "lost_gmv")
            .orderBy(F.col("lost_gmv").desc(), "store_id"))


def store_lost_gmv(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("store_id").agg(F.sum("lost_gmv").alias("lost_gmv"), F.count(F.lit(1)).alias("gaps"))


def availability(line_gmv: Column, lost: Column) -> Column:
    """1 - lost / (actual + lost)."""
    return F.lit(1.0) - ratio(lost, line_gmv.cast("double") + lost)
