"""Daily marts kept up to date: each day's arrivals refresh only the sale days that they touch.

A batch is everything that arrived on one UTC day.  New, late and corrected
rows change the day of their ticket, and also days that the ticket had before:
there its rows have to go.  ``apply_batches`` finds those days, rebuilds their
partitions of both marts, and logs the chain totals of every touched day before
and after each batch.

The log doesn't replay the batches.  Every version of a ticket or line is valid
from the batch that brought it to the batch that replaced it, so its amounts
enter its day with the first and leave it with the second.  Running sums of
these changes are the totals after each batch, for all of history in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from ..functions.exprs import money_sum
from ..operators.base import COMPLETED, bounded_broadcast, latest_rows, line_gmv, master, products_side, sold_lines
from ..session import checkpoint_dir
from .star import fact_store_daily, fact_vendor_category_daily
from .tables import read_back, read_if_exists, stored, with_emptied, write_partitioned, write_table

TOTALS = {"gmv": "decimal(38,2)", "tickets": "bigint", "units": "bigint", "line_gmv": "decimal(38,2)"}
LOG_SCHEMA = "ingestion_date date, sale_date date, " + ", ".join(
    f"{name}_{moment} {kind}" for name, kind in TOTALS.items() for moment in ("before", "after"))
MAX_DAYS = 100_000  # sale days, broadcast to find their partitions and tickets


def _arrivals(rows: DataFrame, key: str) -> DataFrame:
    """The newest row of ``key`` in each batch (``since``), placed by ``key`` and kept on disk.

    Everything that looks for newest rows or for their order reads this, so the feed is shuffled by ``key`` once.
    """
    placed = rows.withColumn("since", utc_date("ingestion_ts")).repartition(key)
    return latest_rows(placed, [key, "since"]).persist(StorageLevel.DISK_ONLY)


def _versions(arrivals: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every version of ``key``, valid from ``since`` until before ``until`` (null: still valid)."""
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return arrivals.where("since is not null").select(key, *columns, "since", until.alias("until"))


def touched_days(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """``(ingestion_date, sale_date)``: every sale day that the tickets of a batch have had by then.

    A line that moved to another ticket also touches the ones it left.
    """
    batch = utc_date("ingestion_ts").alias("ingestion_date")
    moved = (lines.where("transaction_item_id is not null").groupBy("transaction_item_id")
             .agg(F.collect_set(F.struct("transaction_id", utc_date("ingestion_ts").alias("had"))).alias("places"))
             .where("array_min(places.transaction_id) <> array_max(places.transaction_id)"))
    left = (moved.select(F.explode("places.had").alias("ingestion_date"), "places").select("ingestion_date", F.inline("places"))
            .where("had <= ingestion_date").select("transaction_id", "ingestion_date"))
    touched = tickets.select("transaction_id", batch).union(lines.select("transaction_id", batch)).union(left).distinct()
    days = (tickets.groupBy("transaction_id", utc_date("transaction_ts").alias("sale_date"))
            .agg(F.min(utc_date("ingestion_ts")).alias("known")))
    return touched.join(days, "transaction_id").where("known <= ingestion_date").select("ingestion_date", "sale_date").distinct()


def daily_changes(tickets: DataFrame, lines: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """What every batch adds to (or takes from) the chain totals of every sale day, from the arrivals of both."""
    sold = (_versions(tickets.withColumn("sale_date", utc_date("transaction_ts")), "transaction_id",
                      ["sale_date", "store_id", "status", "total_amount"])
            .where(F.col("status") == COMPLETED).join(master(shops.select("store_id"), "shops"), "store_id", "left_semi"))
    line = _versions(lines, "transaction_item_id", ["transaction_id", "item_id", "quantity", "unit_price"])
    both = line.join(sold.select("transaction_id", "sale_date", F.col("since").alias("sold"), F.col("until").alias("undone")), "transaction_id")
    # Summed before the catalog is joined, so the best seller reaches that join as a few rows.
    cells = (both.select("item_id", "sale_date", "quantity", line_gmv().alias("gmv"), F.greatest("since", "sold").alias("since"),
                         F.least("until", "undone").alias("until"))
             .where("until is null or until > since").groupBy("item_id", "sale_date", "since", "until")
             .agg(F.sum("quantity").alias("units"), money_sum("gmv").alias("gmv")))
    known = products_side(products.select("item_id", F.lit(True).alias("known")))
    amount = lambda value, name: value.cast(TOTALS[name]).alias(name)
    parts = (cells.join(known, "item_id", "left")
             .select("sale_date", "since", "until", amount(F.lit(0), "gmv"), amount(F.lit(0), "tickets"), amount(F.col("units"), "units"),
                     amount(F.when(F.col("known"), F.col("gmv")).otherwise(0), "line_gmv"))
             .union(sold.select("sale_date", "since", "until", amount(F.col("total_amount"), "gmv"), amount(F.lit(1), "tickets"),
                                amount(F.lit(0), "units"), amount(F.lit(0), "line_gmv"))))
    moments = F.array(F.struct(F.col("since").alias("ingestion_date"), F.lit(1).alias("sign")),
                      F.struct(F.col("until").alias("ingestion_date"), F.lit(-1).alias("sign")))
    return (parts.withColumn("moment", F.explode(moments)).where("moment.ingestion_date is not null")
            .groupBy("moment.ingestion_date", "sale_date")
            .agg(*[F.sum(F.col(name) * F.col("moment.sign")).cast(kind).alias(name) for name, kind in TOTALS.items()]))


def mart_log(touched: DataFrame, changes: DataFrame) -> DataFrame:
    """Chain totals of every touched day before and after each batch."""
    so_far = Window.partitionBy("sale_date").orderBy("ingestion_date")
    log = touched.join(changes, ["ingestion_date", "sale_date"], "left").fillna(0, list(TOTALS))
    columns = []
    for name, kind in TOTALS.items():
        after = F.sum(name).over(so_far)
        columns += [(after - F.col(name)).cast(kind).alias(f"{name}_before"), after.cast(kind).alias(f"{name}_after")]
    return log.select("ingestion_date", "sale_date", *columns)


def _of_days(tickets: DataFrame, lines: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows of the tickets that ever were on one of the days, and of the lines that ever were theirs."""
    day = utc_date("transaction_ts")
    ids = tickets.select("transaction_id", day.alias("sale_date")).join(days, "sale_date", "left_semi").select("transaction_id").distinct()
    line_ids = lines.select("transaction_item_id", "transaction_id").join(ids, "transaction_id", "left_semi").select("transaction_item_id").distinct()
    return tickets.join(ids, "transaction_id", "left_semi"), lines.join(line_ids, "transaction_item_id", "left_semi")


def apply_batches(tickets: DataFrame, lines: DataFrame, shops: DataFrame, products: DataFrame, folder: str,
                  first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Applies the batches from ``first`` to ``last`` (default: all) to the marts in ``folder`` and returns the whole log.

    ``folder`` gets ``store_daily`` and ``vendor_category_daily``, partitioned by sale day, ``log``, partitioned by
    batch, and ``sold_lines``, the lines that both marts were last rebuilt from.  The marts always show the newest batch applied so far, so running an earlier one again changes nothing.
    """
    spark = tickets.sparkSession
    checkpoint_dir(spark)
    batch = utc_date("ingestion_ts")
    applied = read_if_exists(spark, f"{folder}/log", LOG_SCHEMA)
    newest = applied.agg(F.max("ingestion_date")).first()[0] if applied is not None else None
    if last is not None:
        upto = max(last, newest or last)
        tickets, lines = tickets.where(batch <= F.lit(upto)), lines.where(batch <= F.lit(upto))
    touched = touched_days(tickets, lines)
    if first is not None or last is not None:
        wanted = F.col("ingestion_date").between(F.lit(first or dt.date.min), F.lit(last or dt.date.max))
        touched = touched.checkpoint()
        days = bounded_broadcast(touched.where(wanted).select("sale_date").distinct().checkpoint(), MAX_DAYS)
        touched = touched.join(days, "sale_date", "left_semi")
        tickets, lines = _of_days(tickets, lines, days)
    else:
        wanted = F.lit(True)
        touched = touched.checkpoint()
        days = touched.select("sale_date").distinct()

    tickets, lines = _arrivals(tickets, "transaction_id"), _arrivals(lines, "transaction_item_id")
    sold = sold_lines(tickets, lines).select("transaction_id", "sale_date", "store_id", "item_id", "quantity", "unit_price")
    write_table(sold, f"{folder}/sold_lines")  # for both marts
    sold = read_back(spark, f"{folder}/sold_lines", sold)
    marts = {"store_daily": fact_store_daily(tickets, lines, shops, sold),
             "vendor_category_daily": fact_vendor_category_daily(tickets, lines, shops, products, sold)}
    for name, mart in marts.items():
        rebuilt = mart.join(days, "sale_date", "left_semi").select(mart.columns).checkpoint()
        write_partitioned(with_emptied(rebuilt, days, "sale_date"), f"{folder}/{name}", "sale_date")
    log = mart_log(touched, daily_changes(tickets, lines, shops, products)).where(wanted)
    write_partitioned(log, f"{folder}/log", "ingestion_date")
    tickets.unpersist()
    lines.unpersist()
    return read_back(spark, f"{folder}/log", log)


def read_mart(spark, folder: str, name: str) -> DataFrame:
    """One of the marts, without the marks of days that have no sales left."""
    return stored(spark.read.parquet(f"{folder}/{name}"), {"store_daily": "store_id", "vendor_category_daily": "category"}[name])
