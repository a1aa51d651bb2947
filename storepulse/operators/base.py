"""Shared building blocks: the kept (deduplicated) feed and the enriched sales lines.

The till feed is at-least-once: a ticket or a line may arrive several times,
and the newest arrival (greatest ``ingestion_ts``) is the truth.  Rows equal
in key and ingestion time are identical copies, so any of them may be kept.

Latest-row selection is ``row_number() = 1`` over the natural key ordered by
ingestion time: Catalyst plans it as a partial ``WindowGroupLimit`` before the
shuffle on the key (map-side reduction of resends) and the final one after
it.  The ticket dedupe output stays hash-partitioned by ``transaction_id``, so
the line-to-ticket join reuses that partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_to_null, month_start, utc_date, week_start
from ..functions.exprs import money, money_sum
from ..session import checkpoint_dir
from ..sources.schemas import MASTER_ROW_BOUND

COMPLETED = "COMPLETED"


def latest_rows(df: DataFrame, key: str | list[str], ts: str = "ingestion_ts") -> DataFrame:
    """Keep the newest row per natural key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The bound is checked with a ``limit(max_rows + 1).count()`` job (cheap: it
    stops reading after ``max_rows + 1`` rows) every time, since a table may
    have grown since the last query.  Above the bound the frame is returned
    unhinted, so Spark's size-based planner and adaptive execution choose a
    shuffle join instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ordered_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based row number of each row in the total order ``order``.

    A window with no partition key would sort every row in one task.  Here
    ``orderBy`` range-partitions and sorts the rows across tasks, and
    ``monotonically_increasing_id`` numbers them inside each task (the task
    index sits in its upper 31 bits).  A row's number is its place in its task
    plus the rows of all earlier tasks.  The numbered rows are checkpointed
    first (eagerly), so the per-task counts and the numbering read the same rows; the
    count table has one row per task and is broadcast behind its bound.
    """
    checkpoint_dir(df.sparkSession)
    # The range sort samples its input before sorting it: keep the input for both passes.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    numbered = source.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    source.unpersist()
    task = F.shiftright("_mid", 33)
    counts = numbered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.withColumn("_task", task)
            .join(bounded_broadcast(offsets, 1_000_000), "_task")
            .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
            .drop("_task", "_mid", "_offset"))


def master(df: DataFrame, name: str) -> DataFrame:
    """A master table hinted for broadcast behind its row bound."""
    return bounded_broadcast(df, MASTER_ROW_BOUND[name])


def products_side(products: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """The product catalog grows with the business: broadcast only below the bound."""
    return bounded_broadcast(products, max_rows)


def ticket_day(ts: str = "transaction_ts") -> Column:
    return utc_date(ts)


def latest_tickets(tickets: DataFrame) -> DataFrame:
    """Newest version of every ticket, any status, with its UTC sale day."""
    return latest_rows(tickets, "transaction_id").withColumn("sale_date", ticket_day())


def kept_tickets(tickets: DataFrame) -> DataFrame:
    """Newest version of every ticket whose final status is exactly COMPLETED."""
    return latest_tickets(tickets).filter(F.col("status") == F.lit(COMPLETED))


def kept_lines(lines: DataFrame) -> DataFrame:
    """Newest version of every ticket line."""
    return latest_rows(lines, "transaction_item_id")


def line_gmv() -> Column:
    return money(F.col("quantity") * F.col("unit_price"))


def line_cost() -> Column:
    return money(F.col("quantity") * F.col("cost"))


def sold_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Kept lines of kept COMPLETED tickets.  Jobs that build several tables write this once and hand it to each as ``sold``."""
    t = kept_tickets(tickets).select(
        "transaction_id", "transaction_ts", "sale_date", "store_id",
        blank_to_null("customer_id").alias("customer_id"), "payment_method")
    l = kept_lines(lines).select(
        "transaction_item_id", "transaction_id", "item_id", "quantity", "unit_price", "was_on_promo")
    return l.join(t, "transaction_id")


def ticket_lines(tickets: DataFrame, lines: DataFrame, shops: DataFrame | None = None, sold: DataFrame | None = None) -> DataFrame:
    """Kept lines of kept COMPLETED tickets (of known stores, when ``shops`` is given), before the product catalog."""
    out = sold_lines(tickets, lines) if sold is None else sold
    if shops is not None:
        s = master(shops.select("store_id", "store_name", "format", "country", "region", "size_sqm"),
                   "shops")
        out = out.join(s, "store_id")
    return out.withColumn("week_start", week_start("sale_date")).withColumn("gmv", line_gmv())


def item_sales(tickets: DataFrame, lines: DataFrame, products: DataFrame, keys: tuple[str, ...] = (),
               shops: DataFrame | None = None, sold: DataFrame | None = None) -> DataFrame:
    """``quantity``, ``gmv`` and ``cost_total`` per item and ``keys``, with the item's product columns.

    Lines are summed before anything is shuffled on the item, so the best
    seller reaches the product join as a few rows.  An item has one cost, so
    units times cost is the exact sum of the lines' costs.
    """
    cells = (ticket_lines(tickets, lines, shops, sold).groupBy("item_id", *keys)
             .agg(F.sum("quantity").alias("quantity"), money_sum("gmv").alias("gmv")))
    first = F.row_number().over(Window.partitionBy("item_id", "category", "vendor_id").orderBy("item_id")) == 1
    items = products_side(products.select("item_id", "category", "vendor_id", "cost", first.cast("int").alias("skus")))
    return cells.join(items, "item_id").withColumn("cost_total", line_cost())


def sales_lines(tickets: DataFrame, lines: DataFrame, shops: DataFrame | None,
                products: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Line-grain sales: kept lines of kept COMPLETED tickets, with product (and store).

    Inner joins on exact keys: lines of unknown tickets, items or (when
    ``shops`` is given) stores drop out here; the quality suite reports them.
    Descriptive columns are carried along and Catalyst prunes whatever a
    caller does not select.  The ticket side stays partitioned by
    ``transaction_id``, so ticket-grain aggregates downstream need no new
    shuffle.
    """
    p = products_side(products.select("item_id", "item_name", "category", "department", "vendor_id",
                                      "cost"))
    return (
        ticket_lines(tickets, lines, shops, sold).join(p, "item_id")
        .withColumn("month", month_start("sale_date"))
        .withColumn("cost_total", line_cost())
    )


def product_lines(tickets: DataFrame, lines: DataFrame, products: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Kept lines of kept COMPLETED tickets joined to the product catalog only."""
    return sales_lines(tickets, lines, None, products, sold)


def sale_span_days(tickets: DataFrame):
    """Days from the first to the last UTC sale day of kept COMPLETED tickets, inclusive (scalar)."""
    return (kept_tickets(tickets)
            .agg((F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).alias("days")).scalar())


SALES_LINE_COLUMNS = [
    "transaction_item_id", "transaction_id", "sale_date", "week_start", "month", "store_id",
    "format", "country", "customer_id", "item_id", "category", "vendor_id", "quantity",
    "unit_price", "was_on_promo", "gmv", "cost_total",
]


def sales_lines_enriched(tickets, lines, shops, products) -> DataFrame:
    """The shared line-grain sales set with its published columns."""
    return sales_lines(tickets, lines, shops, products).select(*SALES_LINE_COLUMNS)


def store_tickets(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Kept COMPLETED tickets joined to their shop (exact store_id)."""
    s = master(shops, "shops")
    return kept_tickets(tickets).join(s, "store_id")
