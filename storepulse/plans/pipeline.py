"""Incremental load of the till feed: staging, core upserts, audit, nightly close, reconciliation.

Flow: landing (raw arrivals) -> staging (typed, normalised, newest row per
key, rejected rows quarantined with a reason) -> core (one row per ticket,
upserted by natural key) -> daily marts rebuilt only for the business days a
batch touched.

Parquet has no MERGE, so an upsert is written as a rewrite of the touched
day partitions: the new partitions are first materialised under a fresh
staging folder (cutting the lineage to the table being replaced) and then
swapped in with dynamic partition overwrite.  Reapplying a batch changes
nothing because a row only replaces the core row when it is newer and its
content differs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import blank_to_null, text_true, utc_date
from ..functions.exprs import money, money_sum
from ..operators.base import COMPLETED, bounded_broadcast, latest_rows, line_gmv, master, products_side
from ..operators.sales import per_sqm
from ..functions import ratio
from ..session import checkpoint_dir
from .tables import read_back, read_if_exists, stored, with_emptied, write_partitioned

UNKNOWN_STORE, UNKNOWN_TICKET, UNKNOWN_ITEM = "UNKNOWN_STORE", "UNKNOWN_TICKET", "UNKNOWN_ITEM"
MAX_UNKNOWN = 1_000_000  # ids of missing tickets, broadcast up to so many

STAGED_TICKET_COLUMNS = ["transaction_id", "transaction_ts", "sale_date", "store_id", "customer_id", "loyalty",
                         "status", "total_amount", "payment_method", "ingestion_ts", "ingestion_date"]
# Columns whose change makes a newer arrival a new version of the ticket.
TICKET_CONTENT = ["transaction_ts", "sale_date", "store_id", "customer_id", "loyalty", "status", "total_amount",
                  "payment_method"]
CORE_COLUMNS = STAGED_TICKET_COLUMNS[:-1] + ["first_ingestion_ts", "version"]


# ---------------------------------------------------------------- staging

def normalise_tickets(tickets: DataFrame) -> DataFrame:
    """Typed and normalised ticket rows, one per arrival."""
    return tickets.select(
        "transaction_id", "transaction_ts", utc_date("transaction_ts").alias("sale_date"), "store_id",
        blank_to_null("customer_id").alias("customer_id"), text_true("loyalty_card").alias("loyalty"),
        "status", "total_amount", "payment_method", "ingestion_ts",
        utc_date("ingestion_ts").alias("ingestion_date"))


def split_known_stores(tickets: DataFrame, shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) ticket arrivals; quarantined rows carry ``reason``."""
    known = master(shops.select("store_id", F.lit(True).alias("_known")), "shops")
    tagged = tickets.join(known, "store_id", "left")
    accepted = tagged.filter(F.col("_known").isNotNull()).drop("_known")
    rejected = (tagged.filter(F.col("_known").isNull()).drop("_known")
                .withColumn("reason", F.lit(UNKNOWN_STORE)))
    return accepted, rejected


def stage_pos_tickets(tickets: DataFrame, shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined): newest accepted row per ticket, and rows of unknown stores."""
    accepted, rejected = split_known_stores(tickets, shops)
    staged = latest_rows(normalise_tickets(accepted), "transaction_id").select(*STAGED_TICKET_COLUMNS)
    quarantine = rejected.withColumn("ingestion_date", utc_date("ingestion_ts"))
    return staged, quarantine


def stage_pos_ticket_lines(lines: DataFrame, tickets: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined): newest accepted row per line; lines of unknown tickets or items set aside.

    The few ticket ids without a ticket are found first, from the ids alone.  So neither result has to bring all
    lines and tickets together again.
    """
    checkpoint_dir(lines.sparkSession)
    unknown = lines.select("transaction_id").distinct().join(tickets.select("transaction_id"), "transaction_id", "left_anti").checkpoint()
    unknown = bounded_broadcast(unknown.select(F.col("transaction_id").alias("_id"), F.lit(True).alias("_no_ticket")), MAX_UNKNOWN)
    items = products_side(products.select("item_id", F.lit(True).alias("_item")))
    tagged = lines.join(unknown, F.col("transaction_id").eqNullSafe(F.col("_id")), "left").join(items, "item_id", "left")
    reason = (F.when(F.col("_no_ticket"), F.lit(UNKNOWN_TICKET))
              .when(F.col("_item").isNull(), F.lit(UNKNOWN_ITEM)))
    tagged = tagged.withColumn("reason", reason).drop("_id", "_no_ticket", "_item")
    staged = (
        latest_rows(tagged.filter(F.col("reason").isNull()), "transaction_item_id")
        .select("transaction_item_id", "transaction_id", "item_id", "quantity", "unit_price", "was_on_promo",
                line_gmv().alias("line_gmv"), "ingestion_ts", utc_date("ingestion_ts").alias("ingestion_date"))
    )
    quarantine = (tagged.filter(F.col("reason").isNotNull())
                  .withColumn("ingestion_date", utc_date("ingestion_ts")))
    return staged, quarantine


def write_staging(staged: DataFrame, quarantine: DataFrame, target: str) -> DataFrame:
    """Write staging and quarantine partitioned by ingestion date; returns staging read back."""
    write_partitioned(staged, f"{target}/staging", "ingestion_date")
    write_partitioned(quarantine, f"{target}/quarantine", "ingestion_date")
    return read_back(staged.sparkSession, f"{target}/staging", staged)


# ---------------------------------------------------------------- core upsert

def _content(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in TICKET_CONTENT])


def batch_latest(staged_rows: DataFrame) -> DataFrame:
    """Newest row per (ticket, ingestion batch), with the batch's earliest arrival time of the key.

    One aggregation (``min`` and ``max_by``), combined map-side, so resends
    of one ticket within a batch are reduced before the shuffle.
    """
    keys = ["transaction_id", "ingestion_date"]
    rest = [c for c in staged_rows.columns if c not in keys]
    return (staged_rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.col("ingestion_ts")).alias("_row"),
                 F.min("ingestion_ts").alias("first_ingestion_ts"))
            .select(*keys, "_row.*", "first_ingestion_ts"))


def merge_into_core(core: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Apply batches of arrivals to the core rows of the keys they touch.

    ``arrivals`` are normalised accepted rows of one or more daily batches.
    Batches apply in ingestion order: per key, each batch's newest row is
    offered to the core.  An offer not newer than the current row is stale
    and ignored (this makes reruns no-ops).  A newer offer with different
    content is a new version; a newer offer with the same content only
    refreshes the arrival time.  Returns the new core rows of the touched
    keys (columns ``CORE_COLUMNS``).

    Plan: one shuffle on ``transaction_id`` brings a key's current core row
    and its offers together; windows over them, ordered by ingestion time,
    count content changes.  Per-key work is bounded by that key's arrivals.
    """
    offers = batch_latest(arrivals).select(
        *STAGED_TICKET_COLUMNS[:-1], "first_ingestion_ts", F.lit(0).alias("version"),
        F.lit(False).alias("from_core"))
    if core is not None:
        touched = offers.select("transaction_id").distinct()
        current = (core.join(touched, "transaction_id", "left_semi")
                   .select(*CORE_COLUMNS, F.lit(True).alias("from_core")))
        rows = current.unionByName(offers)
    else:
        rows = offers
    key = Window.partitionBy("transaction_id")
    ordered = key.orderBy(F.col("ingestion_ts").asc(), F.col("from_core").desc())
    core_ts = F.max(F.when(F.col("from_core"), F.col("ingestion_ts"))).over(key)
    live = (rows.withColumn("core_ts", core_ts)
            .filter(F.col("from_core") | F.col("core_ts").isNull() | (F.col("ingestion_ts") > F.col("core_ts"))))
    prev = F.lag(_content(live)).over(ordered)
    newest = key.orderBy(F.col("ingestion_ts").desc(), F.col("from_core").asc())
    return (
        live.withColumn("changed", ~F.col("from_core") & (prev.isNull() | ~prev.eqNullSafe(_content(live))))
        .withColumn("first_ingestion_ts", F.min("first_ingestion_ts").over(key))
        .withColumn("base_version", F.max("version").over(key))
        .withColumn("new_versions", F.count(F.when(F.col("changed"), F.lit(1))).over(key))
        .withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") == 1)
        .withColumn("version", (F.col("base_version") + F.col("new_versions")).cast("int"))
        .select(*CORE_COLUMNS)
    )


def upsert_core(spark, core_path: str, arrivals: DataFrame, scratch: str) -> None:
    """Upsert arrivals into the core table at ``core_path`` (partitioned by ``sale_date``).

    The touched partitions - sale days of the new rows and of the rows they
    replace - are rebuilt under ``scratch`` first, then swapped in with
    dynamic partition overwrite, so the write never reads what it replaces.
    """
    core_schema = T.StructType([f for f in arrivals.select(*STAGED_TICKET_COLUMNS[:-1]).schema.fields]
                               + [T.StructField("first_ingestion_ts", T.TimestampType()),
                                  T.StructField("version", T.IntegerType())])
    core = read_if_exists(spark, core_path, core_schema)
    core = None if core is None else stored(core, "transaction_id")
    changed = merge_into_core(core, arrivals)
    if core is None:
        write_partitioned(changed, core_path, "sale_date")
        return
    changed_path = f"{scratch}/changed-{uuid.uuid4().hex}"
    changed.write.parquet(changed_path)
    changed = spark.read.schema(core_schema).parquet(changed_path).select(*CORE_COLUMNS)
    old_days = core.join(changed.select("transaction_id"), "transaction_id", "left_semi").select("sale_date")
    days = changed.select("sale_date").union(old_days).distinct()
    # One row per touched business day: a few thousand even over decades of history.
    kept = (core.join(bounded_broadcast(days, 100_000), "sale_date", "left_semi")
            .join(changed.select("transaction_id"), "transaction_id", "left_anti")
            .select(*CORE_COLUMNS))
    rebuilt_path = f"{scratch}/rebuilt-{uuid.uuid4().hex}"
    with_emptied(kept.unionByName(changed), days, "sale_date").write.parquet(rebuilt_path)
    rebuilt = spark.read.schema(core_schema).parquet(rebuilt_path).select(*CORE_COLUMNS)
    write_partitioned(rebuilt, core_path, "sale_date")


def core_schema_of(arrivals: DataFrame) -> T.StructType:
    fields = arrivals.select(*STAGED_TICKET_COLUMNS[:-1]).schema.fields
    return T.StructType(list(fields) + [T.StructField("first_ingestion_ts", T.TimestampType()),
                                        T.StructField("version", T.IntegerType())])


def merge_core_tickets(spark, tickets: DataFrame, shops: DataFrame, core_path: str, scratch: str,
                       batches: list[dt.date] | None = None) -> DataFrame:
    """Upsert daily ingestion batches of accepted tickets into the core table and return it.

    ``batches`` lists ingestion dates to apply (in order, one upsert each);
    by default all batches are applied in a single upsert, which is
    equivalent because batches are ordered by ingestion time inside the merge.
    """
    accepted, _ = split_known_stores(tickets, shops)
    arrivals = normalise_tickets(accepted)
    if batches is None:
        upsert_core(spark, core_path, arrivals, scratch)
    else:
        for day in batches:
            upsert_core(spark, core_path, arrivals.filter(F.col("ingestion_date") == F.lit(day)), scratch)
    return stored(spark.read.schema(core_schema_of(arrivals)).parquet(core_path), "transaction_id").select(*CORE_COLUMNS)


# ---------------------------------------------------------------- audit and reprocessing scope

def load_audit(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Per daily batch: rows read, inserted, updated, unchanged, duplicated within the batch, rejected.

    The core row a batch meets is the newest content applied before it, i.e.
    the previous batch's offer for the key, so the whole history is audited in
    one pass with a window per key instead of replaying batches.
    """
    tagged = normalise_tickets(tickets).join(
        master(shops.select("store_id", F.lit(True).alias("_known")), "shops"), "store_id", "left")
    counts = tagged.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("_known").isNotNull(), F.lit(1))).alias("accepted"),
        F.count_distinct(F.when(F.col("_known").isNotNull(), F.col("transaction_id"))).alias("keys"))
    offers = batch_latest(tagged.filter(F.col("_known").isNotNull()))
    prev = F.lag(_content(offers)).over(Window.partitionBy("transaction_id").orderBy("ingestion_date"))
    outcome = (offers.withColumn("prev", prev)
               .groupBy("ingestion_date")
               .agg(F.count(F.when(F.col("prev").isNull(), F.lit(1))).alias("inserted"),
                    F.count(F.when(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(_content(offers)),
                                   F.lit(1))).alias("updated"),
                    F.count(F.when(F.col("prev").isNotNull() & F.col("prev").eqNullSafe(_content(offers)),
                                   F.lit(1))).alias("unchanged")))
    return (counts.join(outcome, "ingestion_date", "left")
            .select("ingestion_date", "read",
                    F.coalesce("inserted", F.lit(0)).alias("inserted"),
                    F.coalesce("updated", F.lit(0)).alias("updated"),
                    F.coalesce("unchanged", F.lit(0)).alias("unchanged"),
                    (F.col("accepted") - F.col("keys")).alias("duplicated"), "rejected"))


def affected_business_days(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Business days touched by each ingestion batch, counting ticket and line arrivals."""
    ticket_rows = tickets.select(utc_date("ingestion_ts").alias("ingestion_date"),
                                 utc_date("transaction_ts").alias("sale_date"))
    ticket_days = tickets.select("transaction_id", utc_date("transaction_ts").alias("sale_date")).distinct()
    line_rows = (lines.select("transaction_id", utc_date("ingestion_ts").alias("ingestion_date"))
                 .join(ticket_days, "transaction_id").select("ingestion_date", "sale_date"))
    return (ticket_rows.unionByName(line_rows).groupBy("ingestion_date", "sale_date")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- nightly close

CLOSE_HOUR = 3


def close_cutoff(close_day: Column) -> Column:
    """The close of day D runs at 03:00 UTC on D+1."""
    return F.timestamp_seconds((F.unix_date(close_day) + 1) * 86_400 + CLOSE_HOUR * 3600)


def store_day_mart(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Ticket columns of the store-day mart from a set of ticket rows."""
    kept = latest_rows(tickets, "transaction_id").filter(F.col("status") == COMPLETED)
    return (kept.join(master(shops.select("store_id"), "shops"), "store_id")
            .groupBy("store_id", utc_date("transaction_ts").alias("sale_date"))
            .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
            .withColumn("avg_ticket", ratio("gmv", "tickets")))


def nightly_close(tickets: DataFrame, shops: DataFrame, close_day: dt.date, mart_path: str) -> DataFrame:
    """Rebuild days D and D-1 from rows that arrived before the close, overwriting only those partitions."""
    cutoff = close_cutoff(F.lit(close_day))
    days = [close_day - dt.timedelta(days=1), close_day]
    arrived = tickets.filter((F.col("ingestion_ts") < cutoff)
                             & utc_date("transaction_ts").isin(*[F.lit(d) for d in days]))
    mart = store_day_mart(arrived, shops)
    both = tickets.sparkSession.createDataFrame([(d,) for d in days], "sale_date date")
    write_partitioned(with_emptied(mart, both, "sale_date"), mart_path, "sale_date")
    return stored(read_back(tickets.sparkSession, mart_path, mart), "store_id").filter(F.col("sale_date").isin(*days))


def closed_days(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Final closed value of every sale day d: rows that arrived before d + 2 days 03:00.

    Equivalent to running every nightly close in order (the close of d+1 is
    the last one to touch d), computed in one pass.
    """
    d = utc_date("transaction_ts")
    arrived = tickets.filter(F.col("ingestion_ts") < close_cutoff(F.date_add(d, 1)))
    return store_day_mart(arrived, shops)


def daily_close_reprocess(tickets: DataFrame, shops: DataFrame, mart_path: str) -> DataFrame:
    """Backfill the closed store-day mart for every day and return it."""
    mart = closed_days(tickets, shops)
    write_partitioned(mart, mart_path, "sale_date")
    return read_back(tickets.sparkSession, mart_path, mart)


# ---------------------------------------------------------------- reconciliation

def gmv_reconcile(tickets: DataFrame, shops: DataFrame, curated: DataFrame) -> DataFrame:
    """Store-day differences between naive raw GMV and curated GMV, with the cause of each.

    Raw counts every arrival whose trimmed, upper-cased status is COMPLETED.
    The difference splits into: older versions of a ticket (DUPLICATE),
    newest versions whose status is not exactly COMPLETED (STATUS_FILTER) and
    newest exact COMPLETED rows of stores missing from shops (MISSING_STORE).

    Plan: the per-key newest arrival comes from a ``max_by`` aggregation
    (combined map-side, so a ticket resent millions of times never lands
    whole in one task); raw sums are a plain store-day aggregation.  The
    duplicate part is raw minus the newest rows' share, which counts exactly
    one newest arrival per ticket even when it arrived in identical copies.
    """
    known = master(shops.select("store_id", F.lit(True).alias("_known")), "shops")
    counted = F.upper(F.trim("status")) == COMPLETED
    raw_day = (tickets.filter(counted)
               .groupBy("store_id", utc_date("transaction_ts").alias("sale_date"))
               .agg(money_sum(F.col("total_amount")).alias("raw_gmv")))
    newest = (tickets.groupBy("transaction_id")
              .agg(F.max_by(F.struct("store_id", "transaction_ts", "status", "total_amount"),
                            F.col("ingestion_ts")).alias("_row"))
              .select("_row.*")
              .filter(counted)
              .join(known, "store_id", "left"))
    amount = F.col("total_amount")
    exact = F.col("status") == COMPLETED
    newest_day = (newest.groupBy("store_id", utc_date("transaction_ts").alias("sale_date"))
                  .agg(money_sum(amount).alias("newest_gmv"),
                       money_sum(F.when(~exact, amount)).alias("status_gmv"),
                       money_sum(F.when(exact & F.col("_known").isNull(), amount)).alias("store_gmv")))
    zero = F.lit(0).cast("decimal(38,2)")
    per_day = (raw_day.join(newest_day, ["store_id", "sale_date"], "left")
               .select("store_id", "sale_date", "raw_gmv",
                       money(F.col("raw_gmv") - F.coalesce("newest_gmv", zero)).alias("duplicate_gmv"),
                       "status_gmv", "store_gmv"))
    cur = curated.select("store_id", "sale_date", F.col("gmv").alias("curated_gmv"))
    joined = (per_day.join(cur, ["store_id", "sale_date"], "full_outer")
              .select("store_id", "sale_date",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("raw_gmv", "curated_gmv", "duplicate_gmv", "status_gmv", "store_gmv")])
              .withColumn("diff", money(F.col("raw_gmv") - F.col("curated_gmv")))
              .filter(F.col("diff") != 0))
    a_dup, a_status, a_store = (F.abs(F.col(c)) for c in ("duplicate_gmv", "status_gmv", "store_gmv"))
    cause = (F.when((a_dup == 0) & (a_status == 0) & (a_store == 0), "LATE_UPDATE")
             .when((a_dup >= a_status) & (a_dup >= a_store), "DUPLICATE")
             .when(a_status >= a_store, "STATUS_FILTER")
             .otherwise("MISSING_STORE"))
    return joined.withColumn("cause", cause).select(
        "store_id", "sale_date", "raw_gmv", "curated_gmv", "diff", "duplicate_gmv", "status_gmv", "store_gmv",
        "cause")


__all__ = ["affected_business_days", "daily_close_reprocess", "gmv_reconcile", "load_audit", "merge_core_tickets",
           "nightly_close", "per_sqm", "stage_pos_ticket_lines", "stage_pos_tickets", "upsert_core",
           "write_staging"]
