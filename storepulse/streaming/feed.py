"""Structured Streaming over the till feed.

The landing folder receives ticket files as the tills deliver them; a file
stream source reads them in arrival order, one or more files per
micro-batch.  Every sink here is idempotent per micro-batch, so a restart
from the checkpoint that replays a batch gives the same tables:

* ``stream_ingest_tickets`` upserts each micro-batch into the core table
  (stale offers are ignored) and overwrites the batch's quarantine partition;
* ``stream_store_hourly_gmv`` and ``stream_store_freshness`` append the rows
  a batch updated into a partition named by the batch id (overwritten on
  replay), from which the current table is read.

No row is left out for being late.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.dates import utc_hour_start
from ..functions.shipping import ship_by_value
from ..operators.base import COMPLETED, latest_rows, master
from ..operators.freshness import CRITICAL_MINUTES, WARNING_MINUTES
from ..plans.pipeline import (CORE_COLUMNS, core_schema_of, normalise_tickets, split_known_stores,
                              upsert_core)
from ..plans.tables import stored, write_partitioned
from ..sources.schemas import POS_TICKETS


def read_feed(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of ticket arrivals, with the declared schema.

    The file source takes new files in modification-time order.
    """
    return (spark.readStream.schema(POS_TICKETS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- ingest with upserts

def stream_ingest_tickets(spark: SparkSession, landing: str, shops: DataFrame, core_path: str,
                          quarantine_path: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Continuously upsert the ticket feed into the core table; returns the core table.

    Every arrival, however late, goes through the same upsert as the batch
    load, which ignores identical copies.  Runs until the landing folder is drained (available-now
    trigger) and can be restarted from ``checkpoint`` at any point.
    """
    arrivals = read_feed(spark, landing, files_per_batch)
    scratch = f"{core_path}-scratch"

    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_known_stores(batch, shops)
        write_partitioned(rejected.withColumn("batch_id", F.lit(batch_id)), quarantine_path, "batch_id")
        upsert_core(batch.sparkSession, core_path, normalise_tickets(accepted), f"{scratch}/{batch_id}")

    _run(arrivals.writeStream.foreachBatch(apply), checkpoint)
    schema = core_schema_of(normalise_tickets(spark.createDataFrame([], POS_TICKETS)))
    return stored(spark.read.schema(schema).parquet(core_path), "transaction_id").select(*CORE_COLUMNS[:-2])


# ---------------------------------------------------------------- hourly GMV

def _append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    write_partitioned(batch.withColumn("batch_id", F.lit(batch_id)), path, "batch_id")


def current_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Newest version of every key in an update log partitioned by batch id."""
    return latest_rows(updates, keys, ts="batch_id").drop("batch_id")


FIRSTS_SCHEMA = ("transaction_id string, store_id string, hour_start timestamp, total_amount decimal(18,2), ingestion_ts timestamp, "
                 "batch_id bigint")


def first_completed(rows: DataFrame) -> DataFrame:
    """For every ticket the row that arrived first, of rows with ``FIRSTS_SCHEMA``."""
    return (rows.groupBy("transaction_id").agg(F.min_by(F.struct("store_id", "hour_start", "total_amount", "ingestion_ts"), "ingestion_ts").alias("row"))
            .select("transaction_id", "row.*"))


def stream_store_hourly_gmv(spark: SparkSession, landing: str, updates_path: str, checkpoint: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Hourly GMV and tickets per store; late rows update their hour, however late they are.

    Each ticket counts once, with its first-arriving COMPLETED row: by arrival time, not by the order in which tasks see
    them.  Every micro-batch logs its first row of each ticket, so an earlier one that turns up later takes its place.
    """
    completed = (read_feed(spark, landing, files_per_batch).filter(F.col("status") == COMPLETED)
                 .withColumn("hour_start", utc_hour_start("transaction_ts")))
    _run(completed.writeStream.foreachBatch(lambda df, bid: _append_batch(first_completed(df), bid, updates_path)), checkpoint)
    return (first_completed(spark.read.schema(FIRSTS_SCHEMA).parquet(updates_path)).groupBy("store_id", "hour_start")
            .agg(F.sum("total_amount").cast("decimal(38,2)").alias("gmv"), F.count(F.lit(1)).alias("tickets")))


# ---------------------------------------------------------------- freshness watch

FRESHNESS_STATE = T.StructType([
    T.StructField("last_sale_us", T.LongType()),
    T.StructField("max_seen_us", T.LongType()),
    T.StructField("slots", T.StringType()),
])
FRESHNESS_OUT = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("last_sale_us", T.LongType()),
    T.StructField("max_seen_us", T.LongType()),
    T.StructField("slots", T.StringType()),
])
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_WEEK = 7 * 24 * _MICROS_PER_HOUR
# 1970-01-01 was a Thursday; shifting by four days makes weeks start on Sunday.
_SUNDAY_SHIFT_US = 4 * 24 * _MICROS_PER_HOUR


def track_store(key, batches, state):
    """Per-store state: last COMPLETED sale, newest event seen, first week with sales per weekly hour slot.

    Times are epoch microseconds; a slot is (hours since Sunday 00:00 UTC)
    and its value the first Sunday-week number in which the store sold then.
    """
    (store_id,) = key
    if state.exists:
        last_sale, max_seen, slots_json = state.get
        slots = {int(k): int(v) for k, v in json.loads(slots_json).items()}
    else:
        last_sale, max_seen, slots = None, None, {}
    for pdf in batches:
        ts = pdf["ts_us"].astype("int64")
        seen = int(ts.max())
        max_seen = seen if max_seen is None else max(max_seen, seen)
        done = ts[pdf["status"] == COMPLETED]
        if len(done):
            newest = int(done.max())
            last_sale = newest if last_sale is None else max(last_sale, newest)
            shifted = done + _SUNDAY_SHIFT_US
            first_weeks = (shifted // _MICROS_PER_WEEK).groupby((shifted % _MICROS_PER_WEEK) // _MICROS_PER_HOUR).min()
            for slot, week in first_weeks.items():
                slots[int(slot)] = min(int(week), slots.get(int(slot), int(week)))
    slots_json = json.dumps({str(k): v for k, v in sorted(slots.items())})
    state.update((last_sale, max_seen, slots_json))
    yield pd.DataFrame({"store_id": [store_id], "last_sale_us": [last_sale], "max_seen_us": [max_seen],
                        "slots": [slots_json]})


def stream_store_freshness(spark: SparkSession, landing: str, shops: DataFrame, updates_path: str,
                           checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Per-store silence watch kept as streaming state; returns the status as of the newest event.

    State per store is small and bounded (last sale, newest event, one entry
    per weekly hour slot), so no timeout is needed; it survives restarts in
    the checkpoint.  Every store is tracked, so "now" is the newest event of
    the whole feed; only stores present in ``shops`` are reported.
    """
    tracked = (read_feed(spark, landing, files_per_batch)
               .select("store_id", F.unix_micros("transaction_ts").alias("ts_us"), "status")
               .groupBy("store_id")
               .applyInPandasWithState(track_store, FRESHNESS_OUT, FRESHNESS_STATE, "update",
                                       GroupStateTimeout.NoTimeout))
    _run(tracked.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: _append_batch(df, bid, updates_path)), checkpoint)
    schema = T.StructType(FRESHNESS_OUT.fields + [T.StructField("batch_id", T.LongType())])
    state = current_rows(spark.read.schema(schema).parquet(updates_path), ["store_id"])
    return freshness_from_state(state).join(master(shops.select("store_id"), "shops"), "store_id", "left_semi")


def freshness_from_state(state: DataFrame) -> DataFrame:
    """Status per store from the tracked state, with now = the newest event seen by any store.

    The window has no partition key; it runs on one row per store.
    """
    now = F.max("max_seen_us").over(Window.partitionBy(F.lit(1)))
    shifted = F.col("now_us") + F.lit(_SUNDAY_SHIFT_US)
    slot = F.floor((shifted % _MICROS_PER_WEEK) / _MICROS_PER_HOUR).cast("long").cast("string")
    week = F.floor(shifted / _MICROS_PER_WEEK)
    first_week = F.from_json(F.col("slots"), T.MapType(T.StringType(), T.LongType())).getItem(slot)
    return (
        state.withColumn("now_us", now)
        .filter(F.col("last_sale_us").isNotNull())
        .withColumn("minutes_silent", F.floor((F.col("now_us") - F.col("last_sale_us")) / 60_000_000).cast("long"))
        .withColumn("sold_before", F.coalesce(first_week < week, F.lit(False)))
        .withColumn("status",
                    F.when((F.col("minutes_silent") >= CRITICAL_MINUTES) & F.col("sold_before"), "CRITICAL")
                    .when(F.col("minutes_silent") >= WARNING_MINUTES, "WARNING")
                    .otherwise("OK"))
        .select("store_id", F.timestamp_micros("last_sale_us").alias("last_sale_ts"), "minutes_silent", "status")
    )


def new_checkpoint(root: str) -> str:
    return f"{root}/checkpoint-{uuid.uuid4().hex}"


ship_by_value(__name__)
