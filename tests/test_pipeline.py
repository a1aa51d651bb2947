"""Writing jobs: idempotent reruns, incremental equals one-shot, close equals backfill."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import frame, line, product, shop, ticket, ts
from sql_comparison import data_root
from storepulse.operators import quality
from storepulse.plans import pipeline, star
from storepulse.session import work_dir
from storepulse.sources import load_tables

UTC = dt.timezone.utc


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="storepulse-test-")


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def small(spark):
    return load_tables(spark, str(data_root() / "sf0.001"))


def test_upsert_rerun_changes_nothing_and_resend_updates_once(spark):
    shops = frame(spark, "shops", [shop("ST1")])
    t1 = ticket("T1", "2024-05-01", "ST1", 10, ingested=dt.datetime(2024, 5, 1, 13, tzinfo=UTC))
    t2 = ticket("T2", "2024-05-01", "ST1", 20, ingested=dt.datetime(2024, 5, 1, 14, tzinfo=UTC))
    resend = dict(t1, total_amount=t1["total_amount"] * 3, ingestion_ts=dt.datetime(2024, 5, 2, 9, tzinfo=UTC))
    same = dict(t2, ingestion_ts=dt.datetime(2024, 5, 2, 10, tzinfo=UTC))
    root = fresh_dir()
    core = f"{root}/core"
    day1 = frame(spark, "pos_tickets", [t1, t2])
    day2 = frame(spark, "pos_tickets", [resend, same])
    pipeline.merge_core_tickets(spark, day1, shops, core, f"{root}/s")
    first = rows_of(spark.read.parquet(core), ["transaction_id", "version"])
    pipeline.merge_core_tickets(spark, day1, shops, core, f"{root}/s")
    assert rows_of(spark.read.parquet(core), ["transaction_id", "version"]) == first
    out = pipeline.merge_core_tickets(spark, day2, shops, core, f"{root}/s")
    out_rows = out.collect()
    got = {r.transaction_id: r for r in out_rows}
    assert got["T1"].version == 2 and float(got["T1"].total_amount) == 30.0
    assert got["T2"].version == 1 and got["T2"].ingestion_ts == dt.datetime(2024, 5, 2, 10)
    assert got["T1"].first_ingestion_ts == dt.datetime(2024, 5, 1, 13)
    again = pipeline.merge_core_tickets(spark, day2, shops, core, f"{root}/s")
    assert rows_of(again) == sorted(tuple(r) for r in out_rows)


def test_batch_by_batch_merge_equals_one_pass(spark, small):
    root = fresh_dir()
    one = pipeline.merge_core_tickets(spark, small.tickets, small.shops, f"{root}/one", f"{root}/s1")
    days = sorted(r[0] for r in small.tickets.select(F.to_date("ingestion_ts").alias("d")).distinct().collect())
    # Apply the first few daily batches one by one, then the rest in one go.
    head = days[:5]
    pipeline.merge_core_tickets(spark, small.tickets.filter(F.to_date("ingestion_ts").isin(*head)), small.shops,
                                f"{root}/inc", f"{root}/s2", batches=head)
    rest = small.tickets.filter(~F.to_date("ingestion_ts").isin(*head))
    inc = pipeline.merge_core_tickets(spark, rest, small.shops, f"{root}/inc", f"{root}/s2")
    assert rows_of(inc) == rows_of(one)


def test_core_equals_staging(spark, small):
    root = fresh_dir()
    core = pipeline.merge_core_tickets(spark, small.tickets, small.shops, f"{root}/core", f"{root}/s")
    staged, _ = pipeline.stage_pos_tickets(small.tickets, small.shops)
    cols = pipeline.STAGED_TICKET_COLUMNS[:-1]
    assert rows_of(core, cols) == rows_of(staged, cols)


def test_load_audit_balances(spark, small):
    audit = pipeline.load_audit(small.tickets, small.shops).collect()
    for r in audit:
        assert r.read == r.rejected + r.duplicated + r.inserted + r.updated + r.unchanged
    assert sum(r.inserted for r in audit) == pipeline.stage_pos_tickets(small.tickets, small.shops)[0].count()


def test_staging_rerun_gives_same_table(spark, small):
    root = fresh_dir()
    staged, quarantine = pipeline.stage_pos_tickets(small.tickets, small.shops)
    a = rows_of(pipeline.write_staging(staged, quarantine, root))
    b = rows_of(pipeline.write_staging(staged, quarantine, root))
    assert a == b
    reasons = {r.reason for r in spark.read.parquet(f"{root}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"UNKNOWN_STORE"}


def test_nightly_closes_equal_backfill(spark, small):
    root = fresh_dir()
    full = pipeline.closed_days(small.tickets, small.shops)
    last = full.agg(F.max("sale_date")).first()[0]
    days = [last - dt.timedelta(days=i) for i in range(4, -1, -1)]
    for d in days:
        pipeline.nightly_close(small.tickets, small.shops, d, f"{root}/mart")
    pipeline.nightly_close(small.tickets, small.shops, days[-1], f"{root}/mart")  # rerun is a no-op
    got = spark.read.parquet(f"{root}/mart").filter(F.col("sale_date") >= days[0] - dt.timedelta(days=1))
    want = full.filter(F.col("sale_date") >= days[0] - dt.timedelta(days=1))
    cols = ["store_id", "sale_date", "gmv", "tickets"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_fact_rerun_gives_same_table_and_keys_resolve(spark, small):
    root = fresh_dir()
    fact = star.fact_sales_item(small.tickets, small.lines, small.shops, small.products, small.vendors,
                                small.promos, "test-salt")
    a = rows_of(star.write_fact_sales_item(fact, root))
    b = rows_of(star.write_fact_sales_item(fact, root))
    assert a == b
    stores = star.dim_store(small.shops, small.tickets).select("store_key")
    assert fact.join(stores, "store_key", "left_anti").count() == 0
    customers = star.dim_customer(small.tickets, "test-salt").select("customer_key")
    assert fact.join(customers, "customer_key", "left_anti").count() == 0


def test_customer_dimension_never_holds_raw_ids(spark, small):
    dim = star.dim_customer(small.tickets, "test-salt")
    ids = {r[0] for r in small.tickets.select("customer_id").distinct().collect() if r[0]}
    for r in dim.collect():
        assert r.customer_token not in ids
    assert dim.filter("customer_key = -1 and not is_identified").count() == 1


def test_control_table_counts_match_rules(spark, small):
    report = {r.rule: r.n for r in quality.dq_report(small.tickets, small.lines, small.shops, small.products,
                                                     small.vendors, small.promos).collect()}
    assert len(report) == len(quality.RULES)
    dup = quality.dq_duplicates(small.tickets, small.lines)
    assert report["DUPLICATE_TICKET"] == dup.filter("entity = 'TICKET'").count()
    assert report["TICKET_MISMATCH"] == quality.dq_ticket_reconciliation(small.tickets, small.lines).count()


def test_staging_lines_reads_the_tickets_once(spark):
    """The missing tickets are found first; neither staging nor quarantine joins all tickets again.  Rows are made up."""
    folder = work_dir(spark, "test")
    frame(spark, "pos_tickets", [ticket("A", "2024-03-01")]).write.parquet(f"{folder}/tickets")
    lines = frame(spark, "pos_ticket_lines", [line("A", 1, "I"), line("A", 1, "I", 2, ingested=ts("2024-03-02")), line("GONE", 1, "I"),
                                              line("GONE", 2, "?"), line("A", 2, "?"), line("NONE", 1, "I") | {"transaction_id": None}])
    staged, quarantine = pipeline.stage_pos_ticket_lines(lines, spark.read.parquet(f"{folder}/tickets"), frame(spark, "product_catalog", [product("I")]))
    assert [(r.transaction_item_id, r.quantity) for r in staged.collect()] == [("A-01", 2)]
    assert {(r.transaction_item_id, r.reason) for r in quarantine.collect()} == {
        ("GONE-01", "UNKNOWN_TICKET"), ("GONE-02", "UNKNOWN_TICKET"), ("NONE-01", "UNKNOWN_TICKET"), ("A-02", "UNKNOWN_ITEM")}
    assert staged.inputFiles() == quarantine.inputFiles() == []
