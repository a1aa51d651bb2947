"""Marts refreshed batch by batch against full rebuilds.  All rows are made up for the tests."""

import datetime as dt
import re

import pytest
from builders import frame, line, product, shop, ticket, ts

from storepulse.operators import base
from storepulse.plans import refresh, star
from storepulse.session import work_dir

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def feed(spark):
    """Three batches: sales; a void, a move to another day and a late ticket; a corrected and a moved line, and a resend."""
    second, third = ts("2024-03-02", 9), ts("2024-03-03", 9)
    tickets = [ticket("A", "2024-03-01", amount=10), ticket("B", "2024-03-01", amount=20), ticket("C", "2024-03-01", amount=5),
               ticket("X", "2024-03-01", store="??", amount=99), ticket("B", "2024-03-01", amount=20, status="VOIDED", ingested=second),
               ticket("C", "2024-02-28", amount=5, ingested=second), ticket("L", "2024-02-27", amount=7, ingested=second),
               ticket("A", "2024-03-01", amount=10, ingested=third)]
    moved = line("C", 1, "I", 4, 1, ingested=third) | {"transaction_item_id": "A-02"}
    lines = [line("A", 1, "I", 2, 5, day="2024-03-01"), line("A", 2, "I", 1, 3, day="2024-03-01"), line("B", 1, "I", 4, 5, day="2024-03-01"),
             line("C", 1, "?", 1, 5, day="2024-03-01"), line("L", 1, "I", 7, 1, ingested=second), line("A", 1, "I", 3, 5, ingested=third), moved]
    return (frame(spark, "pos_tickets", tickets), frame(spark, "pos_ticket_lines", lines), frame(spark, "shops", [shop("ST1")]),
            frame(spark, "product_catalog", [product("I")]))


def rebuilt(feed, upto):
    """Chain totals of both marts built from everything that had arrived by the end of a day."""
    tickets, lines, shops, products = feed
    tickets, lines = (x.where(f"date(ingestion_ts) <= date'{upto}'") for x in (tickets, lines))
    totals = {}
    for r in star.fact_store_daily(tickets, lines, shops).collect():
        was = totals.get(r.sale_date, (0, 0, 0, 0))
        totals[r.sale_date] = (was[0] + r.gmv, was[1] + r.tickets, was[2] + r.units, 0)
    for r in star.fact_vendor_category_daily(tickets, lines, shops, products).collect():
        was = totals[r.sale_date]
        totals[r.sale_date] = (*was[:3], was[3] + r.gmv)
    return totals


def state(spark, folder):
    return [sorted(map(str, refresh.read_mart(spark, folder, name).collect())) for name in ("store_daily", "vendor_category_daily")]


def test_each_batch_refreshes_only_its_days(spark, feed):
    whole, folder = work_dir(spark, "test"), work_dir(spark, "test")
    log = sorted(map(tuple, refresh.apply_batches(*feed, whole).collect()))
    before = {}
    for batch in ("2024-03-01", "2024-03-02", "2024-03-03"):
        after, own = rebuilt(feed, batch), [r for r in log if r[0] == D(batch)]
        for r in own:
            assert r[2::2] == before.get(r[1], (0, 0, 0, 0)) and r[3::2] == after.get(r[1], (0, 0, 0, 0))
        assert all(after.get(day) == before.get(day) for day in after.keys() | before.keys() if day not in {r[1] for r in own})
        before = after
    assert {r[1] for r in log if r[0] == D("2024-03-02")} == {D("2024-03-01"), D("2024-02-28"), D("2024-02-27")}
    assert {r[1] for r in log if r[0] == D("2024-03-03")} == {D("2024-03-01"), D("2024-02-28")}  # C has been on both, and gains a line

    for batch in ("2024-03-01", "2024-03-02", "2024-03-03"):
        nightly = refresh.apply_batches(*feed, folder, D(batch), D(batch))
    assert sorted(map(tuple, nightly.collect())) == log and state(spark, folder) == state(spark, whole)
    again = refresh.apply_batches(*feed, folder, D("2024-03-02"), D("2024-03-02"))  # an earlier batch, run again
    assert sorted(map(tuple, again.collect())) == log and state(spark, folder) == state(spark, whole)


def test_a_day_that_loses_all_its_sales_is_cleared(spark, feed):
    tickets = frame(spark, "pos_tickets", [ticket("A", "2024-03-01"), ticket("A", "2024-03-01", status="CANCELLED", ingested=ts("2024-03-05"))])
    folder = work_dir(spark, "test")
    for batch in ("2024-03-01", "2024-03-05"):
        log = refresh.apply_batches(tickets, *feed[1:], folder, D(batch), D(batch))
    assert refresh.read_mart(spark, folder, "store_daily").where("sale_date = '2024-03-01'").count() == 0
    assert {(r.ingestion_date.day, int(r.gmv_before), int(r.gmv_after)) for r in log.collect()} >= {(1, 0, 10), (5, 10, 0)}


def test_both_marts_are_built_from_the_same_lines(spark, feed):
    """They are written once, and anew with each run."""
    folder = work_dir(spark, "test")
    for _ in range(2):
        refresh.apply_batches(*feed, folder)
        assert {r.transaction_id for r in spark.read.parquet(f"{folder}/sold_lines").collect()} == {"A", "C", "L"}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_touched_days_shuffle_the_lines_once_by_their_id(spark, feed):
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_item_id", plan(refresh.touched_days(*feed[:2])))) == 1


def test_newest_rows_need_no_further_shuffle_of_the_arrivals(spark, feed):
    for rows, key, newest in ((feed[0], "transaction_id", base.kept_tickets), (feed[1], "transaction_item_id", base.kept_lines)):
        arrivals = refresh._arrivals(rows, key)
        arrivals.count()
        assert "Exchange" not in plan(newest(arrivals)).partition("InMemoryRelation")[0]
        assert sorted(newest(arrivals).select(rows.columns).collect(), key=str) == sorted(newest(rows).select(rows.columns).collect(), key=str)
        arrivals.unpersist()


def test_arrivals_without_ticket_id_or_time(spark, feed):
    """A line that lost its ticket id has not moved; rows without an arrival time belong to no batch."""
    tickets = frame(spark, "pos_tickets", [ticket("A", "2024-03-01", amount=10), ticket("B", "2024-03-01") | {"ingestion_ts": None}])
    first = line("A", 1, "I", 2, 5, day="2024-03-01")
    lines = frame(spark, "pos_ticket_lines", [first, first | {"transaction_id": None, "ingestion_ts": ts("2024-03-02")}, line("A", 2, "I") | {"ingestion_ts": None}])
    days = refresh.touched_days(tickets, lines).where("ingestion_date is not null").collect()
    assert [tuple(r) for r in days] == [(D("2024-03-01"), D("2024-03-01"))]
    changes = refresh.daily_changes(refresh._arrivals(tickets, "transaction_id"), refresh._arrivals(lines, "transaction_item_id"), *feed[2:])
    assert {r.ingestion_date.day: (int(r.gmv), r.tickets, r.units, int(r.line_gmv)) for r in changes.collect()} == {1: (10, 1, 2, 10), 2: (0, 0, -2, -10)}
