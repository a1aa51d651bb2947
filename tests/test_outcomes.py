"""Undone sales, visitors, causes of stock gaps and shared baskets, by hand-computed cases.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from builders import frame, line, product, shop, ticket, ts

from storepulse import jobs
from storepulse.operators import outcomes, stock

D = dt.date.fromisoformat


def test_sale_undone_after_it_was_completed(spark):
    sold = ticket("T1", "2024-03-01", amount=50)
    tickets = frame(spark, "pos_tickets", [
        sold, sold, ticket("T1", "2024-03-01", amount=45, status="RETURNED", ingested=ts("2024-03-09")),
        ticket("T2", "2024-03-02", amount=30, status="VOIDED"), ticket("T3", "2024-03-31", amount=25),
        ticket("T4", "2024-03-05", amount=99, status="completed"), ticket("T5", "2024-03-05", store="XX"),
        ticket("T6", "2024-04-01", amount=7, status="completed")])
    march, april = sorted(outcomes.net_sales_quality(tickets, frame(spark, "shops", [shop("ST1")])).collect(), key=lambda r: r.month)
    assert [float(march[c]) for c in ("net_gmv", "cancelled_gmv", "voided_gmv", "returned_gmv", "undone_gmv")] == [25, 0, 30, 45, 50]
    assert march.undone_tickets == 1 and march.loss_rate == pytest.approx(0.75)
    assert april.net_gmv == 0 and april.loss_rate is None and april.undone_tickets == 0


def test_failed_counter_hours_are_left_out(spark):
    shops = frame(spark, "shops", [shop("ST1"), shop("ST2"), shop("ST3"), shop("ST4", size=0)])
    tickets = frame(spark, "pos_tickets", [ticket("A", "2024-03-01", hour=10), ticket("B", "2024-03-01", hour=11),
                                           ticket("C", "2024-03-01", "ST2", hour=10), ticket("D", "2024-03-01", "ST3", hour=9)])
    counts = [("ST1", "P1", 10, 4), ("ST1", "P2", 10, 6), ("ST1", "P1", 11, 5), ("ST1", "P2", 11, None),
              ("ST2", "P1", 10, 2), ("ST4", "P1", 10, 3)]
    footfall = frame(spark, "footfall", [dict(store_id=s, counter_id=f"{s}-{p}", hour_start=ts("2024-03-01", h), visitors=n)
                                         for s, p, h, n in counts])
    found = {r.store_id: r for r in outcomes.store_traffic_conversion(tickets, shops, footfall).collect()}
    assert set(found) == {"ST1", "ST2", "ST4"}  # ST3 has no counter
    assert (found["ST1"].visitors, found["ST1"].tickets, found["ST1"].conversion) == (10, 1, 0.1)
    # Medians: 0.06 visitors per m2 over two stores, conversion 0.1 over 0.1, 0.5 and 0.
    assert [found[s].problem for s in ("ST1", "ST2", "ST4")] == ["NONE", "TRAFFIC", None]


def test_causes_of_stock_gaps(spark):
    gaps = spark.createDataFrame([(s, i, D("2024-12-24"), D("2024-12-27"), 10.0, 40.0) for s, i in (
        ("ST1", "OUT"), ("ST1", "SLOW"), ("ST1", "NONE"), ("ST1", "LATE"), ("ST2", "SLOW"))],
        "store_id string, item_id string, gap_start date, gap_end date, avg_daily_gmv double, lost_gmv double")
    stock = [("OUT", "2024-12-20", 3), ("OUT", "2024-12-25", 0), ("OUT", "2024-12-26", None), ("OUT", "2024-12-27", 5),
             ("SLOW", "2024-12-01", 9), ("LATE", "2024-12-27", 2)]
    inventory = frame(spark, "inventory_snapshots", [dict(store_id="ST1", item_id=i, snapshot_date=D(d), on_hand=n) for i, d, n in stock])
    days = [("ST1", "2024-12-25")] + [("ST2", f"2024-12-{d}") for d in range(23, 29)]
    calendar = frame(spark, "store_calendar", [dict(store_id=s, calendar_date=D(d)) for s, d in days])
    found = {(r.store_id, r.item_id): (r.open_days, r.empty_days, r.unknown_days, r.cause, r.confirmed_lost_gmv)
             for r in outcomes.stock_gap_causes(gaps, inventory, calendar).collect()}
    assert found == {("ST1", "OUT"): (3, 1, 0, "STOCK_OUT", 10.0),  # empty on the 25th (closed) and 26th
                     ("ST1", "SLOW"): (3, 0, 0, "SLOW_SELLER", 0.0), ("ST1", "NONE"): (3, 0, 3, "UNKNOWN", 0.0),
                     ("ST1", "LATE"): (3, 0, 2, "UNKNOWN", 0.0), ("ST2", "SLOW"): (0, 0, 0, "CLOSED", 0.0)}


def test_causes_of_stock_gaps_bring_lines_and_tickets_together_once(spark, small_dir):
    """The gaps and the last day of all sales come from the daily sales that the job has written."""
    files = jobs.stock_gap_causes(spark, small_dir).inputFiles()
    assert any("daily_sales" in f for f in files) and not any("pos_ticket_lines" in f for f in files)


def test_gaps_from_kept_daily_sales(spark):
    """Repeated rows, and rows without a day, item or amount, count as they do without keeping."""
    rows = [("S", "I", "2024-03-01", 2, 5), ("S", "I", "2024-03-01", 2, 5), ("S", "I", "2024-03-09", 1, 3), ("S", "J", "2024-03-02", 1, None),
            ("S", "J", None, 4, 9), ("S", None, "2024-03-03", 1, 1), (None, "I", "2024-03-12", 1, 1)]
    sales = spark.createDataFrame([(s, i, d and D(d), n, a) for s, i, d, n, a in rows],
                                  "store_id string, item_id string, sale_date date, quantity bigint, gmv int")
    kept = []

    def keep(daily):
        kept.append(daily.collect())
        return spark.createDataFrame(kept[0], daily.schema)

    found = sorted(stock.gap_rows(sales, keep=keep).collect(), key=str)
    assert found == sorted(stock.gap_rows(sales).collect(), key=str) and len(kept) == 1
    assert {(r.store_id, r.item_id, r.gap_start.day, r.gap_end.day) for r in found} == {
        ("S", "I", 2, 8), ("S", "I", 10, 12), ("S", "J", 3, 12), ("S", None, 4, 12)}


def test_items_in_shared_baskets(spark):
    tickets = frame(spark, "pos_tickets", [ticket(t, "2024-03-01") for t in "1234"] + [ticket("5", "2024-03-01", status="VOIDED")])
    lines = frame(spark, "pos_ticket_lines", [
        line("1", 1, "A"), line("1", 2, "B"), line("1", 3, "A"), line("2", 1, "B"), line("2", 2, "A"), line("2", 3, "C"),
        line("3", 1, "A"), line("3", 2, "B", qty=0), line("4", 1, "C"), line("4", 2, "X"), line("5", 1, "B"), line("5", 2, "C")])
    found = {(r.item_a, r.item_b): r for r in outcomes.basket_affinity(
        tickets, lines, frame(spark, "product_catalog", [product(i) for i in "ABC"])).collect()}
    assert {k: r.baskets_both for k, r in found.items()} == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    r = found["A", "B"]
    assert (r.baskets_a, r.baskets_b, r.support, r.confidence_ba) == (3, 2, 0.5, 1.0)
    assert r.confidence_ab == pytest.approx(2 / 3) and r.lift == pytest.approx(2 * 4 / 6)
