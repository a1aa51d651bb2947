"""Stock-gap summaries, the north-star value and dimensions, by one hand-computed case.  All rows are made up for the tests."""

import datetime as dt

import pytest
from builders import frame, line, product, promo, shop, ticket, vendor

from storepulse.operators import kpi, stock
from storepulse.plans import star

LOST_I, LOST_K = 40 / 28 * 4, 28 / 28 * 4  # prior daily average over 28 days, times the four days without sales


@pytest.fixture(scope="module")
def tables(spark):
    """ST1 sells both items on the 1st and the 6th, ST2 one of them on the 6th."""
    tickets = [ticket("A", "2024-03-01", amount=100), ticket("B", "2024-03-06", amount=50), ticket("C", "2024-03-06", "ST2", amount=25),
               ticket("D", "2024-03-06", "ST2", amount=99, status="VOIDED")]
    lines = [line("A", 1, "I", 4, 10), line("A", 2, "K", 1, 28), line("B", 1, "I", 1, 10), line("B", 2, "K", 1, 28), line("C", 1, "I", 1, 10),
             line("D", 1, "OLD", 9, 9)]
    products = [product("I", "FOOD", cost=6), product("K", "TOYS", vendor_id=None, cost=None), product("OLD")]
    return (frame(spark, "pos_tickets", tickets), frame(spark, "pos_ticket_lines", lines),
            frame(spark, "shops", [shop("ST1", size=100), shop("ST2", size=50)]), frame(spark, "product_catalog", products))


def test_stock_gap_summaries(spark, tables):
    vendors = frame(spark, "vendor_master", [vendor("PRV0001", "First")])
    gaps = stock.gaps_with_category(*tables).cache()
    total = stock.stock_gap_totals(gaps).first()
    assert (total.gaps, total.lost_gmv) == (2, pytest.approx(LOST_I + LOST_K))
    assert [r.item_id for r in stock.stock_gaps_top(gaps, 1).collect()] == ["I"]
    assert [(r.category, r.gaps, r.lost_gmv) for r in stock.stock_gaps_by_category(gaps).collect()] == [
        ("FOOD", 1, pytest.approx(LOST_I)), ("TOYS", 1, pytest.approx(LOST_K))]
    assert [(r.vendor_id, r.vendor_name) for r in stock.stock_gaps_by_vendor(gaps, vendors).collect()] == [
        ("PRV0001", "First"), (None, "VENDOR_NO_ENCONTRADO")]
    assert [(r.store_id, r.gaps) for r in stock.stock_gaps_by_store(gaps, tables[2]).collect()] == [("ST1", 2)]


def test_north_star_and_its_index(tables):
    lost = LOST_I + LOST_K
    available = 1 - lost / (106 + lost)
    found = {r.store_id: tuple(r)[1:] for r in kpi.north_star(*tables).collect()}
    assert found["ST1"] == pytest.approx((1.5, 0.4, available, 1.5 * 0.4 * available))  # margin of item I only: K has no known cost
    assert found["ST2"] == pytest.approx((0.5, 0.4, 1, 0.2))
    index = {r.store_id: (r.productivity, r.margin_index, r.experience, r["index"]) for r in kpi.north_star_indexed(*tables).collect()}
    assert index["ST1"] == pytest.approx((1, 1, 1, available)) and index["ST2"] == pytest.approx((0, 1, 0.5, 0))


def test_product_and_promotion_dimensions(spark, tables):
    tickets, lines, _, products = tables
    found = {r.item_id: (r.last_sale, r.is_active) for r in star.dim_product(products, tickets, lines, active_days=1).collect()}
    assert found == {"I": (dt.date(2024, 3, 6), True), "K": (dt.date(2024, 3, 6), True), "OLD": (None, False), "UNKNOWN": (None, False)}
    promos = frame(spark, "promo_assignments", [promo("ST1"), promo("ST2"), promo("ST1", variant="TREATMENT"), promo("ST1", start=None)])
    rows = star.dim_promotion(promos).collect()
    assert len(rows) == 4 == len({r.promotion_key for r in rows}) and [r.promo_name for r in rows if r.promotion_key == 0] == ["SIN_PROMOCION"]
