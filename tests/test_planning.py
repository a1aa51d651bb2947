"""Assortment gaps, transfers and forecasts.  All rows built here are made up for the tests."""

import datetime as dt

import pytest
from builders import frame, line, product, shop, ticket
from pyspark.sql import functions as F

from storepulse.operators import assortment, forecast
from storepulse.sources import load_tables

D = dt.date.fromisoformat


def sales(spark, rows):
    """Tickets and lines from (store, item, day, quantity, price)."""
    tickets = [ticket(f"T{n}", day, store) for n, (store, _, day, _, _) in enumerate(rows)]
    lines = [line(f"T{n}", 1, item, qty, price) for n, (_, item, _, qty, price) in enumerate(rows)]
    return frame(spark, "pos_tickets", tickets), frame(spark, "pos_ticket_lines", lines)


def test_item_that_most_peers_sell(spark):
    tickets, lines = sales(spark, [
        ("ST1", "A", "2024-05-31", 1, 60), ("ST1", "B", "2024-02-29", 1, 5),  # the window starts on 1 March
        ("ST2", "A", "2024-05-01", 1, 10), ("ST2", "B", "2024-03-01", 2, 10), ("ST3", "B", "2024-05-01", 1, 10), ("ST3", "C", "2024-05-01", 1, 20),
        ("ST4", "B", "2024-01-01", 1, 10), ("XX1", "C", "2024-05-01", 1, 10)])
    shops = frame(spark, "shops", [shop(s) for s in ("ST1", "ST2", "ST3", "ST4")] + [shop("XX1", "EXPRESS")])
    found = assortment.assortment_gaps(tickets, lines, shops, frame(spark, "product_catalog", [product(i) for i in "ABC"])).collect()
    assert {(r.store_id, r.item_id): (r.peers, r.peers_selling, r.expected_gmv, r.last_sale) for r in found} == {
        ("ST1", "B"): (2, 2, 60 * 30 / 60, D("2024-02-29")), ("ST1", "C"): (2, 1, 60 * 20 / 60, None),
        ("ST2", "C"): (2, 1, 30 * 20 / 90, None), ("ST3", "A"): (2, 2, 30 * 70 / 90, None)}


def test_spare_units_go_to_empty_stores(spark):
    """Spare: ST1 7, ST2 4.  Needed: ST3 5, ST4 and ST5 3 each.  The rest of the 11 needed units finds nothing left."""
    tickets, lines = sales(spark, [("ST3", "A", "2024-05-31", 5, 1), ("ST4", "A", "2024-05-31", 3, 1), ("ST5", "A", "2024-05-04", 4, 1),
                                   ("ST5", "A", "2024-05-03", 9, 1), ("ST1", "A", "2024-05-31", 2, 1), ("ST6", "A", "2024-05-31", 9, 1)])
    stock = [("ST1", "2024-05-01", 9), ("ST1", "2024-05-20", None), ("ST2", "2024-05-01", 4), ("ST2", "2024-06-01", 99), ("ST3", "2024-05-01", 8),
             ("ST3", "2024-05-02", 0), ("ST4", "2024-05-01", -1), ("ST5", "2024-05-01", 0), ("FAR", "2024-05-01", 50)]
    shops = frame(spark, "shops", [shop(f"ST{n}") for n in range(1, 7)] + [shop("FAR", country="PE")])
    inventory = frame(spark, "inventory_snapshots", [dict(store_id=s, item_id="A", snapshot_date=D(d), on_hand=n) for s, d, n in stock])
    found = assortment.stock_transfer_plan(tickets, lines, shops, frame(spark, "product_catalog", [product("A")]), inventory).collect()
    assert {(r.from_store, r.to_store): r.units for r in found} == {("ST1", "ST3"): 5, ("ST1", "ST5"): 2, ("ST2", "ST5"): 2, ("ST2", "ST4"): 2}
    assert {r.region for r in found} == {"AR-1"}


def squared_error(rows, forecast_of, actual):
    return sum((forecast_of(r) - float(actual(r))) ** 2 for r in rows)


def test_demand_forecast_is_tested_blindly(spark, small_dir):
    t = load_tables(spark, small_dir)
    tables = t.tickets, t.lines, t.shops, t.products
    rows = forecast.demand_forecast(*tables).collect()
    end = forecast.ticket_lines(t.tickets, t.lines, t.shops).join(t.products, "item_id").agg(F.max("sale_date")).first()[0]
    earlier = {(r.store_id, r.item_id): r.next_forecast for r in forecast.demand_forecast(*tables, as_of=end - dt.timedelta(28)).collect()}
    assert {(r.store_id, r.item_id): r.test_forecast for r in rows if r.test_forecast is not None} == pytest.approx(earlier)
    assert all(r.next_forecast >= 0 for r in rows)


def test_demand_forecast_beats_the_average(spark, mid_dir):
    t = load_tables(spark, mid_dir)
    sold = forecast.ticket_lines(t.tickets, t.lines, t.shops)
    first, end = sold.agg(F.min("sale_date"), F.max("sale_date")).first()
    before = end - dt.timedelta(28)
    units = sold.where(F.col("sale_date") <= F.lit(before)).groupBy("store_id", "item_id").agg(F.sum("quantity").alias("n")).collect()
    average = {(r.store_id, r.item_id): 28 * r.n / ((before - first).days + 1) for r in units}
    rows = [r for r in forecast.demand_forecast(t.tickets, t.lines, t.shops, t.products).collect() if r.test_forecast is not None]
    plain = squared_error(rows, lambda r: average[r.store_id, r.item_id], lambda r: r.recent_units)
    assert squared_error(rows, lambda r: r.test_forecast, lambda r: r.recent_units) < 0.98 * plain


def test_short_history_goes_on_as_it_was(spark):
    tickets, lines = sales(spark, [("ST1", "A", "2024-05-01", 2, 1), ("ST1", "A", "2024-05-10", 3, 1)])
    shops, products = frame(spark, "shops", [shop("ST1")]), frame(spark, "product_catalog", [product("A")])
    (row,) = forecast.demand_forecast(tickets, lines, shops, products).collect()
    assert (row.recent_units, row.test_forecast, row.next_forecast) == (5, None, pytest.approx(5 * 28 / 10))
    assert forecast.demand_forecast(tickets.limit(0), lines, shops, products).count() == 0


def test_return_forecast_knows_who_comes_back(spark, mid_dir):
    tickets = load_tables(spark, mid_dir).tickets
    token = F.sha2("customer_id", 256)
    rows = forecast.loyalty_return_forecast(tickets, token).collect()
    tested = [r for r in rows if r.test_probability is not None]
    share = sum(r.returned for r in tested) / len(tested)
    assert squared_error(tested, lambda r: r.test_probability, lambda r: r.returned) < 0.8 * len(tested) * share * (1 - share)
    earlier = forecast.loyalty_return_forecast(tickets, token, as_of=max(r.last_purchase for r in rows) - dt.timedelta(30)).collect()
    assert {r.customer_token: r.test_probability for r in tested} == pytest.approx({r.customer_token: r.return_probability for r in earlier})


def test_return_forecast_of_a_single_purchase(spark):
    bought = frame(spark, "pos_tickets", [ticket("T1", "2024-05-01", customer="C1", loyalty="TRUE"), ticket("T2", "2024-05-01", loyalty="true")])
    (row,) = forecast.loyalty_return_forecast(bought, F.col("customer_id")).collect()
    assert tuple(row) == ("C1", D("2024-05-01"), 1, 0.5, None, True)
    assert forecast.loyalty_return_forecast(bought.limit(0), F.col("customer_id")).count() == 0
