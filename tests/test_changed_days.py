"""Days that lose all their rows, late versions, replaced inputs and the best-selling item.

All tickets here are made up for the tests.
"""

import datetime as dt
import math
import tempfile

import pytest
from builders import frame, line, product, shop, ticket, ts

from storepulse.functions.stats import t_two_sided_p
from storepulse.operators import margin, sales, stock
from storepulse.plans import pipeline, tables


def test_ticket_that_leaves_its_day_is_not_kept_twice(spark):
    shops = frame(spark, "shops", [shop("ST1")])
    root = tempfile.mkdtemp()
    first = frame(spark, "pos_tickets", [ticket("T1", "2024-03-01")])
    moved = frame(spark, "pos_tickets", [ticket("T1", "2024-03-02", ingested=ts("2024-03-05"))])
    pipeline.merge_core_tickets(spark, first, shops, f"{root}/core", f"{root}/scratch")
    for _ in range(2):  # the second run changes nothing
        core = pipeline.merge_core_tickets(spark, moved, shops, f"{root}/core", f"{root}/scratch")
        assert [(r.transaction_id, r.sale_date, r.version) for r in core.collect()] == [("T1", dt.date(2024, 3, 2), 2)]


def test_close_clears_a_day_whose_sales_were_voided(spark):
    shops = frame(spark, "shops", [shop("ST1")])
    path = tempfile.mkdtemp() + "/mart"
    sold = [ticket("T1", "2024-03-01", amount=50)]
    voided = [*sold, ticket("T1", "2024-03-01", amount=50, status="VOIDED", ingested=ts("2024-03-02", 9))]
    first = pipeline.nightly_close(frame(spark, "pos_tickets", sold), shops, dt.date(2024, 3, 1), path)
    assert [float(r.gmv) for r in first.collect()] == [50.0]
    for _ in range(2):
        assert pipeline.nightly_close(frame(spark, "pos_tickets", voided), shops, dt.date(2024, 3, 2), path).collect() == []


def test_large_day_is_written_as_several_files(spark):
    path = tempfile.mkdtemp() + "/days"
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000).selectExpr("id", "hex(xxhash64(id)) as x", "date'2024-03-01' as day")
        tables.write_partitioned(rows.repartition(8), path, "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(path).inputFiles()) > 1


def test_replaced_input_gives_new_result_in_the_same_session(spark):
    path = tempfile.mkdtemp() + "/tickets"
    for amount in (10, 30):
        frame(spark, "pos_tickets", [ticket("T1", "2024-03-01", amount=amount)]).write.mode("overwrite").parquet(path)
        assert float(sales.store_day_sales(spark.read.parquet(path)).first().gmv) == amount


def test_items_are_summed_before_the_product_join(spark):
    """A dominant item beside a rare one, without broadcasts."""
    tickets = frame(spark, "pos_tickets", [ticket(f"T{i}", "2024-03-01") for i in range(60)] + [ticket("T99", "2024-03-05")])
    lines = frame(spark, "pos_ticket_lines", [line(f"T{i}", 1, "BAG", qty=2, price=3) for i in range(60)]
                  + [line("T99", 1, "RARE", qty=1, price=8)])
    shops = frame(spark, "shops", [shop("ST1")])
    products = frame(spark, "product_catalog", [product("BAG", cost=1), product("RARE", cost=4)])
    found = {r.item_id: r for r in margin.sku_velocity(tickets, lines, products).collect()}
    assert (found["BAG"].units, found["BAG"].sale_days, found["RARE"].units) == (120, 1, 1)
    gaps = stock.gaps_with_category(tickets, lines, shops, products).collect()
    assert [(g.item_id, g.gap_start, g.gap_days) for g in gaps] == [("BAG", dt.date(2024, 3, 2), 4)]
    assert math.isclose(gaps[0].lost_gmv, 360 / 28 * 4)


@pytest.mark.parametrize("t, df, expected", [(0, 5, 1.0), (1, 1, 0.5), (math.sqrt(2), 2, 1 - 1 / math.sqrt(2)),
                                             (2.228138852, 10, 0.05), (1.959963985, 1e7, 0.05)])
def test_p_values_of_the_t_distribution(t, df, expected):
    """Closed forms for one and two degrees of freedom, and table values."""
    assert math.isclose(t_two_sided_p(t, df), expected, rel_tol=1e-6)
