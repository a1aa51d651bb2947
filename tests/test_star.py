"""The nightly build of the star schema.  All rows are made up for the tests."""

from builders import frame, line, product, promo, shop, ticket, ts, vendor

from storepulse.plans import star
from storepulse.session import work_dir


def tables(spark):
    tickets = [ticket("A", "2024-03-01", customer="C1"), ticket("B", "2024-03-02", status="VOIDED"), ticket("X", "2024-03-02", store="??")]
    lines = [line("A", 1, "I", 2, 5), line("A", 1, "I", 3, 5, ingested=ts("2024-03-03")), line("A", 2, "J"), line("A", 3, "?"), line("B", 1, "I"),
             line("X", 1, "J")]
    return (frame(spark, "pos_tickets", tickets), frame(spark, "pos_ticket_lines", lines), frame(spark, "shops", [shop("ST1")]),
            frame(spark, "product_catalog", [product("I"), product("J")]), frame(spark, "vendor_master", [vendor("PRV0001")]),
            frame(spark, "promo_assignments", [promo("ST1")]))


def test_all_tables_come_from_lines_joined_once(spark):
    target = work_dir(spark, "test")
    found = {r.table: (r.rows, r.key_collisions) for r in star.star_schema_refresh(*tables(spark), "salt", target).collect()}
    assert found == {"dim_date": (2, 0), "dim_store": (2, 0), "dim_product": (3, 0), "dim_vendor": (2, 0), "dim_promotion": (2, 0), "dim_customer": (2, 0),
                     "dim_customer_cohort": found["dim_customer_cohort"], "fact_sales_item": (4, 0), "fact_store_daily": (1, 0),
                     "fact_vendor_category_daily": (1, 0), "fact_customer_retention_monthly": found["fact_customer_retention_monthly"]}
    assert spark.read.parquet(f"{target}/sold_lines").count() == 4
    assert [(r.tickets, r.units) for r in spark.read.parquet(f"{target}/fact_store_daily").collect()] == [(1, 5)]


def test_skus_are_counted_without_a_set_of_items(spark, capsys):
    tickets, lines, shops, products, *_ = tables(spark)
    mart = star.fact_vendor_category_daily(tickets, lines, shops, products.union(products))  # a catalog whose rows came twice
    assert [r.active_skus for r in mart.collect()] == [2]
    mart.explain()
    assert "distinct" not in capsys.readouterr().out
