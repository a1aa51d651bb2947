"""The control table on a made-up feed with resends, orphans and missing values."""

from builders import frame, line, product, promo, shop, ticket, ts, vendor
from pyspark.sql import functions as F

from storepulse.operators import quality


def made_up(spark):
    late = ts("2024-03-05")
    tickets = [ticket("A", "2024-03-01"), ticket("A", "2024-03-01", amount=-1, ingested=late), ticket("B", "2024-03-02", store="??", loyalty="true"),
               ticket("C", "2024-03-02"), ticket("C", "2024-03-02", ingested=late) | {"total_amount": None}]
    lines = [line("A", 1, "I", 0), line("A", 1, "I", 2, 5, ingested=late), line("A", 2, "?", 1, -3), line("X", 1, "I"), line("X", 1, "I"),
             line("B", 1, "I", 1, 0) | {"was_on_promo": None}, line("C", 1, "I") | {"transaction_id": None}]
    return (frame(spark, "pos_tickets", tickets), frame(spark, "pos_ticket_lines", lines), frame(spark, "shops", [shop("ST1")]),
            frame(spark, "product_catalog", [product("I"), product("J", cost=None)]), frame(spark, "vendor_master", [vendor("V")]),
            frame(spark, "promo_assignments", [promo("ST1", variant="?")]))


def test_every_rule_counts_as_it_does_alone(spark):
    tickets, lines, shops, products, vendors, promos = tables = made_up(spark)
    found = {r.rule: r.n for r in quality.dq_report(*tables).collect()}
    alone = [r.rule for df in (quality.dq_referential(tickets, lines, shops, products, vendors), quality.dq_cost_price(lines, products),
                               quality.dq_financial_validity(tickets, lines, products)) for r in df.collect()]
    assert {rule: found[rule] for rule in alone} == {rule: alone.count(rule) for rule in alone}
    assert (found["DUPLICATE_TICKET"], found["DUPLICATE_LINE"], found["QUANTITY_NOT_POSITIVE"], found["PRICE_NEGATIVE"]) == (2, 2, 0, 1)
    assert found["UNKNOWN_VARIANT"] == 1 and found["COST_MISSING"] == 1 and found["COST_ZERO"] == 0


def test_the_feed_is_read_twice(spark):
    """Once for duplicates, and once for the newest rows that all other rules judge."""
    tickets, lines, *masters = made_up(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(key):
        read.add(1)
        return key

    lines = lines.withColumn("transaction_item_id", F.udf(counted)("transaction_item_id"))
    quality.dq_report(tickets, lines, *masters).collect()
    assert read.value == 2 * lines.count()
