"""Certified ranking, weekly change and campaign effect, by hand-computed cases.  All rows are made up for the tests."""

import datetime as dt
from statistics import mean, variance

import pytest
from builders import frame, line, product, promo, shop, ticket, ts

from storepulse.functions.stats import t_two_sided_p
from storepulse.operators import certified, drivers, experiment

D = dt.date.fromisoformat


def opening(store, day, first=8, last=18):
    return dict(store_id=store, calendar_date=D(day), opens_at=first and ts(day, first), closes_at=last and ts(day, last))


def test_each_excluded_row_is_listed_with_its_rule(spark):
    shops = frame(spark, "shops", [shop("ST1", size=10), shop("ST2", size=0), shop("ST3"), shop("ST4", opening="2024-03-02"), shop("ST5", opening=None)])
    tickets = frame(spark, "pos_tickets", [
        ticket("OK", "2024-03-01", amount=10), ticket("OFF", "2024-03-01", amount=50), ticket("NEG", "2024-03-01", amount=-5),
        ticket("FAR", "2024-03-01", "??", amount=0), ticket("LOW", "2024-03-01", status="completed"), ticket("GONE", "2024-03-01", status="VOIDED"),
        ticket("TWO", "2024-03-02", "ST2", amount=7)])
    lines = frame(spark, "pos_ticket_lines", [line("OFF", 1, "I", 4, 10), line("OFF", 2, "I", 0, 10), line("OFF", 3, "I", -1, -2), line("OK", 1, "I", 1, 10.01)])
    judged = certified.judged_tickets(tickets, lines, shops)
    listed = {(r.record_id, r.rule, r.action, float(r.value)) for r in certified.remediation(judged, lines).collect()}
    assert listed == {("NEG", "TOTAL_NOT_POSITIVE", "EXCLUDED", -5), ("FAR", "STORE_NOT_IN_SHOPS", "EXCLUDED", 0), ("FAR", "TOTAL_NOT_POSITIVE", "EXCLUDED", 0),
                      ("LOW", "STATUS_UNKNOWN", "EXCLUDED", 10), ("OFF-02", "QUANTITY_NOT_POSITIVE", "EXCLUDED", 0),
                      ("OFF-03", "QUANTITY_NOT_POSITIVE", "EXCLUDED", 2), ("OFF-03", "PRICE_NEGATIVE", "EXCLUDED", 2), ("OFF", "TICKET_MISMATCH", "REVALUED", 50)}
    calendar = frame(spark, "store_calendar", [opening("ST3", "2024-03-01", None, None), opening("ST3", "2024-03-02")])
    found = {(r.sale_date.day, r.store_id): (r.status, float(r.gmv), r.tickets, r.gmv_per_sqm, r["rank"])
             for r in certified.certified_store_ranking(judged, shops, calendar).collect()}
    assert found == {(1, "ST1"): ("CERTIFIED", 50, 2, 5.0, 1), (1, "ST2"): ("DATA_DELAYED", 0, 0, None, None), (1, "ST3"): ("CLOSED", 0, 0, None, None),
                     (2, "ST1"): ("DATA_DELAYED", 0, 0, None, None), (2, "ST2"): ("CERTIFIED", 7, 1, None, None),
                     (2, "ST3"): ("DATA_DELAYED", 0, 0, None, None), (2, "ST4"): ("DATA_DELAYED", 0, 0, None, None)}


def test_effects_add_up_to_the_weekly_change(spark):
    shops = frame(spark, "shops", [shop("ST1"), shop("ST2", fmt="EXPRESS"), shop("ST3")])
    calendar = frame(spark, "store_calendar", [opening("ST1", "2024-03-04", 8, 18), opening("ST1", "2024-03-11", 8, 13), opening("ST2", "2024-03-04"),
                                               opening("ST1", "2024-03-18", None, None), opening("ST1", "2024-03-12", 9, 9)])
    sold = [("2024-03-02", 99), ("2024-03-05", 10), ("2024-03-06", 30), ("2024-03-12", 25), ("2024-03-13", 25), ("2024-03-13", 40), ("2024-03-24", 99)]
    tickets = frame(spark, "pos_tickets", [ticket(f"T{i}", day, amount=amount) for i, (day, amount) in enumerate(sold)] + [ticket("X", "2024-04-09", "ST3")])
    found = {(r.format, r.week_start.day): r for r in drivers.weekly_change_drivers(tickets, shops, calendar).collect()}
    assert set(found) == {(f, d) for f in ("SUPERMERCADO", "EXPRESS") for d in (10, 17)}  # whole weeks but the first
    r = found["SUPERMERCADO", 10]
    assert (float(r.gmv), float(r.change)) == (90, 50)
    # From 2 tickets of 20 in 10 hours to 3 tickets of 30 in 5 hours.
    assert (r.hours_effect, r.traffic_effect, r.ticket_effect) == pytest.approx((-20, 40, 30))
    assert found["SUPERMERCADO", 17].change == -90 and found["SUPERMERCADO", 17].hours_effect is None and found["EXPRESS", 10].traffic_effect is None


def test_campaign_effect_with_unequal_groups(spark):
    """Treated stores start larger and gain more; a treated store sells only toys, and a control store nothing."""
    promos = frame(spark, "promo_assignments", [promo(s, "P", v) for s, v in (("T1", "TREATMENT"), ("T2", "TREATMENT"), ("C1", "CONTROL"), ("C2", "CONTROL"), ("C3", None))])
    products = frame(spark, "product_catalog", [product("FOOD", "FOOD", cost=1), product("TOY", "TOY", cost=None)])
    base, test = "2024-08-01", "2024-09-10"
    sales = [("T1", base, "FOOD", 60), ("T1", test, "FOOD", 120), ("T2", test, "TOY", 6), ("C1", base, "FOOD", 6), ("C1", test, "FOOD", 12),
             ("C2", base, "FOOD", 12), ("T1", "2024-10-13", "FOOD", 999), ("??", test, "FOOD", 999)]
    tickets = frame(spark, "pos_tickets", [ticket(f"K{i}", day, store) for i, (store, day, _, _) in enumerate(sales)])
    lines = frame(spark, "pos_ticket_lines", [line(f"K{i}", 1, item, n, 3) for i, (_, _, item, n) in enumerate(sales)])
    found = {r.category: r for r in experiment.campaign_incremental_effect(tickets, lines, products, experiment.ab_assignment(promos, "P")).collect()}
    treated, control = [10 * 2.0, 0.0], [1 * 2.0, -2 * 2.0, 0.0]  # weekly change of margin per store
    food = found["FOOD"]
    assert food.units_effect == pytest.approx(5 - -1 / 3) and food.gmv_effect == pytest.approx(15 - -1) and food.margin_effect == pytest.approx(mean(treated) - mean(control))
    a, b = variance(treated) / 2, variance(control) / 3
    assert food.margin_p_value == pytest.approx(t_two_sided_p((mean(treated) - mean(control)) / (a + b) ** 0.5, (a + b) ** 2 / (a * a + b * b / 2)))
    assert (found["TOY"].units_effect, found["TOY"].margin_effect, found["TOY"].margin_p_value) == (0.5, 0, pytest.approx(1))
    alone = experiment.ab_assignment(frame(spark, "promo_assignments", [promo("T1", "P", "TREATMENT")]), "P")
    assert [tuple(r)[1:] for r in experiment.campaign_incremental_effect(tickets, lines, products, alone).collect()] == [(None,) * 4]
