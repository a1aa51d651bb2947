"""Hand-computed cases for the rules where a naive implementation goes wrong."""

import datetime as dt
import math

import pytest

from builders import frame, line, product, promo, shop, ticket, vendor
from storepulse.functions.stats import t_two_sided_p
from storepulse.operators import base, cohorts, experiment, kpi, promo as promo_ops, sales, stock

D = dt.date.fromisoformat


def test_size_zero_store_has_null_productivity_and_normal_flag(spark):
    shops = frame(spark, "shops", [shop("ST1", size=0), shop("ST2", size=100), shop("ST3", size=50)])
    tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-05-01", "ST1", 100),
                                           ticket("T2", "2024-05-01", "ST2", 50),
                                           ticket("T3", "2024-05-02", "ST3", 10)])
    rows = {r.store_id: r for r in sales.store_productivity(tickets, shops).collect()}
    assert rows["ST1"].gmv_per_sqm is None and rows["ST1"].flag == "NORMAL"
    assert rows["ST1"].rank == 3  # nulls rank last
    assert rows["ST3"].flag == "BAJO_RENDIMIENTO"


def test_comp_sales_opening_boundary_and_leap_day(spark):
    # Anchor 2024-02-29: current 2024-01-01..02-29, prior 2023-01-01..2023-02-28; opening limit 2022-12-01.
    shops = frame(spark, "shops", [shop("IN", opening="2022-12-01"), shop("OUT", opening="2022-12-02")])
    tickets = frame(spark, "pos_tickets", [
        ticket("A1", "2024-02-29", "IN", 30), ticket("A2", "2023-02-28", "IN", 20),
        ticket("A3", "2023-03-01", "IN", 999),  # after the prior end: not counted
        ticket("B1", "2024-01-10", "OUT", 30), ticket("B2", "2023-01-10", "OUT", 20)])
    rows = sales.comp_sales(tickets, shops).collect()
    assert [r.store_id for r in rows] == ["IN"]
    assert float(rows[0].store_gmv_prior) == 20.0 and rows[0].store_growth == pytest.approx(0.5)


def test_cohort_month_boundary_and_ticket_means(spark):
    rows = [ticket("T1", "2023-12-31", customer="C1", loyalty="TRUE", amount=10),
            ticket("T2", "2024-01-01", customer="C1", loyalty="true", amount=10),
            ticket("T3", "2024-01-02", customer="C1", loyalty="true", amount=40),
            ticket("T4", "2023-12-05", customer="C2", loyalty="True", amount=5),
            ticket("T5", "2024-01-03", customer="C2", loyalty="true", amount=100),
            ticket("T6", "2024-01-04", customer="", loyalty="true", amount=7)]  # empty id: not a customer
    tickets = frame(spark, "pos_tickets", rows)
    cm = cohorts.cohort_retention_customer_mean(tickets).collect()[0]
    pooled = cohorts.cohort_retention_pooled(tickets).collect()[0]
    assert cm.cohort_month == D("2023-12-01") and cm.cohort_customers == 2
    assert cm.m1_retention == 1.0
    # Month 1: C1 averages (10+40)/2 = 25, C2 averages 100 -> customer mean 62.5; pooled 150/3 = 50.
    assert cm.m1_avg_ticket == pytest.approx(62.5)
    assert pooled.m1_avg_ticket == pytest.approx(50.0)
    assert cm.m2_trend == "SIN_DATOS" and cm.m1_trend == "CRECE"
    zero = cohorts.cohort_retention_zero_filled(tickets).collect()[0]
    assert zero.m2_retention == 0.0 and zero.m2_avg_ticket is None and pooled.m2_retention is None


def _gap_inputs(spark, sale_days):
    shops = frame(spark, "shops", [shop("ST1")])
    products = frame(spark, "product_catalog", [product("I1")])
    tickets = frame(spark, "pos_tickets", [ticket(f"T{i}", day, "ST1", 10) for i, day in enumerate(sale_days)])
    lines = frame(spark, "pos_ticket_lines", [line(f"T{i}", 1, "I1", 1, 10, day=day) for i, day in enumerate(sale_days)])
    return tickets, lines, shops, products


def test_gap_length_threshold(spark):
    tickets, lines, shops, products = _gap_inputs(spark, ["2024-03-01", "2024-03-04", "2024-03-08"])
    sales_df = base.sales_lines(tickets, lines, shops, products)
    gaps = {(r.gap_start, r.gap_days) for r in stock.gap_rows(sales_df, anchor=D("2024-03-31")).collect()}
    # 03-01 -> 03-04 leaves 2 days (dropped); 03-04 -> 03-08 leaves 3 (kept); 03-08 -> anchor+1 leaves 23.
    assert gaps == {(D("2024-03-05"), 3), (D("2024-03-09"), 23)}


def test_prior_window_is_the_28_days_before_the_gap(spark):
    tickets, lines, shops, products = _gap_inputs(spark, ["2024-02-03", "2024-02-04", "2024-03-02"])
    sales_df = base.sales_lines(tickets, lines, shops, products)
    gaps = {r.gap_start: r for r in stock.gap_rows(sales_df, anchor=D("2024-03-31")).collect()}
    # Gap after 03-02: window 02-04..03-02 holds 02-04 and 03-02 (02-03 is 28 days back, outside).
    assert gaps[D("2024-03-03")].avg_daily_units == pytest.approx(2 / 28)


def test_pareto_includes_the_crossing_category(spark):
    def run(shares):
        shops = frame(spark, "shops", [shop("ST1")])
        products = frame(spark, "product_catalog", [product(f"I{i}", category=f"C{i}") for i in range(3)])
        tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-01-01", "ST1", 100)])
        lines = frame(spark, "pos_ticket_lines", [line("T1", i + 1, f"I{i}", 1, s) for i, s in enumerate(shares)])
        return sales.pareto_from_tables(tickets, lines, shops, products).count()
    assert run([50, 30, 20]) == 2
    assert run([50, 29, 21]) == 3


def test_weeks_start_on_sunday(spark):
    shops = frame(spark, "shops", [shop("ST1")])
    tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-09-07", amount=1), ticket("T2", "2024-09-08", amount=2)])
    weeks = sorted(r.week_start for r in sales.weekly_gmv_by_format(tickets, shops).collect())
    assert weeks == [D("2024-09-01"), D("2024-09-08")]


def test_seasonality_cv_null_with_one_week_and_wow_skips_missing_weeks(spark):
    shops = frame(spark, "shops", [shop("ST1")])
    one = frame(spark, "pos_tickets", [ticket("T1", "2024-09-02", amount=5)])
    assert sales.seasonality_sensitivity(sales.weekly_gmv_by_format(one, shops)).collect()[0].cv is None
    three = frame(spark, "pos_tickets", [ticket("T1", "2024-09-02", amount=5), ticket("T2", "2024-09-23", amount=8),
                                         ticket("T3", "2024-09-30", amount=2)])
    moves = {(r.kind, r.rank): r for r in sales.wow_peaks_drops(sales.weekly_gmv_by_format(three, shops)).collect()}
    assert float(moves[("PEAK", 1)].change) == 3.0  # vs the previous observed week, not a zero week
    assert float(moves[("DROP", 1)].change) == -6.0


def test_assignment_rules(spark):
    promos = frame(spark, "promo_assignments", [
        promo("ST0008", variant="TREATMENT", name="Isla_Central_Q3_2024"),
        promo("S2", variant="CONTROL", name="Isla_Central_Q3_2024"),
        promo("S2", variant="TREATMENT", name="Isla_Central_Q3_2024"),
        promo("S3", variant="treatment ", name="Isla_Central_Q3_2024"),
        promo("S4", variant=None, name="Isla_Central_Q3_2024"),
        promo("S5", variant="TREATMENT", name="Other")])
    rows = {r.store_id: r for r in experiment.ab_assignment(promos).collect()}
    assert rows["ST0008"].experiment_group == "CONTROL" and rows["ST0008"].forced
    assert rows["S2"].experiment_group == "TREATMENT" and rows["S2"].had_conflict
    assert rows["S3"].experiment_group == "CONTROL" and rows["S3"].variants == ["treatment "]
    assert rows["S4"].variants == [] and not rows["S4"].had_conflict
    assert "S5" not in rows


def test_welch_with_identical_samples(spark):
    stats = spark.createDataFrame([(3, 3, 5.0, 5.0, 0.0, 0.0)], "na long, nb long, ma double, mb double, va double, vb double")
    r = experiment.welch(stats).collect()[0]
    assert r.t == 0.0 and r.df == 2.0 and r.p_value == pytest.approx(1.0)


def _t_density_tail(t, df, steps=200_000):
    """Brute-force two-sided tail by integrating the Student-t density (midpoint rule)."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    hi = abs(t) + 400.0
    h = (hi - abs(t)) / steps
    area = sum(c * (1 + ((abs(t) + (i + 0.5) * h) ** 2) / df) ** (-(df + 1) / 2) for i in range(steps)) * h
    return 2 * area


@pytest.mark.parametrize("t,df", [(0.4, 225.7), (2.1, 12.0), (-1.3, 4.5), (3.5, 60.0)])
def test_p_value_matches_numeric_integration(t, df):
    assert t_two_sided_p(t, df) == pytest.approx(_t_density_tail(t, df), abs=2e-6)


@pytest.mark.parametrize("n,expected_crit", [(2, 2.0), (100, 1.96)])
def test_ci_uses_fixed_critical_values(spark, n, expected_crit):
    # Equal unit variances: se = sqrt(2/n); df = 2 for n = 2 and 198 for n = 100.
    stats = spark.createDataFrame([(n, n, 1.0, 0.0, 1.0, 1.0)],
                                  "na long, nb long, ma double, mb double, va double, vb double")
    r = experiment.welch(stats).collect()[0]
    assert (r.ci_high - r.diff) / math.sqrt(2 / n) == pytest.approx(expected_crit)


def test_null_promo_flag_in_neither_bucket(spark):
    products = frame(spark, "product_catalog", [product("I1", category="C")])
    tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-01-01"), ticket("T2", "2024-01-01"),
                                           ticket("T3", "2024-01-01")])
    lines = frame(spark, "pos_ticket_lines", [line("T1", 1, "I1", 1, 5, promo=True),
                                              line("T2", 1, "I1", 1, 10, promo=False),
                                              line("T3", 1, "I1", 1, 100, promo=None)])
    r = promo_ops.promo_discount_proxy(tickets, lines, products).collect()[0]
    assert r.promo_avg_unit_price == 5.0 and r.non_promo_avg_unit_price == 10.0
    b = promo_ops.promo_basket_impact(tickets, lines, products).collect()[0]
    assert (b.promo_tickets, b.non_promo_tickets) == (1, 1)


def test_promo_only_category_is_mixed(spark):
    products = frame(spark, "product_catalog", [product("I1", category="C")])
    tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-01-01")])
    lines = frame(spark, "pos_ticket_lines", [line("T1", 1, "I1", 1, 5, promo=True)])
    b = promo_ops.promo_basket_impact(tickets, lines, products).collect()[0]
    assert b.ticket_uplift is None and b.label == "MIXTO_REVISAR_MARGEN"


def test_unknown_vendor_keeps_id_and_zero_cost_gives_null_gmroi(spark):
    from storepulse.operators import margin
    products = frame(spark, "product_catalog", [product("I1", vendor_id="PRV9999", cost=0)])
    vendors = frame(spark, "vendor_master", [vendor("PRV0001")])
    tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-01-01")])
    lines = frame(spark, "pos_ticket_lines", [line("T1", 1, "I1", 2, 5)])
    r = margin.gmroi_vendor_category(tickets, lines, products, vendors).collect()[0]
    assert r.vendor_id == "PRV9999" and r.vendor_name == "VENDOR_NO_ENCONTRADO"
    assert r.gmroi is None and r.flag == "OK"


def test_sustained_low_band_needs_consecutive_weeks(spark):
    def weeks(*starts):
        return spark.createDataFrame([("S1", D(w), "BELOW_P25") for w in starts], "store_id string, week_start date, band string")
    assert kpi.sustained_bands(weeks("2024-01-07", "2024-01-21")).count() == 0
    runs = kpi.sustained_bands(weeks("2024-01-07", "2024-01-14")).collect()
    assert len(runs) == 1 and runs[0].weeks == 2 and runs[0].kind == "LOW_2W"


def test_latest_row_wins_and_resends_do_not_double_count(spark):
    shops = frame(spark, "shops", [shop("ST1")])
    first = ticket("T1", "2024-05-01", "ST1", 10, ingested=dt.datetime(2024, 5, 1, 13, tzinfo=dt.timezone.utc))
    resend = dict(first, total_amount=first["total_amount"] * 2,
                  ingestion_ts=dt.datetime(2024, 5, 1, 15, tzinfo=dt.timezone.utc))
    tickets = frame(spark, "pos_tickets", [first, first, resend])
    weekly = sales.weekly_gmv_by_format(tickets, shops).collect()
    assert len(weekly) == 1 and float(weekly[0].gmv) == 20.0 and weekly[0].tickets == 1


def test_ordered_row_number_matches_a_single_window_across_tasks(spark):
    from pyspark.sql import Window, functions as F
    from storepulse.operators.base import ordered_row_number
    rows = [(f"S{i % 7}", f"I{i:04d}", float(i % 5)) for i in range(700)] + [("S0", "I9999", None)]
    df = spark.createDataFrame(rows, "store_id string, item_id string, gmv double").repartition(9)
    order = [F.col("gmv").desc(), "store_id", "item_id"]
    got = {(r.store_id, r.item_id): r.rank for r in ordered_row_number(df, order).collect()}
    want = {(r.store_id, r.item_id): r.rank
            for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want and sorted(got.values()) == list(range(1, len(rows) + 1))


def test_reconcile_counts_identical_newest_copies_once(spark):
    from storepulse.plans import pipeline
    shops = frame(spark, "shops", [shop("ST1")])
    at = dt.datetime(2024, 5, 1, 13, tzinfo=dt.timezone.utc)
    first = ticket("T1", "2024-05-01", "ST1", 10, ingested=at)
    newer = dict(first, total_amount=first["total_amount"] * 3, ingestion_ts=at + dt.timedelta(hours=2))
    tickets = frame(spark, "pos_tickets", [first, newer, newer, newer])
    curated = spark.createDataFrame([("ST1", D("2024-05-01"), newer["total_amount"])],
                                    "store_id string, sale_date date, gmv decimal(38,2)")
    r = pipeline.gmv_reconcile(tickets, shops, curated).collect()[0]
    # Raw 10 + 3 x 30 = 100 against curated 30: the older version and two extra copies are duplicates.
    assert float(r.diff) == 70.0 and float(r.duplicate_gmv) == 70.0 and r.cause == "DUPLICATE"


def test_campaign_margin_counts_overlapping_windows_once_and_skips_uncosted_lines(spark):
    products = frame(spark, "product_catalog", [product("I1", cost=4), product("I2", cost=None)])
    tickets = frame(spark, "pos_tickets", [ticket("T1", "2024-09-05"), ticket("T2", "2024-09-06"),
                                           ticket("T3", "2024-11-01")])  # T3 is after the campaign
    lines = frame(spark, "pos_ticket_lines", [
        line("T1", 1, "I1", 2, 10, promo=True), line("T1", 2, "I2", 1, 7, promo=True),
        line("T2", 1, "I1", 1, 10, promo=False), line("T2", 2, "I1", 1, 10, promo=None),
        line("T3", 1, "I1", 5, 10, promo=True)])
    # Two overlapping rows of one campaign in ST1 cover both sale days.
    promos = frame(spark, "promo_assignments", [promo("ST1", start="2024-09-01", end="2024-09-10"),
                                                promo("ST1", start="2024-09-05", end="2024-09-30")])
    r = promo_ops.promo_campaign_margin(tickets, lines, products, promos).collect()
    assert len(r) == 1 and r[0].promo_name == "Camp"
    # Promoted: I1 2 x 10 (cost 8) and I2 7 without cost -> GMV 27, margin 12 over costed GMV 20.
    assert r[0].promo_units == 3 and float(r[0].promo_gmv) == 27.0 and float(r[0].promo_margin) == 12.0
    assert r[0].promo_margin_rate == pytest.approx(0.6)
    # Regular: one line of I1 at 10 (cost 4); the line with an unknown flag counts on neither side.
    assert r[0].non_promo_units == 1 and float(r[0].non_promo_margin) == 6.0
    assert r[0].non_promo_margin_rate == pytest.approx(0.6)
