"""Cohort tables, approximate figures and review sheets, by hand-computed cases.  All rows are made up for the tests."""

import datetime as dt

import pytest
from builders import frame, line, product, shop, ticket, vendor

from storepulse.operators import approx, cohorts, experiment, margin

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in range(1, 5))


@pytest.fixture(scope="module")
def tickets(spark):
    """C1 and C2 first buy in January, C3 in February and C4 in March; the last sale, in April, is anonymous."""
    bought = [("C1", "2024-01-10", 20), ("C1", "2024-02-05", 40), ("C2", "2024-01-20", 10), ("C2", "2024-01-21", 30),
              ("C3", "2024-02-03", 12), ("C3", "2024-03-01", 18), ("C4", "2024-03-09", 50)]
    rows = [ticket(f"T{n}", day, amount=amount, customer=who, loyalty="true") for n, (who, day, amount) in enumerate(bought)]
    return frame(spark, "pos_tickets", [*rows, ticket("T7", "2024-04-02", amount=7), ticket("T8", "2024-05-02", amount=99, status="VOIDED")]).cache()


def test_cohort_facts_and_sizes(tickets):
    assert {tuple(map(float, r[1:])) + (r[0],) for r in cohorts.fact_customer_retention_monthly(tickets).collect()} == {
        (0, 2, 3, 60, 20, 1, JAN), (1, 1, 1, 40, 40, 0.5, JAN), (0, 1, 1, 12, 12, 1, FEB), (1, 1, 1, 18, 18, 1, FEB), (0, 1, 1, 50, 50, 1, MAR)}
    assert {tuple(r) for r in cohorts.dim_customer_cohort(tickets).collect()} == {(202401, JAN, 2), (202402, FEB, 1), (202403, MAR, 1)}


def test_cohorts_too_young_to_be_measured(tickets):
    assert {tuple(r) for r in cohorts.dq_cohort_maturity(tickets).collect()} == {
        (JAN, 6), (FEB, 3), (FEB, 6), (MAR, 2), (MAR, 3), (MAR, 6)}


def test_cohort_summary_and_ticket_path(tickets):
    table = cohorts.cohort_retention_zero_filled(tickets)
    assert tuple(cohorts.cohort_summary(table).first()) == (3, 0, 0, FEB, 2, 1)  # March drops as much, but later
    assert {r.relative_month: (r.avg_ticket, r.cohorts_used) for r in cohorts.cohort_ticket_path(table).collect()} == {
        0: (pytest.approx(82 / 3), 3), 1: (29, 2), 2: (None, 0), 3: (None, 0), 6: (None, 0)}


def test_first_month_retention_against_earlier_cohorts(spark):
    rows = [(JAN, 0.5), (FEB, 1.0), (MAR, 0.2), (APR, 0.58), (dt.date(2024, 5, 1), None)]
    found = cohorts.retention_m1_alerts(spark.createDataFrame(rows, "cohort_month date, m1_retention double")).orderBy("cohort_month").collect()
    assert [r.status for r in found] == ["NO_DATA", "ON_TARGET", "ALERT", "BELOW_TARGET", "NO_DATA"]
    assert (found[3].prior_mean, found[3].prior_p25, found[3].target) == pytest.approx((1.7 / 3, 0.35, 1.7 / 3 + 0.03))


def test_approximate_figures_are_exact_for_few_rows(tickets):
    assert {float(r.total_amount) for r in approx.approx_ticket_outliers(tickets, 0.5).collect()} == {20, 30, 40, 50}
    assert {(r.month, r.customers, r.tickets) for r in approx.approx_active_customers(tickets).collect()} == {(JAN, 2, 3), (FEB, 2, 2), (MAR, 2, 2)}


def test_store_summary_skips_weeks_without_sales(spark):
    sold = [("2024-08-20", 50), ("2024-08-28", 100), ("2024-09-02", 30), ("2024-09-03", 10), ("2024-09-10", 60), ("2024-10-13", 999)]
    rows = frame(spark, "pos_tickets", [ticket(f"T{n}", day, amount=amount) for n, (day, amount) in enumerate(sold)])
    assigned = spark.createDataFrame([("ST1", "TREATMENT", False), ("ST2", "CONTROL", False)],
                                     "store_id string, experiment_group string, had_conflict boolean")
    (row,) = experiment.ab_store_summary(rows, assigned, frame(spark, "shops", [shop("ST1"), shop("ST2")])).collect()
    assert (row.store_id, row.pre_avg_weekly_gmv, row.test_avg_weekly_gmv, row.test_avg_weekly_tickets, row.test_avg_ticket) == ("ST1", 75, 50, 1.5, 40)


def test_review_of_vendors_with_low_returns(spark):
    rows = frame(spark, "pos_tickets", [ticket("T1", "2024-05-01"), ticket("T2", "2024-05-03")])
    lines = frame(spark, "pos_ticket_lines", [line("T1", 1, "A", 2, 10), line("T2", 1, "A", 1, 7, promo=True), line("T2", 2, "B", 1, 100)])
    products = frame(spark, "product_catalog", [product("A", cost=9), product("B", vendor_id="PRV0002", cost=1)])
    gaps = spark.createDataFrame([("PRV0001", 5.0), ("PRV0001", 2.5), (None, 9.0)], "vendor_id string, lost_gmv double")
    (row,) = margin.vendor_review(rows, lines, products, frame(spark, "vendor_master", [vendor("PRV0001", "First")]), gaps).collect()
    assert tuple(row)[:2] == ("PRV0001", "First") and tuple(row)[2:] == pytest.approx((9, 9, 0.3, 1, 1, 2, 7.5))
