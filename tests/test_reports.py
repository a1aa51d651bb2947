"""The seasonality report and the results document."""

import datetime as dt
from decimal import Decimal

import pytest

from storepulse import jobs
from storepulse.operators import sales
from storepulse.plans import analysis_run
from storepulse.session import work_dir


def test_seasonality_report_joins_formats_and_weekly_moves(spark):
    """Both formats together sell 30, 70 and 40 in three made-up weeks."""
    weeks = [dt.date(2024, 3, 3), dt.date(2024, 3, 10), dt.date(2024, 3, 17)]
    rows = [("EXPRESS", w, Decimal(n)) for w, n in zip(weeks, (10, 30, 20))] + [("HIPER", w, Decimal(n)) for w, n in zip(weeks, (20, 40, 20))]
    weekly = spark.createDataFrame(rows, "format string, week_start date, gmv decimal(38,2)")
    found = {(r.section, r.dimension, r.week_start): (r.metric_1, r.metric_2) for r in sales.seasonality_report(weekly, k=1).collect()}
    assert found == {("SENSITIVITY", "EXPRESS", None): pytest.approx((20, 0.5)),
                     ("SENSITIVITY", "HIPER", None): pytest.approx((80 / 3, (400 / 3) ** 0.5 / (80 / 3))),
                     ("PEAK", "TOTAL", weeks[1]): pytest.approx((40, 40 / 30)), ("DROP", "TOTAL", weeks[2]): pytest.approx((-30, -30 / 70))}


def test_results_document_gives_back_its_sections(spark, small_dir):
    document = jobs.analysis_results_run(spark, small_dir)
    names = {r.section for r in document.select("section").distinct().collect()}
    assert {"seasonality", "pareto", "cohorts", "stock_gap_totals", "discount_proxy", "ab_welch"} <= names
    for name, job in (("cohorts", jobs.cohort_retention_zero_filled), ("ab_welch", jobs.ab_welch)):
        expected = job(spark, small_dir)
        assert sorted(analysis_run.section(document, name, expected.schema).collect()) == sorted(expected.collect())


def test_sections_of_the_results_document_share_the_sold_lines(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in (
        "pos_tickets", "pos_ticket_lines", "shops", "product_catalog", "vendor_master", "promo_assignments")]
    sections = analysis_run.analysis_sections(*tables, work_dir(spark, "test"))
    assert not [name for name, rows in sections.items() if any("pos_ticket_lines" in f for f in rows.inputFiles())]
