"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables of ``tables_dir`` with their declared schemas
and returns the lazy result of the matching operator with its default
parameters.  Jobs that must write tables (staging, core upserts, star schema,
nightly close) write under a fresh folder from ``session.work_dir`` and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (approx, assortment, base, certified, cohorts, drivers, experiment, forecast, freshness, kpi, margin, outcomes, promo,
                        quality, sales, stock)
from .plans import analysis_run, keys, pipeline, refresh, star
from .plans.tables import read_back, write_table
from .session import checkpoint_dir, work_dir
from .sources import load_tables
from .sources.tables import table_path
from .streaming import sales as stream_sales
from .streaming import silence


def _t(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


# ---------------------------------------------------------------- shared base

def sales_lines_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.sales_lines_enriched(t.tickets, t.lines, t.shops, t.products)


# ---------------------------------------------------------------- store sales

def comp_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.comp_sales(t.tickets, t.shops)


def store_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.store_productivity(t.tickets, t.shops)


def weekly_gmv_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.weekly_gmv_by_format(t.tickets, t.shops)


def seasonality_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.seasonality_sensitivity(sales.weekly_gmv_by_format(t.tickets, t.shops))


def wow_peaks_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.wow_peaks_drops(sales.weekly_gmv_by_format(t.tickets, t.shops))


def seasonality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.seasonality_report(sales.weekly_gmv_by_format(t.tickets, t.shops))


def pareto_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.pareto_from_tables(t.tickets, t.lines, t.shops, t.products)


# ---------------------------------------------------------------- loyalty cohorts

def cohort_retention_customer_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention_customer_mean(_t(spark, tables_dir).tickets)


def cohort_retention_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention_pooled(_t(spark, tables_dir).tickets)


def cohort_retention_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention_zero_filled(_t(spark, tables_dir).tickets)


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_summary(cohorts.cohort_retention_zero_filled(_t(spark, tables_dir).tickets))


def cohort_ticket_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_ticket_path(cohorts.cohort_retention_zero_filled(_t(spark, tables_dir).tickets))


def fact_customer_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.fact_customer_retention_monthly(_t(spark, tables_dir).tickets)


def dim_customer_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.dim_customer_cohort(_t(spark, tables_dir).tickets)


def retention_m1_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_m1_alerts(cohorts.cohort_retention_pooled(_t(spark, tables_dir).tickets))


def loyalty_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.loyalty_frequency(_t(spark, tables_dir).tickets)


def dq_cohort_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.dq_cohort_maturity(_t(spark, tables_dir).tickets)


# ---------------------------------------------------------------- stock gaps

def stock_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_gaps(t.tickets, t.lines, t.shops, t.products, t.vendors)


def stock_gap_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_gap_totals(stock.gaps_with_category(t.tickets, t.lines, t.shops, t.products))


def stock_gaps_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_gaps_top(stock_gaps(spark, tables_dir))


def stock_gaps_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_gaps_by_category(stock.gaps_with_category(t.tickets, t.lines, t.shops, t.products))


def stock_gaps_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_gaps_by_store(stock.gaps_with_category(t.tickets, t.lines, t.shops, t.products), t.shops)


def stock_gaps_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_gaps_by_vendor(stock.gaps_with_category(t.tickets, t.lines, t.shops, t.products),
                                      t.vendors)


def stock_risk_leading(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_risk_leading(t.tickets, t.lines, t.shops, t.products)


# ---------------------------------------------------------------- margin and assortment

def gmroi_vendor_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return margin.gmroi_vendor_category(t.tickets, t.lines, t.products, t.vendors)


def gmroi_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin.gmroi_targets(gmroi_vendor_category(spark, tables_dir))


def sku_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return margin.sku_velocity(t.tickets, t.lines, t.products)


def sku_velocity_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return margin.sku_velocity_drop(t.tickets, t.lines, t.products)


def vendor_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    gaps = stock.gaps_with_category(t.tickets, t.lines, t.shops, t.products)
    return margin.vendor_review(t.tickets, t.lines, t.products, t.vendors, gaps)


# ---------------------------------------------------------------- promotions

def promo_basket_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return promo.promo_basket_impact(t.tickets, t.lines, t.products)


def promo_discount_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return promo.promo_discount_proxy(t.tickets, t.lines, t.products)


def basket_uplift_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return promo.basket_uplift_by_period(t.tickets, t.lines, t.products)


def campaign_basket_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return promo.campaign_basket_uplift(t.tickets, t.lines, t.products, t.promos)


def promo_campaign_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return promo.promo_campaign_margin(t.tickets, t.lines, t.products, t.promos)


def promo_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return promo.promo_health(t.tickets, t.lines, t.products)


# ---------------------------------------------------------------- A/B experiment

def ab_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment.ab_assignment(_t(spark, tables_dir).promos)


def ab_welch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return experiment.ab_welch(t.tickets, experiment.ab_assignment(t.promos))


def ab_store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return experiment.ab_store_summary(t.tickets, experiment.ab_assignment(t.promos), t.shops)


def ab_pre_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return experiment.ab_pre_balance(t.tickets, experiment.ab_assignment(t.promos), t.shops)


def ab_group_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return experiment.ab_group_metrics(t.tickets, experiment.ab_assignment(t.promos))


# ---------------------------------------------------------------- KPIs and targets

def store_period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpi.store_period_kpis(t.tickets, t.shops)


def store_period_kpis_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpi.store_period_kpis(t.tickets, t.shops, grain="month")


def store_target_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.store_target_bands(store_period_kpis(spark, tables_dir))


def sustained_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.sustained_bands(store_target_bands(spark, tables_dir))


def ticket_vs_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.ticket_vs_moving_avg(store_period_kpis(spark, tables_dir))


def productivity_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpi.productivity_index(t.tickets, t.shops)


def north_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpi.north_star(t.tickets, t.lines, t.shops, t.products)


def north_star_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpi.north_star_indexed(t.tickets, t.lines, t.shops, t.products)


def store_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpi.store_diagnosis(t.tickets, t.lines, t.shops, t.products)


# ---------------------------------------------------------------- data quality

def dq_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_duplicates(t.tickets, t.lines)


def dq_referential(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_referential(t.tickets, t.lines, t.shops, t.products, t.vendors)


def dq_financial_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_financial_validity(t.tickets, t.lines, t.products)


def dq_ticket_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_ticket_reconciliation(t.tickets, t.lines)


def dq_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_completeness(t.tickets, t.shops)


def dq_store_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_store_sanity(t.tickets, t.shops)


def dq_wow_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_wow_jumps(store_period_kpis(spark, tables_dir))


def dq_ticket_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_ticket_outliers(_t(spark, tables_dir).tickets)


def dq_loyalty_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_loyalty_without_customer(_t(spark, tables_dir).tickets)


def dq_cost_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_cost_price(t.lines, t.products)


def dq_assignment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_assignment_conflicts(_t(spark, tables_dir).promos)


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.dq_report(t.tickets, t.lines, t.shops, t.products, t.vendors, t.promos)


# ---------------------------------------------------------------- outcomes of sales

def net_sales_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return outcomes.net_sales_quality(t.tickets, t.shops)


def store_traffic_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return outcomes.store_traffic_conversion(t.tickets, t.shops, t.get("footfall"))


def stock_gap_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The causes of all stock gaps; the daily sales that show the gaps are written once beside them."""
    t = _t(spark, tables_dir)
    target = work_dir(spark, "stock_gap_causes")

    def written(daily: DataFrame) -> DataFrame:
        write_table(daily, f"{target}/daily_sales")
        return read_back(spark, f"{target}/daily_sales", daily)

    gaps = stock.gaps_with_category(t.tickets, t.lines, t.shops, t.products, keep=written)
    return outcomes.stock_gap_causes(gaps, t.get("inventory_snapshots"), t.get("store_calendar"))


def basket_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return outcomes.basket_affinity(t.tickets, t.lines, t.products)


# ---------------------------------------------------------------- approximate variants

def approx_ticket_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_ticket_outliers(_t(spark, tables_dir).tickets)


def approx_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_customers(_t(spark, tables_dir).tickets)


# ---------------------------------------------------------------- freshness

def store_hourly_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness.store_hourly_baseline(_t(spark, tables_dir).tickets)


def store_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return freshness.store_freshness(t.tickets, t.shops)


# ---------------------------------------------------------------- star schema

def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(_t(spark, tables_dir).tickets)


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.dim_store(t.shops, t.tickets)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.dim_product(t.products, t.tickets, t.lines)


def dim_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.dim_vendor(t.vendors, t.products)


def dim_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_promotion(_t(spark, tables_dir).promos)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customer(_t(spark, tables_dir).tickets, star.customer_salt(spark))


def fact_sales_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    fact = star.fact_sales_item(t.tickets, t.lines, t.shops, t.products, t.vendors, t.promos,
                                star.customer_salt(spark))
    return star.write_fact_sales_item(fact, work_dir(spark, "fact_sales_item"))


def fact_store_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.write_daily_mart(star.fact_store_daily(t.tickets, t.lines, t.shops),
                                 work_dir(spark, "fact_store_daily"))


def fact_vendor_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.write_daily_mart(star.fact_vendor_category_daily(t.tickets, t.lines, t.shops, t.products),
                                 work_dir(spark, "fact_vendor_category_daily"))


def star_schema_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.star_schema_refresh(t.tickets, t.lines, t.shops, t.products, t.vendors, t.promos,
                                    star.customer_salt(spark), work_dir(spark, "star"))


# ---------------------------------------------------------------- incremental load

def stage_pos_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    staged, quarantine = pipeline.stage_pos_tickets(t.tickets, t.shops)
    return pipeline.write_staging(staged, quarantine, work_dir(spark, "stage_pos_tickets"))


def stage_pos_ticket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    staged, quarantine = pipeline.stage_pos_ticket_lines(t.lines, t.tickets, t.products)
    return pipeline.write_staging(staged, quarantine, work_dir(spark, "stage_pos_ticket_lines"))


def merge_core_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    root = work_dir(spark, "merge_core_tickets")
    return pipeline.merge_core_tickets(spark, t.tickets, t.shops, f"{root}/core", f"{root}/scratch")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pipeline.load_audit(t.tickets, t.shops)


def affected_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pipeline.affected_business_days(t.tickets, t.lines)


def daily_close_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pipeline.daily_close_reprocess(t.tickets, t.shops, work_dir(spark, "daily_close"))


def gmv_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pipeline.gmv_reconcile(t.tickets, t.shops, star.fact_store_daily(t.tickets, t.lines, t.shops))


# ---------------------------------------------------------------- analysis run

def analysis_results_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analysis_run.analysis_results_run(t.tickets, t.lines, t.shops, t.products, t.vendors, t.promos,
                                             work_dir(spark, "analysis_results_run"))


# ---------------------------------------------------------------- kept up to date with arrivals

def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of how each day's arrivals changed the published daily marts, which are written along with it."""
    t = _t(spark, tables_dir)
    return refresh.apply_batches(t.tickets, t.lines, t.shops, t.products, work_dir(spark, "incremental_mart_refresh"))


def stream_late_sales_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current sales lines, merged from the streams of tickets and lines."""
    t = _t(spark, tables_dir)
    return stream_sales.merge_sales(spark, table_path(tables_dir, "pos_tickets"), table_path(tables_dir, "pos_ticket_lines"), t.shops, t.products,
                                    work_dir(spark, "stream_late_sales_merge"))


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of stores during their opening hours, with the alerts raised for them."""
    t = _t(spark, tables_dir)
    return silence.watch_stores(spark, table_path(tables_dir, "pos_tickets"), t.shops, t.get("store_calendar"),
                                work_dir(spark, "stream_silence_alerts"))


# ---------------------------------------------------------------- certified and explained sales

def certified_store_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The certified ranking, written by sale day beside the table of rows to mend."""
    t = _t(spark, tables_dir)
    target = work_dir(spark, "certified_store_ranking")
    checkpoint_dir(spark)
    judged = certified.judged_tickets(t.tickets, t.lines, t.shops).checkpoint()
    write_table(certified.remediation(judged, t.lines), f"{target}/remediation")
    return star.write_daily_mart(certified.certified_store_ranking(judged, t.shops, t.get("store_calendar")), f"{target}/ranking")


def weekly_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.weekly_change_drivers(t.tickets, t.shops, t.get("store_calendar"))


def campaign_incremental_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return experiment.campaign_incremental_effect(t.tickets, t.lines, t.products, experiment.ab_assignment(t.promos))


def dimension_key_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The permanent keys of all stores, products, vendors and customers."""
    t = _t(spark, tables_dir)
    return keys.refresh_keys(t.tickets, t.shops, t.products, t.vendors, work_dir(spark, "dimension_key_registry"), star.customer_salt(spark))


# ---------------------------------------------------------------- planning

def assortment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assortment.assortment_gaps(t.tickets, t.lines, t.shops, t.products)


def stock_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assortment.stock_transfer_plan(t.tickets, t.lines, t.shops, t.products, t.get("inventory_snapshots"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecast.demand_forecast(t.tickets, t.lines, t.shops, t.products)


def loyalty_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances to buy again, with customers named by their pseudonym only."""
    return forecast.loyalty_return_forecast(_t(spark, tables_dir).tickets, star.customer_token(F.col("customer_id"), star.customer_salt(spark)))
