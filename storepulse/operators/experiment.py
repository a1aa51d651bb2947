"""A/B evaluation of an in-store campaign.

Stores are assigned to CONTROL or TREATMENT from the campaign rows of
``promo_assignments``; store-level outcomes come from kept COMPLETED tickets
aggregated per store (a partial aggregate before the shuffle), then joined
to the small assignment table.  The statistics run on one row per group and
the Student-t tail probability on one row per experiment, so the only Python
in this module touches already aggregated data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio, week_start
from ..functions.exprs import exact_mean, money_sum
from ..functions.stats import t_test_p_value, t_upper_quantile
from .base import kept_tickets, master, products_side, ticket_lines

CONTROL, TREATMENT = "CONTROL", "TREATMENT"

# Campaign evaluated by default, its test window and the stores forced into control.
DEFAULT_PROMO = "Isla_Central_Q3_2024"
FORCED_CONTROL = ("ST0008", "ST0037")
TEST_START = dt.date(2024, 9, 1)
TEST_END = dt.date(2024, 10, 12)
TEST_WEEKS = 6


def pre_window(test_start: dt.date = TEST_START, weeks: int = TEST_WEEKS) -> tuple[dt.date, dt.date]:
    """The ``weeks`` whole weeks just before the test starts."""
    return test_start - dt.timedelta(days=7 * weeks), test_start - dt.timedelta(days=1)


def ab_assignment(promos: DataFrame, promo_name: str | None = DEFAULT_PROMO,
                  forced: tuple[str, ...] = FORCED_CONTROL, other: str | None = CONTROL) -> DataFrame:
    """One experiment group per store.

    Forced stores are CONTROL; otherwise a store with any exact 'TREATMENT'
    row is TREATMENT, and every other store (CONTROL, unknown or null-only
    variants) gets ``other``.  ``had_conflict`` marks stores with more than one
    distinct variant.  ``promo_name=None`` pools every campaign.
    """
    rows = promos if promo_name is None else promos.filter(F.col("promo_name") == F.lit(promo_name))
    is_forced = F.col("store_id").isin(*forced) if forced else F.lit(False)
    return (
        rows.select("store_id", "variant").distinct()
        .groupBy("store_id")
        .agg(F.array_sort(F.collect_set("variant")).alias("variants"))
        .withColumn("forced", is_forced)
        .withColumn("experiment_group",
                    F.when(F.col("forced"), F.lit(CONTROL))
                    .when(F.array_contains("variants", TREATMENT), F.lit(TREATMENT))
                    .otherwise(F.lit(other)))
        .withColumn("had_conflict", F.size("variants") > 1)
        .select("store_id", "experiment_group", "variants", "had_conflict", "forced")
    )


def _window_sales(tickets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per store: GMV and tickets of kept COMPLETED tickets dated within [start, end]."""
    return (kept_tickets(tickets)
            .filter(F.col("sale_date").between(F.lit(start), F.lit(end)))
            .groupBy("store_id")
            .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets")))


def store_outcomes(tickets: DataFrame, assignment: DataFrame, start: dt.date = TEST_START,
                   end: dt.date = TEST_END, weeks: int = TEST_WEEKS) -> DataFrame:
    """Per assigned store: weekly GMV, weekly tickets and average ticket, zeros when silent."""
    sales = _window_sales(tickets, start, end)
    gmv = F.coalesce(F.col("gmv"), F.lit(0)).cast("double")
    n = F.coalesce(F.col("tickets"), F.lit(0))
    return (
        master(assignment.filter(F.col("experiment_group").isNotNull()), "promo_assignments")
        .join(sales, "store_id", "left")
        .select("store_id", "experiment_group",
                (gmv / weeks).alias("weekly_gmv"),
                (n / F.lit(float(weeks))).alias("weekly_tickets"),
                F.coalesce(ratio(gmv, n), F.lit(0.0)).alias("avg_ticket"))
    )


def _group_stats(outcomes: DataFrame, metric: str) -> DataFrame:
    x = F.col(metric)
    is_t, is_c = F.col("experiment_group") == TREATMENT, F.col("experiment_group") == CONTROL
    return outcomes.agg(
        F.count(F.when(is_t, x)).alias("na"), F.count(F.when(is_c, x)).alias("nb"),
        F.avg(F.when(is_t, x)).alias("ma"), F.avg(F.when(is_c, x)).alias("mb"),
        F.var_samp(F.when(is_t, x)).alias("va"), F.var_samp(F.when(is_c, x)).alias("vb"))


def welch(stats: DataFrame, keys: tuple[str, ...] = (), confidence: float | None = None) -> DataFrame:
    """Welch two-sample statistics from rows of (na, nb, ma, mb, va, vb), kept with their ``keys``.

    The interval of the difference uses the rounded values 1.96 and 2 for 95 %, or with ``confidence`` the exact t quantile.
    """
    na, nb = F.col("na").cast("double"), F.col("nb").cast("double")
    sa, sb = F.col("va") / na, F.col("vb") / nb
    se = F.sqrt(sa + sb)
    den = F.pow(F.col("va"), 2) / (F.pow(na, 2) * (na - 1)) + F.pow(F.col("vb"), 2) / (F.pow(nb, 2) * (nb - 1))
    df = F.when(den == 0, F.least(na, nb) - 1).otherwise(F.pow(sa + sb, 2) / den)
    diff = F.col("ma") - F.col("mb")
    t = F.when(F.col("se") == 0, F.lit(0.0)).otherwise(diff / F.col("se"))
    crit = (F.when(F.col("df") > 60, F.lit(1.96)).otherwise(F.lit(2.0)) if confidence is None
            else t_upper_quantile(F.lit((1 + confidence) / 2), F.col("df")))
    return (
        stats.withColumn("se", se).withColumn("df", df).withColumn("diff", diff).withColumn("t", t)
        .withColumn("p_value", t_test_p_value(F.col("t"), F.col("df")))
        .withColumn("crit", crit)
        .select(*keys, F.col("na").alias("n_treatment"), F.col("nb").alias("n_control"),
                F.col("ma").alias("mean_treatment"), F.col("mb").alias("mean_control"),
                "diff", "t", "df", "p_value",
                (F.col("diff") - F.col("crit") * F.col("se")).alias("ci_low"),
                (F.col("diff") + F.col("crit") * F.col("se")).alias("ci_high"),
                ratio(F.col("diff"), F.col("mb")).alias("lift"))
    )


def ab_welch(tickets: DataFrame, assignment: DataFrame, start: dt.date = TEST_START,
             end: dt.date = TEST_END, weeks: int = TEST_WEEKS, metric: str = "weekly_gmv",
             confidence: float | None = None) -> DataFrame:
    """Welch test of mean weekly GMV per store, treatment versus control."""
    return welch(_group_stats(store_outcomes(tickets, assignment, start, end, weeks), metric), confidence=confidence)


def ab_group_metrics(tickets: DataFrame, assignment: DataFrame, start: dt.date = TEST_START,
                     end: dt.date = TEST_END, weeks: int = TEST_WEEKS) -> DataFrame:
    """Per group, means over stores of weekly GMV, weekly tickets and average ticket (zeros included)."""
    return (store_outcomes(tickets, assignment, start, end, weeks)
            .groupBy("experiment_group")
            .agg(F.count(F.lit(1)).alias("stores"), F.avg("weekly_gmv").alias("avg_weekly_gmv"),
                 F.avg("weekly_tickets").alias("avg_weekly_tickets"), F.avg("avg_ticket").alias("avg_ticket")))


def ab_store_summary(tickets: DataFrame, assignment: DataFrame, shops: DataFrame,
                     start: dt.date = TEST_START, end: dt.date = TEST_END,
                     weeks: int = TEST_WEEKS) -> DataFrame:
    """Per assigned store, pre and test means of weekly measures over weeks with sales only."""
    pre_start, pre_end = pre_window(start, weeks)
    stores = master(shops.select("store_id", "format", "size_sqm"), "shops")
    weekly = (
        kept_tickets(tickets)
        .filter(F.col("sale_date").between(F.lit(pre_start), F.lit(end)))
        .join(stores, "store_id")
        .groupBy("store_id", week_start("sale_date").alias("week_start"))
        .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
        .withColumn("avg_ticket", ratio("gmv", "tickets"))
    )
    wk = F.col("week_start")
    in_pre, in_test = wk.between(F.lit(pre_start), F.lit(pre_end)), wk.between(F.lit(start), F.lit(end))

    def mean_when(cond: Column, c: str) -> Column:
        return exact_mean(F.when(cond, F.col(c)))

    per_store = weekly.groupBy("store_id").agg(
        mean_when(in_pre, "gmv").alias("pre_avg_weekly_gmv"),
        mean_when(in_test, "gmv").alias("test_avg_weekly_gmv"),
        mean_when(in_test, "tickets").alias("test_avg_weekly_tickets"),
        F.avg(F.when(in_test, F.col("avg_ticket"))).alias("test_avg_ticket"))
    return (
        master(assignment, "promo_assignments").join(per_store, "store_id").join(stores, "store_id")
        .select("experiment_group", "store_id", "format", "size_sqm", "had_conflict", "pre_avg_weekly_gmv",
                "test_avg_weekly_gmv", "test_avg_weekly_tickets", "test_avg_ticket")
    )


def ab_pre_balance(tickets: DataFrame, assignment: DataFrame, shops: DataFrame,
                   start: dt.date = TEST_START, weeks: int = TEST_WEEKS) -> DataFrame:
    """Balance of the groups before the test: stores, base weekly GMV, mean size, format mix."""
    pre_start, pre_end = pre_window(start, weeks)
    pre = _window_sales(tickets, pre_start, pre_end)
    stores = master(shops.select("store_id", "format", "size_sqm"), "shops")
    per_store = (master(assignment, "promo_assignments").join(stores, "store_id")
                 .join(pre, "store_id", "left")
                 .withColumn("base", F.col("gmv").cast("double") / F.lit(float(weeks))))
    formats = (per_store.groupBy("experiment_group", "format").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("experiment_group")
               .agg(F.map_from_entries(F.collect_list(F.struct("format", "n"))).alias("formats")))
    groups = per_store.groupBy("experiment_group").agg(
        F.count(F.lit(1)).alias("stores"),
        F.coalesce(F.avg("base"), F.lit(0.0)).alias("avg_weekly_base_gmv"),
        F.avg("size_sqm").alias("avg_size_sqm"))
    return groups.join(formats, "experiment_group").select(
        "experiment_group", "stores", "avg_weekly_base_gmv", "avg_size_sqm", "formats")


def campaign_incremental_effect(tickets: DataFrame, lines: DataFrame, products: DataFrame, assignment: DataFrame,
                                start: dt.date = TEST_START, end: dt.date = TEST_END, weeks: int = TEST_WEEKS) -> DataFrame:
    """What a campaign added per category and week: the change in treated stores beyond the change in control stores.

    Comparing changes cancels what the groups differed in before.  A store without sales in a category has change 0:
    only stores with sales have rows here, and the others enter through the size of their group.
    """
    base_start, base_end = pre_window(start, weeks)
    assigned = master(assignment.where(F.col("experiment_group").isNotNull()).select("store_id", "experiment_group"), "promo_assignments")
    sizes = {r["experiment_group"]: r["count"] for r in assigned.groupBy("experiment_group").count().collect()}
    sign = F.when(F.col("sale_date").between(F.lit(start), F.lit(end)), 1).when(F.col("sale_date").between(F.lit(base_start), F.lit(base_end)), -1)
    # Summed by item before the catalog is joined, so the best seller reaches that join as a few rows.
    cells = (ticket_lines(tickets, lines).withColumn("sign", sign).where("sign is not null").join(assigned, "store_id")
             .groupBy("store_id", "experiment_group", "item_id")
             .agg(F.sum(F.col("sign") * F.col("quantity")).alias("units"), money_sum(F.col("sign") * F.col("gmv")).alias("gmv")))
    margin = F.coalesce(F.col("gmv") - F.col("units") * F.col("cost"), F.lit(0))
    measures = {"units": F.col("units"), "gmv": F.col("gmv"), "margin": margin}
    changes = (cells.join(products_side(products.select("item_id", "category", "cost")), "item_id")
               .groupBy("category", "experiment_group", "store_id")
               .agg(*[(F.sum(value).cast("double") / weeks).alias(name) for name, value in measures.items()]))

    n = F.coalesce(*[F.when(F.col("experiment_group") == group, F.lit(float(size))) for group, size in sizes.items()], F.lit(None).cast("double"))
    mean = F.sum("margin").over(Window.partitionBy("category", "experiment_group")) / n
    off = (F.sum(F.pow(F.col("margin") - F.col("mean"), 2)) + (F.first("n") - F.count("*")) * F.pow(F.first("mean"), 2))
    groups = (changes.withColumn("n", n).withColumn("mean", mean).groupBy("category", "experiment_group")
              .agg(*[(F.sum(c) / F.first("n")).alias(c) for c in measures], F.try_divide(off, F.first("n") - 1).alias("spread")))
    # A group without any sales in a category changed by 0 throughout; one without stores has no mean.
    at = lambda group, c: F.coalesce(F.max(F.when(F.col("experiment_group") == group, F.col(c))), F.lit(0.0 if sizes.get(group) else None).cast("double"))
    spread = lambda group: at(group, "spread") if sizes.get(group, 0) > 1 else F.lit(None).cast("double")
    stats = groups.groupBy("category").agg(
        *[(at(TREATMENT, c) - at(CONTROL, c)).alias(f"{c}_effect") for c in measures],
        F.lit(sizes.get(TREATMENT, 0)).alias("na"), F.lit(sizes.get(CONTROL, 0)).alias("nb"), at(TREATMENT, "margin").alias("ma"),
        at(CONTROL, "margin").alias("mb"), spread(TREATMENT).alias("va"), spread(CONTROL).alias("vb"))
    effects = tuple(f"{c}_effect" for c in measures)
    return welch(stats, ("category", *effects)).select("category", *effects, F.col("p_value").alias("margin_p_value"))
