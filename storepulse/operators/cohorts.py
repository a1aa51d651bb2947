"""Loyalty cohorts: retention and ticket size by first-purchase month.

Plan: kept COMPLETED loyalty tickets of identified customers are first
aggregated to one row per (customer, month) with a partial (map-side)
aggregate, so a shared card carrying a large share of all tickets collapses
before any shuffle.  The cohort month is then the minimum month per customer
(a window over the already small customer-month rows), and cells
(cohort, relative month) are a second aggregation.  Pivoting to the
M0/M1/M2/M3/M6 columns is a conditional aggregate over one row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import identified, month_diff, month_start, ratio, text_true
from ..functions.exprs import money_sum
from .base import kept_tickets

MEASURED_MONTHS = (0, 1, 2, 3, 6)


def loyalty_tickets(tickets: DataFrame) -> DataFrame:
    """Kept COMPLETED tickets with a loyalty card and an identified customer."""
    return (
        kept_tickets(tickets)
        .filter(text_true("loyalty_card") & identified("customer_id"))
        .withColumn("month", month_start("sale_date"))
    )


def customer_months(tickets: DataFrame) -> DataFrame:
    """One row per (customer, month): spend, tickets, cohort month and relative month."""
    per_month = (
        loyalty_tickets(tickets)
        .groupBy("customer_id", "month")
        .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
    )
    return (
        per_month.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .withColumn("relative_month", month_diff("month", "cohort_month").cast("int"))
    )


def cohort_cells(tickets: DataFrame) -> DataFrame:
    """One row per (cohort_month, relative_month) with activity.

    Carries the pooled measures (gmv, tickets), the mean of per-customer
    average tickets and the cohort size.
    """
    cells = (
        customer_months(tickets)
        .groupBy("cohort_month", "relative_month")
        .agg(F.count(F.lit(1)).alias("active_customers"),
             F.sum("tickets").alias("tickets"),
             money_sum("gmv").alias("gmv"),
             F.avg(ratio("gmv", "tickets")).alias("customer_mean_ticket"))
    )
    size = F.max(F.when(F.col("relative_month") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size)


def fact_customer_retention_monthly(tickets: DataFrame) -> DataFrame:
    """Long-form cohort fact over every relative month with activity."""
    return cohort_cells(tickets).select(
        "cohort_month", "relative_month", "active_customers", "tickets", "gmv",
        ratio("gmv", "tickets").alias("avg_ticket"),
        ratio("active_customers", "cohort_customers").alias("retention_rate"))


def _pivot(cells: DataFrame, measures: dict[str, tuple[tuple[int, ...], object]]) -> DataFrame:
    aggs = [F.max("cohort_customers").alias("cohort_customers")]
    for name, (months, expr) in measures.items():
        for n in months:
            aggs.append(F.max(F.when(F.col("relative_month") == n, expr)).alias(name.format(n=n)))
    return cells.filter(F.col("relative_month").isin(*MEASURED_MONTHS)).groupBy("cohort_month").agg(*aggs)


def _retention():
    return ratio("active_customers", "cohort_customers")


def cohort_retention_pooled(tickets: DataFrame) -> DataFrame:
    """Retention at months 1, 2, 3, 6 and pooled average ticket per cell (null when empty)."""
    wide = _pivot(cohort_cells(tickets), {
        "m{n}_retention": ((1, 2, 3, 6), _retention()),
        "m{n}_avg_ticket": (MEASURED_MONTHS, ratio("gmv", "tickets")),
    })
    return wide.select("cohort_month", "cohort_customers",
                       *[f"m{n}_retention" for n in (1, 2, 3, 6)],
                       *[f"m{n}_avg_ticket" for n in MEASURED_MONTHS])


def cohort_retention_customer_mean(tickets: DataFrame) -> DataFrame:
    """Retention plus the mean of per-customer average tickets, with trend labels vs month 0."""
    wide = _pivot(cohort_cells(tickets), {
        "m{n}_retention": ((1, 2, 3, 6), _retention()),
        "m{n}_avg_ticket": (MEASURED_MONTHS, F.col("customer_mean_ticket")),
    })
    for n in (1, 2, 3, 6):
        cur, base = F.col(f"m{n}_avg_ticket"), F.col("m0_avg_ticket")
        wide = wide.withColumn(
            f"m{n}_trend",
            F.when(cur.isNull(), "SIN_DATOS").when(cur > base, "CRECE").when(cur < base, "DECRECE")
            .otherwise("ESTABLE"))
    return wide.select("cohort_month", "cohort_customers",
                       *[f"m{n}_retention" for n in (1, 2, 3, 6)],
                       *[f"m{n}_avg_ticket" for n in MEASURED_MONTHS],
                       *[f"m{n}_trend" for n in (1, 2, 3, 6)])


def cohort_retention_zero_filled(tickets: DataFrame) -> DataFrame:
    """Retention at months 0..6 where an empty cell reads as 0.0; pooled tickets null when empty."""
    wide = _pivot(cohort_cells(tickets), {
        "m{n}_retention": (MEASURED_MONTHS, _retention()),
        "m{n}_avg_ticket": (MEASURED_MONTHS, ratio("gmv", "tickets")),
    })
    for n in MEASURED_MONTHS:
        wide = wide.withColumn(f"m{n}_retention", F.coalesce(F.col(f"m{n}_retention"), F.lit(0.0)))
    return wide.select("cohort_month", "cohort_customers",
                       *[f"m{n}_retention" for n in MEASURED_MONTHS],
                       *[f"m{n}_avg_ticket" for n in MEASURED_MONTHS])


def cohort_summary(zero_filled: DataFrame) -> DataFrame:
    """Month-3 retention of the oldest vs most recent third of cohorts, and the largest step drop.

    The cohort table has one row per month of history, so the global ordering
    windows here work on a calendar-bounded handful of rows.
    """
    order = Window.orderBy("cohort_month")
    n_all = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    ranked = (zero_filled.withColumn("pos", F.row_number().over(order))
              .withColumn("n", n_all)
              .withColumn("k", F.greatest(F.lit(1), F.floor(F.col("n") / 3))))
    prev = F.when(F.col("m0_retention") == 0, F.lit(1.0)).otherwise(F.col("m0_retention"))
    steps = F.array(
        F.struct(F.lit(1).alias("month"), (prev - F.col("m1_retention")).alias("drop")),
        F.struct(F.lit(2).alias("month"), (F.col("m1_retention") - F.col("m2_retention")).alias("drop")),
        F.struct(F.lit(3).alias("month"), (F.col("m2_retention") - F.col("m3_retention")).alias("drop")),
        F.struct(F.lit(6).alias("month"), (F.col("m3_retention") - F.col("m6_retention")).alias("drop")),
    )
    long = ranked.select("cohort_month", "pos", "n", "k", "m3_retention",
                         F.inline(steps))
    first = F.col("month") == 1
    best = F.max(F.struct(F.col("drop"), (-F.unix_date("cohort_month")).alias("neg_cohort"),
                          (-F.col("month")).alias("neg_month"), F.col("cohort_month"), F.col("month")))
    return (
        long.groupBy()
        .agg(F.count(F.when(first, F.lit(1))).alias("cohorts"),
             F.avg(F.when(first & (F.col("pos") <= F.col("k")), F.col("m3_retention"))).alias("old_m3_avg"),
             F.avg(F.when(first & (F.col("pos") > F.col("n") - F.col("k")), F.col("m3_retention")))
             .alias("recent_m3_avg"),
             best.alias("best"))
        .select("cohorts", "old_m3_avg", "recent_m3_avg",
                F.col("best.cohort_month").alias("drop_cohort_month"),
                F.col("best.month").cast("int").alias("drop_month"),
                F.col("best.drop").alias("drop_pp"))
    )


def cohort_ticket_path(zero_filled: DataFrame) -> DataFrame:
    """Mean over cohorts of each relative month's average ticket, skipping null and zero."""
    cells = F.array(*[F.struct(F.lit(n).alias("relative_month"), F.col(f"m{n}_avg_ticket").alias("t"))
                      for n in MEASURED_MONTHS])
    usable = F.when(F.col("t") != 0, F.col("t"))
    return (
        zero_filled.select(F.inline(cells))
        .groupBy("relative_month")
        .agg(F.avg(usable).alias("avg_ticket"), F.count(usable).alias("cohorts_used"))
    )


def retention_m1_alerts(pooled: DataFrame, uplift: float = 0.03, quantile: float = 0.25) -> DataFrame:
    """Month-one retention of each cohort against the mean and P25 of earlier cohorts."""
    earlier = Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, -1)
    m1 = F.col("m1_retention")
    out = (
        pooled.select("cohort_month", "m1_retention")
        .withColumn("prior_mean", F.avg(m1).over(earlier))
        .withColumn("prior_p25", F.percentile(m1, quantile).over(earlier))
        .withColumn("target", F.col("prior_mean") + F.lit(uplift))
    )
    return out.withColumn(
        "status",
        F.when(m1.isNull() | F.col("prior_mean").isNull(), "NO_DATA")
        .when(m1 < F.col("prior_p25"), "ALERT")
        .when(m1 >= F.col("target"), "ON_TARGET")
        .otherwise("BELOW_TARGET"))


def cohort_sizes(tickets: DataFrame) -> DataFrame:
    return (cohort_cells(tickets).filter(F.col("relative_month") == 0)
            .select("cohort_month", F.col("active_customers").alias("customers")))


def dim_customer_cohort(tickets: DataFrame) -> DataFrame:
    """One row per loyalty cohort month with its size."""
    return cohort_sizes(tickets).select(
        (F.year("cohort_month") * 100 + F.month("cohort_month")).cast("long").alias("cohort_key"),
        "cohort_month", "customers")


def dq_cohort_maturity(tickets: DataFrame) -> DataFrame:
    """Cohort months whose measured relative month lies beyond the last month of data."""
    last_month = kept_tickets(tickets).agg(F.max(month_start("sale_date"))).scalar()
    return (
        cohort_sizes(tickets)
        .select("cohort_month", F.explode(F.array(*[F.lit(n) for n in (1, 2, 3, 6)])).alias("relative_month"))
        .filter(F.add_months("cohort_month", F.col("relative_month")) > last_month)
    )


def loyalty_frequency(tickets: DataFrame, target: float = 0.02) -> DataFrame:
    """Monthly tickets per active loyalty customer, with growth vs last month and vs the prior 3 months.

    Comparisons use calendar months through a range frame on a month index,
    so an absent month is skipped rather than taken as the previous row.
    """
    monthly = (
        customer_months(tickets)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("tickets").alias("tickets"))
        .withColumn("frequency", ratio("tickets", "customers"))
        .withColumn("_m", F.year("month") * 12 + F.month("month"))
    )
    by_month = Window.orderBy("_m")
    prev = F.max("frequency").over(by_month.rangeBetween(-1, -1))
    prior3 = F.avg("frequency").over(by_month.rangeBetween(-3, -1))
    return (
        monthly.withColumn("mom_growth", ratio("frequency", prev) - 1)
        .withColumn("vs_3m", ratio("frequency", prior3) - 1)
        .withColumn("meets_target", F.col("mom_growth") >= F.lit(target))
        .select("month", "customers", "tickets", "frequency", "mom_growth", "vs_3m", "meets_target")
    )
