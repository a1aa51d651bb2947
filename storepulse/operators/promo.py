"""Promotion analyses: basket uplift, implicit discount, campaign windows and promotion health.

The unit of comparison is a ticket-category cell: the lines of one ticket in
one category.  A cell is "promo" when any of its lines was on promotion,
"non-promo" when none was and at least one flag is known, and in neither
group when every flag is null.  Cells are built right after the
line-to-ticket join, whose output is already partitioned by
``transaction_id``, so building them needs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import identified, ratio
from ..functions.exprs import exact_mean, money_sum
from .base import master, product_lines

LABEL_BOTH = "BASKET_UPLIFT_COMPRA_ADICIONAL"
LABEL_UNITS_ONLY = "UPLIFT_UNIDADES_PERO_TICKET_NO_CRECE"
LABEL_NONE = "SIN_UPLIFT_POSIBLE_DESCUENTO"
LABEL_MIXED = "MIXTO_REVISAR_MARGEN"


def ticket_category_cells(sales: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (ticket, category): promo flag, units, GMV and margin."""
    margin_line = F.col("quantity") * (F.col("unit_price") - F.col("cost"))
    return (
        sales.groupBy("transaction_id", "category", *extra_keys)
        .agg(F.bool_or("was_on_promo").alias("promo"),
             F.sum("quantity").alias("units"),
             money_sum("gmv").alias("gmv"),
             money_sum(margin_line).alias("margin"))
    )


def _side_means(is_promo: bool) -> list[Column]:
    side = F.col("promo") if is_promo else ~F.col("promo")
    prefix = "promo" if is_promo else "non_promo"
    return [
        F.count(F.when(side, F.lit(1))).alias(f"{prefix}_tickets"),
        exact_mean(F.when(side, F.col("gmv"))).alias(f"{prefix}_avg_gmv"),
        exact_mean(F.when(side, F.col("units"))).alias(f"{prefix}_avg_units"),
    ]


def uplift_label(ticket_uplift: Column, unit_uplift: Column) -> Column:
    return (F.when((ticket_uplift > 0) & (unit_uplift > 0), LABEL_BOTH)
            .when((unit_uplift > 0) & (ticket_uplift <= 0), LABEL_UNITS_ONLY)
            .when((ticket_uplift <= 0) & (unit_uplift <= 0), LABEL_NONE)
            .otherwise(LABEL_MIXED))


def basket_uplift(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Promo versus non-promo cell means and uplifts per group of ``keys``."""
    return (
        cells.groupBy(*keys)
        .agg(*_side_means(True), *_side_means(False))
        .withColumn("ticket_uplift", ratio("promo_avg_gmv", "non_promo_avg_gmv") - 1)
        .withColumn("unit_uplift", ratio("promo_avg_units", "non_promo_avg_units") - 1)
        .withColumn("label", uplift_label(F.col("ticket_uplift"), F.col("unit_uplift")))
    )


def promo_basket_impact(tickets, lines, products) -> DataFrame:
    cells = ticket_category_cells(product_lines(tickets, lines, products))
    return basket_uplift(cells, ["category"]).select(
        "category", "promo_tickets", "non_promo_tickets", "promo_avg_gmv", "non_promo_avg_gmv",
        "promo_avg_units", "non_promo_avg_units", "ticket_uplift", "unit_uplift", "label")


def basket_uplift_by_period(tickets, lines, products) -> DataFrame:
    """Basket uplift per category for each Sunday week."""
    cells = ticket_category_cells(product_lines(tickets, lines, products), ("week_start",))
    return basket_uplift(cells, ["week_start", "category"]).select(
        "week_start", "category", "promo_tickets", "non_promo_tickets", "ticket_uplift", "unit_uplift",
        "label")


def campaign_windows(promos: DataFrame) -> DataFrame:
    """Distinct (store, campaign, window) rows with known dates."""
    return master(
        promos.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("store_id", "promo_name", "start_date", "end_date").distinct(),
        "promo_assignments")


def campaign_basket_uplift(tickets, lines, products, promos) -> DataFrame:
    """Basket uplift per campaign and category for tickets sold inside the store's campaign window.

    Interval join: equality on store plus the date inside the window, with the
    small assignment table broadcast.  A cell joins each campaign at most once
    even when overlapping rows of one campaign cover its date.
    """
    cells = ticket_category_cells(product_lines(tickets, lines, products), ("store_id", "sale_date"))
    w = campaign_windows(promos)
    joined = (
        cells.join(w, (cells.store_id == w.store_id)
                   & cells.sale_date.between(w.start_date, w.end_date))
        .select("promo_name", "transaction_id", "category", "promo", "units", "gmv")
        .dropDuplicates(["promo_name", "transaction_id", "category"])
    )
    return basket_uplift(joined, ["promo_name", "category"]).select(
        "promo_name", "category", "promo_tickets", "non_promo_tickets", "ticket_uplift", "unit_uplift")


def promo_campaign_margin(tickets, lines, products, promos) -> DataFrame:
    """Absolute margin of promoted and regular lines per campaign and category.

    Lines count for a campaign when their ticket was sold in a store during
    that store's campaign window, as in ``campaign_basket_uplift``; promoted
    (``was_on_promo``) and regular lines are summed apart, lines with an
    unknown promotion flag on neither side.  Margin is GMV minus cost over
    lines whose product has a cost, and the margin rate divides it by the GMV
    of those same lines, so campaigns can be judged on margin and not only
    on basket uplift.

    Plan: lines are first reduced to (store, day, category, flag) cells by a
    partial aggregation, so the interval join against the bounded, broadcast
    campaign windows runs on cells, not lines.  A cell joins each campaign
    at most once even when overlapping rows of one campaign cover its day.
    """
    costed = F.col("cost_total").isNotNull()
    cells = (
        product_lines(tickets, lines, products)
        .filter(F.col("was_on_promo").isNotNull())
        .groupBy("store_id", "sale_date", "category", F.col("was_on_promo").alias("promo"))
        .agg(F.sum("quantity").alias("units"), money_sum("gmv").alias("gmv"),
             money_sum(F.when(costed, F.col("gmv"))).alias("costed_gmv"),
             money_sum(F.when(costed, F.col("gmv") - F.col("cost_total"))).alias("margin"))
    )
    w = campaign_windows(promos)
    inside = (
        cells.join(w, (cells.store_id == w.store_id) & cells.sale_date.between(w.start_date, w.end_date))
        .select("promo_name", cells.store_id, "sale_date", "category", "promo", "units", "gmv", "costed_gmv",
                "margin")
        .dropDuplicates(["promo_name", "store_id", "sale_date", "category", "promo"])
    )

    def side(is_promo: bool) -> list[Column]:
        on = F.col("promo") if is_promo else ~F.col("promo")
        prefix = "promo" if is_promo else "non_promo"
        return [F.sum(F.when(on, F.col("units"))).alias(f"{prefix}_units"),
                money_sum(F.when(on, F.col("gmv"))).alias(f"{prefix}_gmv"),
                money_sum(F.when(on, F.col("margin"))).alias(f"{prefix}_margin"),
                money_sum(F.when(on, F.col("costed_gmv"))).alias(f"_{prefix}_costed")]

    return (
        inside.groupBy("promo_name", "category").agg(*side(True), *side(False))
        .withColumn("promo_margin_rate", ratio("promo_margin", "_promo_costed"))
        .withColumn("non_promo_margin_rate", ratio("non_promo_margin", "_non_promo_costed"))
        .select("promo_name", "category", "promo_units", "promo_gmv", "promo_margin", "promo_margin_rate",
                "non_promo_units", "non_promo_gmv", "non_promo_margin", "non_promo_margin_rate")
    )


def promo_discount_proxy(tickets, lines, products, k: int | None = None, sold: DataFrame | None = None) -> DataFrame:
    """Average unit price on and off promotion per category as an implicit discount.

    ``k`` keeps only the ``k`` categories with the deepest discount among those
    with a usable (non-null, non-zero) proxy, as a report extract.
    """
    promo, q, gmv = F.col("was_on_promo"), F.col("quantity"), F.col("gmv")
    out = (
        product_lines(tickets, lines, products, sold)
        .groupBy("category")
        .agg(F.sum(F.when(promo, gmv)).alias("pg"), F.sum(F.when(promo, q)).alias("pq"),
             F.sum(F.when(~promo, gmv)).alias("ng"), F.sum(F.when(~promo, q)).alias("nq"))
        .withColumn("promo_avg_unit_price", ratio("pg", "pq"))
        .withColumn("non_promo_avg_unit_price", ratio("ng", "nq"))
        .withColumn("discount_proxy", ratio(F.col("promo_avg_unit_price") - F.col("non_promo_avg_unit_price"),
                                            "non_promo_avg_unit_price"))
        .withColumn("promo_gmv", F.coalesce("pg", F.lit(0)).cast("decimal(38,2)"))
        .select("category", "promo_avg_unit_price", "non_promo_avg_unit_price", "discount_proxy",
                "promo_gmv")
    )
    if k is not None:
        usable = F.col("discount_proxy").isNotNull() & (F.col("discount_proxy") != 0)
        out = out.filter(usable).orderBy(F.col("discount_proxy").asc(), "category").limit(k)
    return out


def promo_health(tickets, lines, products, repurchase_days: int = 30) -> DataFrame:
    """Does promotion raise units, ticket value, absolute margin or later repurchase, per category?

    Repurchase: the customer buys the same category again on a later ticket
    within ``repurchase_days``.  To stay safe with a shared card that may hold
    a large share of all tickets, the search runs on one row per
    (customer, category, day) - earliest and latest ticket time of the day -
    so each window partition has at most one row per calendar day.  A cell
    repurchases when a later ticket exists the same day, or when the first
    ticket of the next active day falls within the horizon.
    """
    sales = product_lines(tickets, lines, products)
    cells = ticket_category_cells(sales, ("customer_id", "transaction_ts", "sale_date"))
    known = cells.filter(identified("customer_id"))
    by_day = Window.partitionBy("customer_id", "category").orderBy("sale_date")
    days = (
        known.groupBy("customer_id", "category", "sale_date")
        .agg(F.min("transaction_ts").alias("day_first_ts"), F.max("transaction_ts").alias("day_last_ts"))
        .withColumn("next_day_first_ts", F.lead("day_first_ts").over(by_day))
    )
    horizon = F.col("transaction_ts") + F.expr(f"INTERVAL {repurchase_days} DAYS")
    repurchase = (
        known.join(days, ["customer_id", "category", "sale_date"])
        .select("transaction_id", "category",
                ((F.col("transaction_ts") < F.col("day_last_ts"))
                 | (F.col("next_day_first_ts").isNotNull() & (F.col("next_day_first_ts") <= horizon)))
                .alias("repurchase"))
    )
    scored = cells.join(repurchase, ["transaction_id", "category"], "left")

    def side(is_promo: bool, name: str) -> list[Column]:
        cond = F.col("promo") if is_promo else ~F.col("promo")
        p = "p" if is_promo else "n"
        return [exact_mean(F.when(cond, F.col(name))).alias(f"{p}_{name}")]

    agg = scored.groupBy("category").agg(
        *[c for name in ("units", "gmv", "margin") for flag in (True, False) for c in side(flag, name)],
        F.avg(F.when(F.col("promo"), F.col("repurchase").cast("double"))).alias("p_repurchase"),
        F.avg(F.when(~F.col("promo"), F.col("repurchase").cast("double"))).alias("n_repurchase"))

    def raises(name: str) -> Column:
        return F.coalesce(F.col(f"p_{name}") > F.col(f"n_{name}"), F.lit(False))

    return (
        agg.select("category",
                   raises("units").alias("raises_units"),
                   raises("gmv").alias("raises_ticket"),
                   raises("margin").alias("raises_margin"),
                   raises("repurchase").alias("raises_repurchase"))
        .withColumn("healthy", F.col("raises_units") | F.col("raises_ticket") | F.col("raises_margin")
                    | F.col("raises_repurchase"))
    )
