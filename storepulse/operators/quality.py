"""Data-quality controls run before publishing.

Each ``dq_*`` function returns one row per violation (or per violating key)
so that a steward can act on it; ``dq_report`` condenses all of them into the
pre-publication control table with one row per rule, zero counts included.
Checks against masters use anti-joins with the small masters broadcast
behind their row bound; checks on the feed group by the natural key, which
carries no skew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import identified, month_start, ratio, text_true
from ..functions.exprs import money, money_sum
from ..session import checkpoint_dir
from .base import kept_lines, kept_tickets, latest_rows, latest_tickets, line_gmv, master, products_side
from .cohorts import dq_cohort_maturity
from .quantiles import exact_quantile
from .kpi import store_period_kpis

TICKET_VALUE_COLUMNS = ["transaction_ts", "store_id", "customer_id", "loyalty_card", "status",
                        "total_amount", "payment_method"]
LINE_VALUE_COLUMNS = ["transaction_id", "item_id", "quantity", "unit_price", "was_on_promo"]


def _duplicates(df: DataFrame, key: str, values: list[str], entity: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"),
             F.count_distinct(F.struct(*values)).alias("versions"))
        .filter(F.col("copies") > 1)
        .select(F.lit(entity).alias("entity"), F.col(key).alias("natural_key"), "copies", "versions",
                (F.col("versions") > 1).alias("changed"))
    )


def dq_duplicates(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Natural keys arriving more than once: exact repeats versus changed resends."""
    return _duplicates(tickets, "transaction_id", TICKET_VALUE_COLUMNS, "TICKET").unionByName(
        _duplicates(lines, "transaction_item_id", LINE_VALUE_COLUMNS, "LINE"))


def _orphans(df: DataFrame, col: str, master_df: DataFrame, master_col: str, rule: str) -> DataFrame:
    # Counted by value first: the best seller or a busy store reaches the join as one row.
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .join(master_df.select(F.col(master_col).alias(col)), col, "left_anti")
            .select(F.lit(rule).alias("rule"), F.col(col).alias("missing_value"), "rows"))


def dq_referential(tickets, lines, shops, products, vendors) -> DataFrame:
    """Orphan references per rule and missing value, with the number of referencing rows."""
    t = latest_tickets(tickets)
    l = kept_lines(lines)
    stores = master(shops.select("store_id"), "shops")
    vend = master(vendors.select("vendor_id"), "vendor_master")
    items = products_side(products.select("item_id"))
    return (
        _orphans(t, "store_id", stores, "store_id", "STORE_NOT_IN_SHOPS")
        .unionByName(_orphans(l, "transaction_id", tickets, "transaction_id", "TICKET_NOT_FOUND"))
        .unionByName(_orphans(l, "item_id", items, "item_id", "ITEM_NOT_IN_CATALOG"))
        .unionByName(_orphans(products.filter(F.col("vendor_id").isNotNull()), "vendor_id", vend,
                              "vendor_id", "VENDOR_NOT_IN_MASTER"))
    )


def _violations(df: DataFrame, cond, rule: str, record: str, value: str) -> DataFrame:
    return df.filter(cond).select(F.lit(rule).alias("rule"), F.col(record).alias("record_id"),
                                  money(F.col(value)).alias("value"))


def dq_financial_validity(tickets, lines, products) -> DataFrame:
    """Money rules on the newest rows: positive totals and quantities, non-negative prices and costs."""
    t, l = latest_tickets(tickets), kept_lines(lines)
    return (
        _violations(t, F.col("total_amount") <= 0, "TOTAL_NOT_POSITIVE", "transaction_id", "total_amount")
        .unionByName(_violations(l, F.col("quantity") <= 0, "QUANTITY_NOT_POSITIVE", "transaction_item_id",
                                 "quantity"))
        .unionByName(_violations(l, F.col("unit_price") < 0, "PRICE_NEGATIVE", "transaction_item_id",
                                 "unit_price"))
        .unionByName(_violations(products, F.col("cost") < 0, "COST_NEGATIVE", "item_id", "cost"))
    )


def dq_ticket_reconciliation(tickets, lines, tol: float = 0.01) -> DataFrame:
    """Completed tickets whose total differs from the sum of their lines by more than ``tol``."""
    per_ticket = (kept_lines(lines).groupBy("transaction_id")
                  .agg(money_sum(line_gmv()).alias("lines_total"), F.count(F.lit(1)).alias("line_count")))
    return (
        kept_tickets(tickets).select("transaction_id", "total_amount")
        .join(per_ticket, "transaction_id", "left")
        .withColumn("lines_total", F.coalesce("lines_total", F.lit(0)).cast("decimal(38,2)"))
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("long"))
        .withColumn("diff", money(F.col("total_amount") - F.col("lines_total")))
        .filter(F.abs(F.col("diff")) > F.lit(tol))
    )


def dq_completeness(tickets, shops) -> DataFrame:
    """Open stores with no completed sale on the latest business day."""
    kept = kept_tickets(tickets)
    anchor = kept.agg(F.max("sale_date")).scalar()
    last = kept.groupBy("store_id").agg(F.max("sale_date").alias("last_sale"))
    return (
        shops.filter(F.col("opening_date").isNotNull() & (F.col("opening_date") <= anchor))
        .select("store_id")
        .join(last, "store_id", "left")
        .filter(F.col("last_sale").isNull() | (F.col("last_sale") < anchor))
        .select("store_id", "last_sale", F.datediff(anchor, F.col("last_sale")).alias("days_silent"),
                F.lit("DATA_DELAYED").alias("status"))
    )


def dq_store_sanity(tickets, shops) -> DataFrame:
    """Bad floor sizes, unknown opening dates, sales before opening and negative daily GMV."""
    size_bad = shops.filter(F.col("size_sqm").isNull() | (F.col("size_sqm") <= 0)).select(
        "store_id", F.lit("SIZE_INVALID").alias("rule"), F.lit(1).cast("long").alias("n"))
    opening = shops.filter(F.col("opening_date").isNull()).select(
        "store_id", F.lit("OPENING_UNKNOWN").alias("rule"), F.lit(1).cast("long").alias("n"))
    kept = kept_tickets(tickets)
    early = (kept.join(master(shops.select("store_id", "opening_date"), "shops"), "store_id")
             .filter(F.col("sale_date") < F.col("opening_date"))
             .groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
             .select("store_id", F.lit("SALE_BEFORE_OPENING").alias("rule"), "n"))
    negative = (kept.groupBy("store_id", "sale_date").agg(F.sum("total_amount").alias("gmv"))
                .filter(F.col("gmv") < 0)
                .groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
                .select("store_id", F.lit("NEGATIVE_DAILY_GMV").alias("rule"), "n"))
    return size_bad.unionByName(opening).unionByName(early).unionByName(negative)


def dq_wow_jumps(kpis: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Store weeks whose GMV change from the previous calendar week is beyond ``sigmas`` deviations."""
    week_idx = F.floor(F.unix_date("week_start") / 7)
    prev = F.max("gmv").over(Window.partitionBy("store_id").orderBy(week_idx).rangeBetween(-1, -1))
    store = Window.partitionBy("store_id")
    return (
        kpis.select("store_id", "week_start", "gmv")
        .withColumn("change", (F.col("gmv") - prev).cast("double"))
        .withColumn("mean_change", F.avg("change").over(store))
        .withColumn("sd_change", F.stddev_samp("change").over(store))
        .filter((F.col("sd_change") > 0)
                & (F.abs(F.col("change") - F.col("mean_change")) > F.lit(sigmas) * F.col("sd_change")))
        .select("store_id", "week_start", "change", "mean_change", "sd_change")
    )


def dq_ticket_outliers(tickets, quantile: float = 0.999) -> DataFrame:
    """Completed tickets above the exact ``quantile`` of ticket totals."""
    kept = kept_tickets(tickets)
    p = exact_quantile(kept, "total_amount", quantile)
    return (kept.filter(F.col("total_amount") > F.lit(p))
            .select("transaction_id", "store_id", "total_amount", F.lit(p).cast("double").alias("p999")))


def dq_loyalty_without_customer(tickets) -> DataFrame:
    """Per month, share of loyalty tickets that carry no customer id."""
    return (
        kept_tickets(tickets).filter(text_true("loyalty_card"))
        .groupBy(month_start("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("loyalty_tickets"),
             F.count(F.when(~identified("customer_id"), F.lit(1))).alias("without_customer"))
        .withColumn("share", ratio("without_customer", "loyalty_tickets"))
    )


def dq_cost_price(lines, products) -> DataFrame:
    """Missing or zero costs, zero prices off promotion, and prices below cost."""
    cost_missing = products.filter(F.col("cost").isNull()).select(
        F.lit("COST_MISSING").alias("rule"), F.col("item_id").alias("record_id"))
    cost_zero = products.filter(F.col("cost") == 0).select(
        F.lit("COST_ZERO").alias("rule"), F.col("item_id").alias("record_id"))
    joined = kept_lines(lines).join(products_side(products.select("item_id", "cost")), "item_id")
    zero_price = joined.filter((F.col("unit_price") == 0) & ~F.coalesce(F.col("was_on_promo"), F.lit(False))) \
        .select(F.lit("ZERO_PRICE_NO_PROMO").alias("rule"), F.col("transaction_item_id").alias("record_id"))
    below = joined.filter(F.col("unit_price") < F.col("cost")).select(
        F.lit("PRICE_BELOW_COST").alias("rule"), F.col("transaction_item_id").alias("record_id"))
    return cost_missing.unionByName(cost_zero).unionByName(zero_price).unionByName(below)


def dq_assignment_conflicts(promos) -> DataFrame:
    """Campaign rows that cannot be used as written: both variants, unknown variant, bad dates."""
    v = F.col("variant")
    known = v.isin("CONTROL", "TREATMENT")
    per_store = (
        promos.groupBy("promo_name", "store_id")
        .agg(F.count(F.when(v == "CONTROL", F.lit(1))).alias("control_rows"),
             F.count(F.when(v == "TREATMENT", F.lit(1))).alias("treatment_rows"),
             F.count(F.when(~F.coalesce(known, F.lit(False)), F.lit(1))).alias("unknown_rows"),
             F.count(F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit(1)))
             .alias("undated_rows"),
             F.count(F.when(F.col("end_date") < F.col("start_date"), F.lit(1))).alias("inverted_rows"))
    )
    issues = F.array(
        F.struct(F.lit("BOTH_VARIANTS").alias("issue"),
                 F.when((F.col("control_rows") > 0) & (F.col("treatment_rows") > 0),
                        F.col("control_rows") + F.col("treatment_rows")).alias("rows")),
        F.struct(F.lit("UNKNOWN_VARIANT").alias("issue"), F.col("unknown_rows").alias("rows")),
        F.struct(F.lit("MISSING_DATES").alias("issue"), F.col("undated_rows").alias("rows")),
        F.struct(F.lit("END_BEFORE_START").alias("issue"), F.col("inverted_rows").alias("rows")),
    )
    return (per_store.select("promo_name", "store_id", F.inline(issues))
            .filter(F.col("rows") > 0)
            .select("promo_name", "store_id", "issue", F.col("rows").cast("long").alias("rows")))


# Rule catalogue of the control table: rule, severity, action.
RULES = [
    ("DUPLICATE_TICKET", "WARNING", "Keep the newest version per transaction_id"),
    ("DUPLICATE_LINE", "WARNING", "Keep the newest version per transaction_item_id"),
    ("STORE_NOT_IN_SHOPS", "ERROR", "Quarantine tickets and fix the store master"),
    ("TICKET_NOT_FOUND", "ERROR", "Hold lines until their ticket arrives"),
    ("ITEM_NOT_IN_CATALOG", "ERROR", "Quarantine lines and complete the catalog"),
    ("VENDOR_NOT_IN_MASTER", "WARNING", "Report under the not-found vendor label"),
    ("TOTAL_NOT_POSITIVE", "WARNING", "Review refunds and till errors"),
    ("QUANTITY_NOT_POSITIVE", "WARNING", "Exclude from velocity, review returns"),
    ("PRICE_NEGATIVE", "ERROR", "Block publication of margin figures"),
    ("COST_NEGATIVE", "ERROR", "Fix product cost before computing margin"),
    ("TICKET_MISMATCH", "WARNING", "Report ticket and line GMV separately"),
    ("DATA_DELAYED", "CRITICAL", "Mark store figures provisional and alert operations"),
    ("SIZE_INVALID", "WARNING", "Exclude from per-square-metre rankings"),
    ("OPENING_UNKNOWN", "WARNING", "Exclude from comparable-store sales"),
    ("SALE_BEFORE_OPENING", "WARNING", "Review store opening date"),
    ("NEGATIVE_DAILY_GMV", "ERROR", "Review returns and voids for that day"),
    ("WOW_JUMP", "INFO", "Confirm with store operations before publishing"),
    ("TICKET_OUTLIER", "INFO", "Check for bulk or mis-keyed sales"),
    ("LOYALTY_NO_CUSTOMER", "WARNING", "Fix card capture at the till"),
    ("COHORT_IMMATURE", "INFO", "Show the cohort cell as not yet measurable"),
    ("COST_MISSING", "WARNING", "Exclude from margin and GMROI"),
    ("COST_ZERO", "WARNING", "Exclude from GMROI"),
    ("ZERO_PRICE_NO_PROMO", "WARNING", "Review price file"),
    ("PRICE_BELOW_COST", "INFO", "Review pricing or cost"),
    ("BOTH_VARIANTS", "ERROR", "Resolve the store's experiment group"),
    ("UNKNOWN_VARIANT", "WARNING", "Normalise the variant label"),
    ("MISSING_DATES", "ERROR", "Complete the campaign dates"),
    ("END_BEFORE_START", "ERROR", "Correct the campaign dates"),
]


def _rule_counts(df: DataFrame, rule_col: str | None = None, rule: str | None = None) -> DataFrame:
    if rule_col is None:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(rule).alias("rule"), "n")
    return df.groupBy(F.col(rule_col).alias("rule")).agg(F.count(F.lit(1)).alias("n"))


def dq_report(tickets, lines, shops, products, vendors, promos) -> DataFrame:
    """The pre-publication control table: every rule with its severity, violation count and action.

    All rules but the one for duplicates judge the newest rows.  These are picked once and kept on disk, placed by
    their id, until the violations are counted.
    """
    spark: SparkSession = tickets.sparkSession
    checkpoint_dir(spark)
    dup = dq_duplicates(tickets, lines).select(
        F.when(F.col("entity") == "TICKET", "DUPLICATE_TICKET").otherwise("DUPLICATE_LINE").alias("rule"))
    tickets = latest_rows(tickets, "transaction_id").persist(StorageLevel.DISK_ONLY)
    lines = latest_rows(lines, "transaction_item_id").persist(StorageLevel.DISK_ONLY)
    kpis = store_period_kpis(tickets, shops)
    counts = [
        _rule_counts(dup, "rule"),
        _rule_counts(dq_referential(tickets, lines, shops, products, vendors), "rule"),
        _rule_counts(dq_financial_validity(tickets, lines, products), "rule"),
        _rule_counts(dq_ticket_reconciliation(tickets, lines), rule="TICKET_MISMATCH"),
        _rule_counts(dq_completeness(tickets, shops), rule="DATA_DELAYED"),
        _rule_counts(dq_store_sanity(tickets, shops), "rule"),
        _rule_counts(dq_wow_jumps(kpis), rule="WOW_JUMP"),
        _rule_counts(dq_ticket_outliers(tickets), rule="TICKET_OUTLIER"),
        _rule_counts(dq_loyalty_without_customer(tickets), rule="LOYALTY_NO_CUSTOMER"),
        _rule_counts(dq_cohort_maturity(tickets), rule="COHORT_IMMATURE"),
        _rule_counts(dq_cost_price(lines, products), "rule"),
        _rule_counts(dq_assignment_conflicts(promos), "issue"),
    ]
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    found = found.groupBy("rule").agg(F.sum("n").alias("n")).checkpoint()
    tickets.unpersist()
    lines.unpersist()
    schema = T.StructType([T.StructField("rule", T.StringType()), T.StructField("severity", T.StringType()),
                           T.StructField("action", T.StringType())])
    catalogue = spark.createDataFrame(RULES, schema)
    return (F.broadcast(catalogue).join(found, "rule", "left")
            .select("rule", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "severity", "action"))
