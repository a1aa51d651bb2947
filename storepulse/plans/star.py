"""Star schema: dimensions, the line-grain sales fact and the daily marts.

Surrogate keys are 63-bit hashes of the natural key (``xxhash64`` with the
sign bit cleared).  They are stable across reruns and incremental loads - a
new store gets a key without renumbering anyone else - and the fact can
compute a key directly from the natural key without joining the dimension.
That matters for customers: the anonymous majority and a shared card would
be hot keys in a join, and instead map to -1 by a literal.  Ids whose hash was
already taken have another key; the nightly refresh gets those few exceptions
from the key registry (``plans.keys``) and passes them on as ``taken``.

Technical rows: -1 for an unknown store/product/customer, 0 for "no
promotion".
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import blank_to_null, identified, month_start, ratio, text_true, utc_date, week_start
from ..functions.exprs import money, money_sum
from ..operators.base import (COMPLETED, bounded_broadcast, item_sales, kept_lines, kept_tickets,
                              latest_tickets, line_gmv, master, products_side, sold_lines)
from ..operators.sales import per_sqm
from ..operators.stock import UNKNOWN_VENDOR
from .tables import read_back, write_partitioned, write_table

UNKNOWN_KEY = -1
NO_PROMOTION_KEY = 0
SALT_CONF = "storepulse.customer.salt"
_MAX_LONG = 0x7FFFFFFFFFFFFFFF


def surrogate_key(*cols: Column | str) -> Column:
    """Positive 63-bit hash of a natural key.

    Composite keys are hashed through their JSON form, so nulls in
    different positions cannot produce the same input.
    """
    if len(cols) == 1:
        value = F.col(cols[0]) if isinstance(cols[0], str) else cols[0]
    else:
        value = F.to_json(F.struct(*cols))
    h = F.xxhash64(value).bitwiseAND(F.lit(_MAX_LONG))
    return F.when(h == 0, F.lit(1).cast("long")).otherwise(h)


Taken = dict[str, dict[str, int]]  # by dimension, the ids whose key is not their hash


def dimension_key(dimension: str, natural_id: Column | str, taken: Taken | None = None) -> Column:
    """The permanent key of an id: its hash, or the key it got because that was taken."""
    natural_id = F.col(natural_id) if isinstance(natural_id, str) else natural_id
    own = (taken or {}).get(dimension)
    if not own:
        return surrogate_key(natural_id)
    listed = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])
    return F.coalesce(F.try_element_at(listed, natural_id), surrogate_key(natural_id))


def check_unique_keys(dim: DataFrame, key: str, natural: list[str]) -> DataFrame:
    """Rows of surrogate keys shared by more than one natural key (expected empty)."""
    return (dim.groupBy(key).agg(F.count_distinct(F.to_json(F.struct(*natural))).alias("n"))
            .filter(F.col("n") > 1))


def customer_salt(spark: SparkSession) -> str:
    """The pseudonymisation salt: session setting, else environment, else a development default.

    Production deployments set ``storepulse.customer.salt`` to a secret; the
    default only keeps local runs reproducible.
    """
    return (spark.conf.get(SALT_CONF, None) or os.environ.get("STOREPULSE_CUSTOMER_SALT")
            or "storepulse-development-salt")


def customer_token(customer_id: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt + customer id; irreversible without the salt."""
    return F.sha2(F.concat(F.lit(salt), customer_id), 256)


# ---------------------------------------------------------------- dimensions

def _span(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.min(utc_date("transaction_ts")).alias("first"),
                       F.max(utc_date("transaction_ts")).alias("last"))


def dim_date(tickets: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale of the feed, keyed YYYYMMDD."""
    d = F.col("date")
    return (
        _span(tickets).select(F.explode(F.sequence("first", "last")).alias("date"))
        .select((F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long").alias("date_key"),
                d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                F.date_format(d, "MMMM").alias("month_name"), week_start(d).alias("week_start"),
                F.weekofyear(d).alias("iso_week"), F.dayofweek(d).alias("day_of_week"),
                F.last_day(d).alias("month_end"), F.dayofweek(d).isin(1, 7).alias("is_weekend"))
    )


def date_key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def _technical_row(spark: SparkSession, schema: T.StructType, values: dict) -> DataFrame:
    row = tuple(values.get(f.name) for f in schema.fields)
    return spark.createDataFrame([row], schema)


def dim_store(shops: DataFrame, tickets: DataFrame, min_age_months: int = 13, taken: Taken | None = None) -> DataFrame:
    """Store attributes, surrogate key and the comparable-store flag at the latest sale day."""
    reference = tickets.agg(F.max(utc_date("transaction_ts"))).scalar()
    eligible = F.coalesce(F.col("opening_date").isNotNull()
                          & (F.col("opening_date") <= F.add_months(reference, -min_age_months)), F.lit(False))
    stores = shops.select(dimension_key("STORE", "store_id", taken).alias("store_key"), "store_id", "store_name", "country",
                          "city", "region", "format", "size_sqm", "opening_date",
                          eligible.alias("is_comp_eligible"))
    tech = _technical_row(shops.sparkSession, stores.schema,
                          {"store_key": UNKNOWN_KEY, "store_id": "UNKNOWN", "is_comp_eligible": False})
    return stores.unionByName(tech)


def product_last_sale(tickets: DataFrame, lines: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    sold = sold_lines(tickets, lines) if sold is None else sold
    return sold.groupBy("item_id").agg(F.max("sale_date").alias("last_sale"))


def dim_product(products: DataFrame, tickets: DataFrame, lines: DataFrame, active_days: int = 90,
                taken: Taken | None = None, sold: DataFrame | None = None) -> DataFrame:
    """Product attributes with unit cost, vendor and an active flag (sold in the last ``active_days``)."""
    last = product_last_sale(tickets, lines, sold)
    anchor = last.agg(F.max("last_sale")).scalar()
    active = F.coalesce(F.col("last_sale") >= F.date_sub(anchor, active_days - 1), F.lit(False))
    items = (products.join(last, "item_id", "left")
             .select(dimension_key("PRODUCT", "item_id", taken).alias("product_key"), "item_id", "item_name", "brand", "vendor_id",
                     "category", "department", F.col("cost").alias("unit_cost"), "last_sale",
                     active.alias("is_active")))
    tech = _technical_row(products.sparkSession, items.schema,
                          {"product_key": UNKNOWN_KEY, "item_id": "UNKNOWN", "is_active": False})
    return items.unionByName(tech)


def dim_vendor(vendors: DataFrame, products: DataFrame, taken: Taken | None = None) -> DataFrame:
    """Vendors with trimmed names and a parsed shared-catalog flag, plus rows for unknown vendor ids and for no vendor at all."""
    known = vendors.select(dimension_key("VENDOR", "vendor_id", taken).alias("vendor_key"), "vendor_id",
                           F.trim("vendor_name").alias("vendor_name"), "country", "tier",
                           text_true("is_shared_catalog").alias("is_shared_catalog"),
                           F.lit(True).alias("is_known"))
    unknown = (products.filter(F.col("vendor_id").isNotNull()).select("vendor_id").distinct()
               .join(master(vendors.select("vendor_id"), "vendor_master"), "vendor_id", "left_anti")
               .select(dimension_key("VENDOR", "vendor_id", taken).alias("vendor_key"), "vendor_id",
                       F.lit(UNKNOWN_VENDOR).alias("vendor_name"), F.lit(None).cast("string").alias("country"),
                       F.lit(None).cast("string").alias("tier"), F.lit(False).alias("is_shared_catalog"),
                       F.lit(False).alias("is_known")))
    tech = _technical_row(vendors.sparkSession, known.schema,
                          {"vendor_key": UNKNOWN_KEY, "vendor_id": "UNKNOWN", "vendor_name": UNKNOWN_VENDOR,
                           "is_shared_catalog": False, "is_known": False})
    return known.unionByName(unknown).unionByName(tech)


PROMOTION_ATTRS = ["promo_name", "promo_type", "variant", "start_date", "end_date"]


def dim_promotion(promos: DataFrame) -> DataFrame:
    """One row per distinct campaign variant and window, plus the technical no-promotion row."""
    rows = (promos.select(*PROMOTION_ATTRS).distinct()
            .select(surrogate_key(*PROMOTION_ATTRS).alias("promotion_key"), *PROMOTION_ATTRS))
    tech = _technical_row(promos.sparkSession, rows.schema,
                          {"promotion_key": NO_PROMOTION_KEY, "promo_name": "SIN_PROMOCION"})
    return rows.unionByName(tech)


def customer_key(customer_id: Column, salt: str, taken: Taken | None = None) -> Column:
    """Surrogate key of a customer straight from the raw id: -1 when anonymous."""
    return F.when(identified(customer_id), dimension_key("CUSTOMER", customer_token(customer_id, salt), taken)) \
        .otherwise(F.lit(UNKNOWN_KEY).cast("long"))


def dim_customer(tickets: DataFrame, salt: str, taken: Taken | None = None) -> DataFrame:
    """Pseudonymised customers: salted token, first completed purchase and cohort month.

    The raw id is only used inside the aggregation and never leaves it.
    """
    latest = latest_tickets(tickets).filter(identified("customer_id"))
    first = F.min(F.when(F.col("status") == COMPLETED, F.col("sale_date")))
    customers = (
        latest.groupBy(customer_token(F.col("customer_id"), salt).alias("customer_token"))
        .agg(first.alias("first_purchase"))
        .select(dimension_key("CUSTOMER", "customer_token", taken).alias("customer_key"), "customer_token", "first_purchase",
                month_start("first_purchase").alias("cohort_month"), F.lit(True).alias("is_identified"))
    )
    tech = _technical_row(tickets.sparkSession, customers.schema,
                          {"customer_key": UNKNOWN_KEY, "is_identified": False})
    return customers.unionByName(tech)


# ---------------------------------------------------------------- facts

def campaign_day_keys(promos: DataFrame, max_rows: int = 5_000_000) -> DataFrame:
    """Smallest promotion key per (store, day) covered by a dated campaign row.

    The campaign table is small and fixed, so its days are expanded once and
    the fact joins them by equality on (store, day) - an interval join turned
    into a broadcast hash join, behind a size check.
    """
    days = (promos.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                          & (F.col("end_date") >= F.col("start_date")))
            .select("store_id", surrogate_key(*PROMOTION_ATTRS).alias("promotion_key"),
                    F.explode(F.sequence("start_date", "end_date")).alias("sale_date"))
            .groupBy("store_id", "sale_date").agg(F.min("promotion_key").alias("campaign_key")))
    return bounded_broadcast(days, max_rows)


FACT_SALES_COLUMNS = ["transaction_item_id", "transaction_id", "date_key", "store_key", "product_key",
                      "vendor_key", "customer_key", "promotion_key", "quantity", "unit_price", "was_on_promo",
                      "payment_method", "gmv", "cost_total", "gross_margin"]


def fact_sales_item(tickets, lines, shops, products, vendors, promos, salt: str, taken: Taken | None = None,
                    sold: DataFrame | None = None) -> DataFrame:
    """Line-grain fact: one row per kept line of a kept COMPLETED ticket.

    Dimension keys are computed from natural keys; existence in the masters
    is checked with broadcast lookups, and anything unmatched maps to -1.
    The campaign of a promoted line is the smallest campaign key covering its
    store and day; lines not on promotion get the no-promotion key 0.
    """
    stores = master(shops.select("store_id", F.lit(True).alias("store_known")), "shops")
    items = products_side(products.select("item_id", "vendor_id", "cost", F.lit(True).alias("item_known")))
    campaigns = campaign_day_keys(promos)
    joined = ((sold_lines(tickets, lines) if sold is None else sold)
              .join(stores, "store_id", "left")
              .join(items, "item_id", "left")
              .join(campaigns, ["store_id", "sale_date"], "left"))
    unknown = F.lit(UNKNOWN_KEY).cast("long")
    gmv = line_gmv()
    cost_total = money(F.col("quantity") * F.col("cost"))
    return joined.select(
        "transaction_item_id", "transaction_id",
        date_key(F.col("sale_date")).alias("date_key"),
        F.when(F.col("store_known"), dimension_key("STORE", "store_id", taken)).otherwise(unknown).alias("store_key"),
        F.when(F.col("item_known"), dimension_key("PRODUCT", "item_id", taken)).otherwise(unknown).alias("product_key"),
        F.when(F.col("vendor_id").isNotNull(), dimension_key("VENDOR", "vendor_id", taken)).otherwise(unknown).alias("vendor_key"),
        customer_key(F.col("customer_id"), salt, taken).alias("customer_key"),
        F.when(F.coalesce(F.col("was_on_promo"), F.lit(False)),
               F.coalesce(F.col("campaign_key"), F.lit(NO_PROMOTION_KEY).cast("long")))
        .otherwise(F.lit(NO_PROMOTION_KEY).cast("long")).alias("promotion_key"),
        "quantity", "unit_price", "was_on_promo", "payment_method",
        gmv.alias("gmv"), cost_total.alias("cost_total"), money(gmv - cost_total).alias("gross_margin"),
    )


def fact_store_daily(tickets: DataFrame, lines: DataFrame, shops: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Store-day mart: GMV, tickets, units, average ticket and per-m2 productivity.

    Units come from the ticket's kept lines, aggregated per ticket first; the
    join with tickets is on ``transaction_id``, co-partitioned with the
    ticket dedupe.
    """
    units = (kept_lines(lines) if sold is None else sold).groupBy("transaction_id").agg(F.sum("quantity").alias("units"))
    stores = master(shops.select("store_id", "size_sqm"), "shops")
    return (
        kept_tickets(tickets).select("transaction_id", "store_id", "sale_date", "total_amount")
        .join(units, "transaction_id", "left")
        .join(stores, "store_id")
        .groupBy("store_id", "sale_date", "size_sqm")
        .agg(money_sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"),
             F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))
        .select("store_id", "sale_date", "gmv", "tickets", "units", ratio("gmv", "tickets").alias("avg_ticket"),
                per_sqm("gmv").alias("gmv_per_sqm"), per_sqm("tickets").alias("tickets_per_sqm"))
    )


def fact_vendor_category_daily(tickets, lines, shops, products, sold: DataFrame | None = None) -> DataFrame:
    """Vendor x category x region x day mart with GMROI.  Lines are summed by item before the catalog is joined.

    After that an item has one row per region and day, so its SKUs are counted by adding up, which needs no
    set of items in memory.
    """
    return (
        item_sales(tickets, lines, products, ("region", "sale_date"), shops, sold)
        .groupBy("vendor_id", "category", "region", "sale_date")
        .agg(money_sum("gmv").alias("gmv"), money_sum("cost_total").alias("cost"),
             F.sum("skus").alias("active_skus"), F.sum("quantity").alias("units"))
        .withColumn("margin", money(F.col("gmv") - F.col("cost")))
        .withColumn("gmroi", ratio("margin", "cost"))
        .select("vendor_id", "category", "region", "sale_date", "gmv", "cost", "margin", "gmroi", "active_skus",
                "units")
    )


# ---------------------------------------------------------------- writing

def write_fact_sales_item(df: DataFrame, path: str) -> DataFrame:
    """Write the line fact partitioned by sale day (``date_key``) and read it back."""
    write_partitioned(df, path, "date_key")
    return read_back(df.sparkSession, path, df)


def write_daily_mart(df: DataFrame, path: str) -> DataFrame:
    """Write a daily mart partitioned by ``sale_date`` and read it back."""
    write_partitioned(df, path, "sale_date")
    return read_back(df.sparkSession, path, df)


def star_schema_refresh(tickets, lines, shops, products, vendors, promos, salt: str, target: str,
                        keys_folder: str | None = None) -> DataFrame:
    """Nightly build of every dimension and fact under ``target``.

    Dimensions are small and rewritten whole; facts and marts are written by
    day partition with dynamic overwrite.  The newest lines and tickets are
    brought together once, as ``sold_lines``, for all tables that need them.  Returns one row per table with its
    row count and surrogate-key collisions (always 0), read from what was
    written.  ``keys_folder`` holds the key registry and has to be the same
    every night (default: below ``target``).
    """
    from ..operators.cohorts import dim_customer_cohort, fact_customer_retention_monthly
    from .keys import exceptions, refresh_keys
    spark = tickets.sparkSession
    refresh_keys(tickets, shops, products, vendors, keys_folder or f"{target}/keys", salt)
    taken = exceptions(spark, keys_folder or f"{target}/keys", salt)
    sold = sold_lines(tickets, lines)
    write_table(sold, f"{target}/sold_lines")
    sold = read_back(spark, f"{target}/sold_lines", sold)
    dims = {
        "dim_date": (dim_date(tickets), "date_key", ["date"]),
        "dim_store": (dim_store(shops, tickets, taken=taken), "store_key", ["store_id"]),
        "dim_product": (dim_product(products, tickets, lines, taken=taken, sold=sold), "product_key", ["item_id"]),
        "dim_vendor": (dim_vendor(vendors, products, taken), "vendor_key", ["vendor_id"]),
        "dim_promotion": (dim_promotion(promos), "promotion_key", PROMOTION_ATTRS),
        "dim_customer": (dim_customer(tickets, salt, taken), "customer_key", ["customer_token"]),
        "dim_customer_cohort": (dim_customer_cohort(tickets), "cohort_key", ["cohort_month"]),
    }
    summaries = []
    for name, (df, key, natural) in dims.items():
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        back = read_back(spark, path, df)
        per_key = back.groupBy(key).agg(F.count(F.lit(1)).alias("r"),
                                         F.count_distinct(F.to_json(F.struct(*natural))).alias("n"))
        summaries.append(per_key.agg(F.sum("r").alias("rows"),
                                     F.count(F.when(F.col("n") > 1, F.lit(1))).alias("key_collisions"))
                         .select(F.lit(name).alias("table"), "rows", "key_collisions"))
    facts = {
        "fact_sales_item": (fact_sales_item(tickets, lines, shops, products, vendors, promos, salt, taken, sold),
                            "date_key"),
        "fact_store_daily": (fact_store_daily(tickets, lines, shops, sold), "sale_date"),
        "fact_vendor_category_daily": (fact_vendor_category_daily(tickets, lines, shops, products, sold), "sale_date"),
    }
    for name, (df, part) in facts.items():
        path = f"{target}/{name}"
        write_partitioned(df, path, part)
        back = read_back(spark, path, df)
        summaries.append(back.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), "rows", F.lit(0).cast("long").alias("key_collisions")))
    retention = fact_customer_retention_monthly(tickets)
    retention.write.mode("overwrite").parquet(f"{target}/fact_customer_retention_monthly")
    back = read_back(spark, f"{target}/fact_customer_retention_monthly", retention)
    summaries.append(back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("fact_customer_retention_monthly").alias("table"), "rows",
                             F.lit(0).cast("long").alias("key_collisions")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out

