"""Permanent surrogate keys: a table of all ids that ever had one.

An id's key is its hash, so facts can compute it without a join.  Where that
key is already taken by another id, the later one gets the next free hash
instead.  Only this table knows those few exceptions (about five among ten billion
ids), and ``exceptions`` hands them to the dimensions and facts.

Ids are compared exactly.  Keys are given once and never change; ids that are
already listed are left alone, so repeating a batch changes nothing.  Customer
ids are personal data and lie in a table of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import identified, utc_date
from ..session import checkpoint_dir
from . import star
from .tables import read_if_exists

SCHEMA = "dimension string, natural_id string, surrogate_key bigint, first_batch date"
TABLES = {"STORE": "dimension_keys", "PRODUCT": "dimension_keys", "VENDOR": "dimension_keys", "CUSTOMER": "restricted_customer_keys"}
MAX_EXCEPTIONS = 100_000


def hashed_id(dimension: str, natural_id: Column, salt: str) -> Column:
    """What is hashed for a key: the id, or for customers their pseudonym."""
    return star.customer_token(natural_id, salt) if dimension == "CUSTOMER" else natural_id


def read_keys(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    table = read_if_exists(spark, f"{folder}/{TABLES[dimension]}", SCHEMA)
    return (spark.createDataFrame([], SCHEMA) if table is None else table).where(F.col("dimension") == dimension)


def give_keys(ids: DataFrame, folder: str, dimension: str, salt: str, key: Callable[[Column], Column] = star.surrogate_key) -> None:
    """Adds keys for the ``(natural_id, first_batch)`` that have none yet.

    Of several new ids with the same hash the smallest gets it; the others try again with a number added.
    """
    spark = ids.sparkSession
    checkpoint_dir(spark)
    known = read_keys(spark, folder, dimension)
    waiting, used, attempt = ids.join(known, "natural_id", "left_anti").checkpoint(), known.select("surrogate_key"), 0
    first = F.row_number().over(Window.partitionBy("surrogate_key").orderBy("natural_id")) == 1
    given = []
    while not waiting.isEmpty():
        hashed = hashed_id(dimension, F.col("natural_id"), salt)
        tried = waiting.withColumn("surrogate_key", key(F.concat(hashed, F.lit(f"\n{attempt}")) if attempt else hashed)).withColumn("first", first)
        free = tried.where("first").join(used, "surrogate_key", "left_anti").select("natural_id", "surrogate_key", "first_batch").checkpoint()
        given.append(free)
        used = used.union(free.select("surrogate_key"))
        waiting = waiting.join(free, "natural_id", "left_anti").checkpoint()
        attempt += 1
    for free in given:
        free.select(F.lit(dimension).alias("dimension"), "natural_id", "surrogate_key", "first_batch").write.mode("append").parquet(f"{folder}/{TABLES[dimension]}")


def refresh_keys(tickets: DataFrame, shops: DataFrame, products: DataFrame, vendors: DataFrame, folder: str, salt: str) -> DataFrame:
    """Gives keys to all ids that are new in the masters or the ticket feed, and returns the whole registry."""
    column = lambda frame, name: frame.select(F.col(name).alias("natural_id"))
    customers = (tickets.where(identified("customer_id")).groupBy(F.col("customer_id").alias("natural_id"))
                 .agg(F.min(utc_date("ingestion_ts")).alias("first_batch")))
    masters = {"STORE": column(shops, "store_id"), "PRODUCT": column(products, "item_id"),
               "VENDOR": column(vendors, "vendor_id").union(column(products, "vendor_id"))}
    for dimension, ids in masters.items():
        give_keys(ids.where("natural_id is not null").distinct().withColumn("first_batch", F.lit(None).cast("date")), folder, dimension, salt)
    give_keys(customers, folder, "CUSTOMER", salt)
    spark = tickets.sparkSession
    result = read_keys(spark, folder, "STORE")
    for dimension in ("PRODUCT", "VENDOR", "CUSTOMER"):
        result = result.union(read_keys(spark, folder, dimension))
    return result


def exceptions(spark: SparkSession, folder: str, salt: str) -> dict[str, dict[str, int]]:
    """By dimension, the keys that are not simply the hash: of ids, and for customers of their pseudonyms."""
    found = {}
    for dimension in TABLES:
        hashed = hashed_id(dimension, F.col("natural_id"), salt)
        other = read_keys(spark, folder, dimension).where(F.col("surrogate_key") != star.surrogate_key(hashed)).select(hashed.alias("id"), "surrogate_key")
        rows = other.limit(MAX_EXCEPTIONS + 1).collect()
        if len(rows) > MAX_EXCEPTIONS:
            raise RuntimeError(f"{dimension}: more than {MAX_EXCEPTIONS} keys differ from their hash; was the customer salt changed?")
        found[dimension] = {r["id"]: r["surrogate_key"] for r in rows}
    return found
