"""Readers for the raw retail tables.

``read_table`` loads one table with its declared schema from Parquet (one file
``<name>.parquet`` or a folder of that name), CSV exports with a header
(UTF-8 with or without BOM) or JSON lines.  ``RetailTables`` bundles the six
tables lazily: nothing is read until a job needs a table, and column pruning
and filter pushdown reach the scan because the frames stay plain scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}[fmt]
    return f"{tables_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name, fmt)
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", True).option("encoding", "UTF-8")
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
                .option("mode", "PERMISSIVE").csv(path))
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown format {fmt!r}")


@dataclass
class RetailTables:
    """Lazy handle on the six raw tables of one data folder."""

    spark: SparkSession
    tables_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, self.fmt)
        return self._cache[name]

    @property
    def shops(self) -> DataFrame:
        return self.get("shops")

    @property
    def vendors(self) -> DataFrame:
        return self.get("vendor_master")

    @property
    def promos(self) -> DataFrame:
        return self.get("promo_assignments")

    @property
    def products(self) -> DataFrame:
        return self.get("product_catalog")

    @property
    def tickets(self) -> DataFrame:
        return self.get("pos_tickets")

    @property
    def lines(self) -> DataFrame:
        return self.get("pos_ticket_lines")


def load_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> RetailTables:
    return RetailTables(spark, tables_dir, fmt)
