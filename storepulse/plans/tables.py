"""Writing and reading the tables the jobs produce.

Tables are Parquet folders partitioned by a day column.  Writes use dynamic
partition overwrite, so a job replaces exactly the partitions present in its
output and leaves every other partition untouched: rerunning a job on the
same input rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions of ``path`` present in ``df``.

    Rows are first rebalanced by the partition column: each task writes few
    partitions, and Spark splits those beyond its advisory size over several
    tasks and files.
    """
    (df.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


def with_emptied(df: DataFrame, touched: DataFrame, partition_col: str) -> DataFrame:
    """Adds a row of nulls for every partition of ``touched`` that ``df`` has no rows for.

    Overwriting replaces only partitions that get rows.  The row of nulls
    clears the others; ``stored`` leaves it out when the table is read.
    """
    emptied = touched.select(partition_col).distinct().join(df.select(partition_col).distinct(), partition_col, "left_anti")
    return df.unionByName(emptied, allowMissingColumns=True)


def stored(df: DataFrame, key: str) -> DataFrame:
    """The rows of a table whose partitions may have been cleared."""
    return df.filter(F.col(key).isNotNull())


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of the frame that produced it."""
    return spark.read.schema(schema_of.schema).parquet(path).select(*schema_of.columns)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
