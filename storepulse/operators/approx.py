"""Approximate variants for very large histories.

``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size sketch
per group (mergeable across partitions), so neither the driver nor a single
task ever holds all values.  Their accuracy parameters are chosen to stay
well inside the published error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import identified, month_start
from .base import kept_tickets


def approx_ticket_outliers(tickets: DataFrame, quantile: float = 0.999, accuracy: int = 10_000) -> DataFrame:
    """Completed tickets above an approximate ``quantile`` of ticket totals.

    With ``accuracy`` = 10,000 the threshold's rank error is at most 1/10,000
    of the ticket count, ten times tighter than a 0.1% budget.
    """
    kept = kept_tickets(tickets)
    p = kept.agg(F.percentile_approx(F.col("total_amount"), quantile, accuracy)).scalar()
    return kept.filter(F.col("total_amount") > p).select("transaction_id", "store_id", "total_amount")


def approx_active_customers(tickets: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct identified customers per store and UTC month, with exact ticket counts.

    HyperLogLog++ with relative standard deviation ``rsd``; a shared card
    seen in many stores costs nothing extra.
    """
    return (
        kept_tickets(tickets).filter(identified("customer_id"))
        .groupBy("store_id", month_start("sale_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
             F.count(F.lit(1)).alias("tickets"))
    )
