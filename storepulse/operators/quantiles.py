"""Exact quantiles of any number of values, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

PARTS = 1000       # equal parts of the value range in each pass
FEW = 10_000       # distinct values that may be looked at one by one


def values_at(counts: DataFrame, ranks: list[int]) -> list[float]:
    """The values at the given places (from 0, ascending) of ``counts(value, n)``, narrowed down one by one.

    Each pass counts the values in equal parts of the range that holds the place, and goes on in the part with the place.
    """
    found = []
    for rank in ranks:
        inside, left = counts, rank
        while True:
            low, high, different = inside.agg(F.min("value"), F.max("value"), F.count("*")).first()
            if different <= FEW or low == high:
                break
            part = F.least(F.floor((F.col("value") - low) / (high - low) * PARTS), F.lit(PARTS - 1))
            for number, n in sorted(map(tuple, inside.groupBy(part.alias("part")).agg(F.sum("n")).collect())):
                if left < n:
                    break
                left -= n
            inside = inside.where(part == number)
        for value, n in sorted(map(tuple, inside.select("value", "n").collect())):
            if left < n:
                break
            left -= n
        found.append(value)
    return found


def exact_quantile(rows: DataFrame, column: str, share: float) -> float | None:
    """The continuous quantile of a column, between two values by linear interpolation; None without values."""
    checkpoint_dir(rows.sparkSession)
    counts = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("value")).agg(F.count("*").alias("n"))).checkpoint()
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return None
    place = (total - 1) * share
    lower, upper = int(place), min(int(place) + 1, total - 1)
    a, b = values_at(counts, [lower, upper])
    return a if a == b else (upper - place) * a + (place - lower) * b
