"""Scalar helpers: safe ratios, text flags, money casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; null when den is 0 or either side is null.

    Money is summed exactly as decimals first and only the final ratio is
    taken in double precision.
    """
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def money_sum(c) -> Column:
    return F.sum(_col(c)).cast(MONEY_SUM)


def money_sum_over(c, window) -> Column:
    """Windowed exact decimal sum."""
    return F.sum(_col(c)).over(window).cast(MONEY_SUM)


def exact_mean(c) -> Column:
    """Mean of a decimal column: exact sum divided by the count, in double.

    Spark's ``avg`` of a wide decimal rounds to six places first; summing
    exactly and dividing once keeps full double precision.
    """
    c = _col(c)
    return ratio(F.sum(c), F.count(c))


def money(c) -> Column:
    return _col(c).cast(MONEY_SUM)


def text_true(c) -> Column:
    """Raw text flag: true only for 'true' in any letter case; null and anything else false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def blank_to_null(c) -> Column:
    """Empty text becomes null (anonymous customers arrive both ways)."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def identified(c) -> Column:
    """A customer id that is neither null nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))
