"""Calendar expressions.

Days and hours are taken on the UTC clock from the epoch value of a
timestamp, so results do not depend on the session time zone.  Weeks start
on Sunday.  All expressions are built-in Spark functions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar day of a timestamp on the UTC clock."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day 0..23 of a timestamp on the UTC clock."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def week_start(d) -> Column:
    """The Sunday on or before a date (``dayofweek`` is 1 on Sunday)."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_index(d) -> Column:
    """Months since year 0, so that differences count month boundaries."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def month_diff(later, earlier) -> Column:
    """12 * year difference + month difference (boundaries crossed, not full months)."""
    return month_index(later) - month_index(earlier)


def minus_years_clamped(d, years: int = 1) -> Column:
    """Same calendar date ``years`` earlier; 29 February becomes 28 February."""
    return F.add_months(_col(d), -12 * years)
