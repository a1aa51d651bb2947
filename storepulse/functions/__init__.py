"""Column expressions shared by the operators."""

from .dates import (month_diff, month_index, month_start, utc_date, utc_hour, utc_hour_start,
                    week_start)
from .exprs import blank_to_null, identified, money, money_sum, ratio, text_true

__all__ = [
    "blank_to_null", "identified", "money", "money_sum", "month_diff", "month_index",
    "month_start", "ratio", "text_true", "utc_date", "utc_hour", "utc_hour_start", "week_start",
]
