"""Student-t tail probability as a vectorised pandas UDF.

Spark has no t distribution, so the two-sided p-value of a t statistic is
computed in Python.  It only ever runs on already-aggregated rows (one per
experiment and metric), never on raw data.

With t = sqrt(df) * tan(angle) the density becomes a power of the cosine over
a bounded range, which Gauss-Legendre quadrature integrates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .shipping import ship_by_value

NODES, WEIGHTS = np.polynomial.legendre.leggauss(100)
PANELS = 8


def t_two_sided_p(t: float, df: float) -> float | None:
    """Probability of a t statistic at least this far from zero."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    # In u with pi/2 - angle = u ** 2 the integrand stays finite down to one degree of freedom and below.
    reach = math.sqrt(math.atan2(math.sqrt(df), abs(t)))
    # With many degrees of freedom only a narrow part next to the statistic counts.
    edges = np.linspace(math.sqrt(max(0.0, reach * reach - 40 / math.sqrt(df))), reach, PANELS + 1)
    half = (edges[1:] - edges[:-1])[:, None] / 2
    u = edges[:-1, None] + half * (NODES + 1)
    area = float((half * WEIGHTS * np.sin(u * u) ** (df - 1) * 2 * u).sum())
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    return min(1.0, 2 * scale * area)


@F.pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t p-value for columns of t statistics and degrees of freedom."""
    return pd.Series([t_two_sided_p(a, b) for a, b in zip(t, df)], dtype="float64")


def t_quantile(p: float, df: float) -> float | None:
    """The value that a t statistic stays below with probability ``p`` (0.5 or more), by halving the interval around it."""
    if df is None or math.isnan(df) or df <= 0:
        return None
    low, high = 0.0, 1.0
    while t_two_sided_p(high, df) > 2 * (1 - p):
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided_p(middle, df) > 2 * (1 - p) else (low, middle)
    return high


@F.pandas_udf(DoubleType())
def t_upper_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Student-t quantiles for columns of probabilities and degrees of freedom."""
    return pd.Series([t_quantile(a, b) for a, b in zip(p, df)], dtype="float64")


ship_by_value(__name__)
