"""Distribution tails for test statistics.

Spark has no error function or incomplete gamma, so the tails are Arrow-batched pandas UDFs.
They only ever run on aggregated rows (one per variant, day or dimension), never per event.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def normal_two_sided_p(z: float | None) -> float | None:
    """2 * (1 - Phi(|z|)) computed as erfc(|z| / sqrt 2), accurate in the far tail."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi_square_sf(x: float | None, dof: int | None) -> float | None:
    """Upper tail P(X >= x) of the chi-square distribution with an integer number of degrees of
    freedom, from the closed forms of the regularized upper incomplete gamma function."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return None
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(half) * math.exp(-half) / math.gamma(1.5)
    for i in range(1, (dof - 1) // 2 + 1):
        total += term
        term *= half / (i + 0.5)
    return min(1.0, total)


@F.pandas_udf(DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: normal_two_sided_p(None if pd.isna(v) else float(v)))


@F.pandas_udf(DoubleType())
def _chi_square_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi_square_sf(None if pd.isna(a) else float(a), None if pd.isna(b) else int(b)) for a, b in zip(x, dof)]
    )


def two_sided_p_value(z: Column) -> Column:
    """Two-sided normal p-value of a z statistic column (NULL stays NULL)."""
    return _two_sided_p(z.cast("double"))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Upper-tail chi-square p-value of a statistic column with integer degrees of freedom."""
    return _chi_square_p(statistic.cast("double"), dof.cast("int"))
