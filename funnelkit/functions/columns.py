"""Column expressions shared by the operators. All are built-in Spark expressions (code-generated,
JVM-side); none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 where `condition` is true, 0 where it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ever(condition: Column) -> Column:
    """Aggregate: 1 if `condition` held on any row of the group, else 0."""
    return F.max(flag(condition))


def is_one(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(1)


def day_of(column: str) -> Column:
    """Calendar date of a timestamp as stored."""
    return F.to_date(F.col(column))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to 4 places, as double; NULL if the
    denominator is 0 or NULL.

    The quotient is taken in decimal arithmetic: `scale` is the number of decimals of the
    numerator (0 for counts, 1 for weights, 2 for money). The operand types are chosen so Spark
    keeps at least 18 decimals of the quotient before the 4-place rounding, which makes the
    result equal to exact half-up rounding for any realistic count.
    """
    num_type = {0: "decimal(20,0)", 1: "decimal(21,1)", 2: "decimal(20,2)"}[scale]
    quotient = numerator.cast(num_type) / denominator.cast("decimal(20,0)")
    return F.when(denominator != F.lit(0), F.round(quotient, 4)).cast("double")


def case_map(column: Column, mapping: list[tuple[object, object]], default: object) -> Column:
    """Simple CASE lookup: the value paired with the first equal key, else `default`."""
    expr = None
    for key, value in mapping:
        cond = column == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
