"""Running totals over a whole table in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.plans.context import ensure_checkpoint_dir


def with_global_totals(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """rows with, for each new column in totals, the sum of its source column over all earlier rows.

    Column <new>_all holds the sum over the whole table.

    Rows are cut into ranges of the order, each range is summed, and a row's total is its range's
    start plus the sum inside the range. Ranges are written to the checkpoint folder first: sampled
    range bounds may differ between two computations of the same plan. Only the table of range sums,
    one row per range, passes through one task. rows must be narrow and order must name enough
    columns to tell different rows apart; rows equal in all of them are interchangeable.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = {f"_start_{new}": F.sum(f"_sum_{new}").over(earlier) for new in totals}
    alls = {f"{new}_all": F.sum(f"_sum_{new}").over(every) for new in totals}
    sums = ranged.groupBy("_range").agg(*[F.sum(old).alias(f"_sum_{new}") for new, old in totals.items()])
    sums = sums.withColumns(starts | alls).select("_range", *starts, *alls)
    inside = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.join(F.broadcast(sums), "_range")
    placed = placed.withColumns(
        {new: _or_zero(F.col(f"_start_{new}")) + _or_zero(F.sum(old).over(inside)) for new, old in totals.items()}
    )
    return placed.drop("_range", *starts)


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("long")


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """rows with their 0-based place (low) in the order of their group, and the group's size.

    As in `with_global_totals`, only sums of each range pass through a window, so a group may hold
    most of all rows. group must not be null.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    by = [F.col(c).asc_nulls_first() for c in order]
    ranged = rows.repartitionByRange(F.col(group), *by).withColumn("_range", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("_range", group).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_range",
        group,
        _or_zero(F.sum("_rows").over(earlier)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("size"),
    )
    inside = F.row_number().over(Window.partitionBy("_range", group).orderBy(*by)) - 1
    placed = ranged.withColumn("_inside", inside).join(parts, ["_range", group])
    return placed.withColumn("low", F.col("_start") + F.col("_inside")).drop("_range", "_start", "_inside")
