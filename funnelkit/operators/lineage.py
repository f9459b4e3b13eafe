"""Cutting lineage where one intermediate feeds several branches of a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialised(df: DataFrame) -> DataFrame:
    """`df` written once to the session's reliable checkpoint folder and read back with a
    one-step lineage. Used where a plan would otherwise recompute the same scan and joins in
    every branch that reads it; a lost executor recomputes from the checkpoint, not the scan."""
    return df.checkpoint(eager=True)
