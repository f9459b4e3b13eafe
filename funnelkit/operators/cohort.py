"""Who is in the experiment: assignment window, eligible accounts, and the analysed cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import case_map, day_of, flag
from funnelkit.spec import ExperimentConfig

COHORT_KEY = ["unit_id", "variant", "raw_complete_flag", "tier", "age_segment", "tenure"]


def variant_name(cfg: ExperimentConfig, column: str = "variant_id") -> Column:
    """Name of a known variant of the experiment, NULL for any other id."""
    return case_map(F.col(column), [(v.variant_id, v.name) for v in cfg.variants], None).cast("string")


def in_assignment_window(cfg: ExperimentConfig) -> Column:
    spec = cfg.spec
    return (
        (F.col("experiment_id") == F.lit(spec.experiment_id))
        & F.col("variant_id").isin([v.variant_id for v in cfg.variants])
        & F.col("unit_id").isNotNull()
        & (day_of("assigned_at") >= F.lit(spec.start_date))
        & (day_of("assigned_at") <= F.lit(spec.last_assignment_day))
    )


def assigned_units(assignments: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Distinct (unit_id, variant) of users first assigned to a known variant of the experiment
    from the start date to the day before as_of. A user in two variants keeps both rows."""
    return (
        assignments.where(in_assignment_window(cfg))
        .select("unit_id", variant_name(cfg).alias("variant"))
        .distinct()
    )


def account_segments(account_master: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Distinct segment tuples of eligible accounts of the product year.

    Tier and tenure must equal a listed value exactly (no trimming or case folding); a NULL age
    falls in the older band. A user with two differing account rows keeps both.
    """
    spec = cfg.spec
    return (
        account_master.where(
            (F.col("product_year") == F.lit(spec.product_year))
            & F.col("unit_id").isNotNull()
            & F.col("tenure").isin(list(spec.tenures))
            & F.col("tier").isin([t.name for t in cfg.tiers])
        )
        .select(
            "unit_id",
            "tier",
            F.when(F.col("age") <= F.lit(spec.age_cutoff), F.lit(spec.young_label))
            .otherwise(F.lit(spec.old_label))
            .alias("age_segment"),
            "tenure",
            flag(F.col("completed_at").isNotNull()).alias("raw_complete_flag"),
        )
        .distinct()
    )


def experiment_cohort(assignments: DataFrame, account_master: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Assigned users joined to their eligible account rows: one row per distinct
    (unit_id, variant, raw_complete_flag, tier, age_segment, tenure).

    Both sides are already distinct, and an inner join of two distinct sets on unit_id yields
    distinct tuples, so no third de-duplication (and no third shuffle) is needed. Each side is
    de-duplicated with a map-side partial aggregate first, which also collapses repeated rows of
    a hot user before anything is shuffled.
    """
    units = assigned_units(assignments, cfg)
    segments = account_segments(account_master, cfg)
    return units.join(segments, "unit_id", "inner").select(*COHORT_KEY)


def cohort_units(cohort: DataFrame) -> DataFrame:
    """Distinct (unit_id, variant) pairs of the cohort."""
    return cohort.select("unit_id", "variant").distinct()
