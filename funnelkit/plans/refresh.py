"""Scheduled jobs that persist results: the daily report snapshot and the user-level funnel
table maintained by merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import checks, funnel, report
from funnelkit.operators.cohort import COHORT_KEY
from funnelkit.plans.context import Run, dataset_dir, load_run
from funnelkit.plans.storage import PublishedTable, latest_version, next_version_path, version_path
from funnelkit.spec import UPSELL_SCREEN_TEST

UPSERT_VALUES = [
    "view_flag", "confirm_flag", "adjusted_confirm_flag", "pm_inc_rev", "complete_flag", "purchase_flag",
    "funnel_revenue", "contact_review_flag", "contact_nonreview_flag", "contact_any_flag",
]


def snapshots(run: Run) -> PublishedTable:
    """Where the report of each date is kept."""
    counts = ("total_users", "viewed", "confirmed", "purchased", *report.CONTACT_MEASURES[:3])
    measures = ", ".join(f"{name} {'long' if name in counts else 'double'}" for name in report.MEASURES)
    dimensions = ", ".join(f"{name} string" for name in report.DIMENSIONS)
    path = dataset_dir(run.spark, run.root, "funnel_report_by_date")
    return PublishedTable(run.spark, path, f"as_of date, {dimensions}, {measures}", "as_of")


def refresh_report(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Compute the flagship report with assignments up to the day before `as_of` (today by
    default), store it as that date's snapshot, also where it is empty, and return the stored rows.
    The run stops first if the reference tables are inconsistent."""
    run = load_run(spark, root, UPSELL_SCREEN_TEST.with_as_of(as_of))
    s = run.sources
    checks.require_consistent_reference(
        checks.offer_rules_check(s.experiment_variants, s.offer_rules, s.tier_prices, s.support_queues, run.cfg.spec.experiment_id)
    )
    as_of = run.cfg.spec.as_of_date
    rows = report.funnel_report(funnel.funnel_rows(s, run.cfg)).withColumn("as_of", F.lit(as_of))
    stored = snapshots(run).replace(rows, [as_of]).where(F.col("as_of") == F.lit(as_of))
    return stored.orderBy(*report.REPORT_ORDER)


def funnel_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily entry point for the default as_of of the upsell-screen test."""
    return refresh_report(spark, root, UPSELL_SCREEN_TEST.as_of_date)


def merge_unit_funnel(current: DataFrame, previous: DataFrame | None, as_of: dt.date) -> DataFrame:
    """Rows of `current` keyed by the cohort tuple. A row whose values equal the previously
    stored row keeps its updated_as_of; changed and new rows take `as_of`; rows missing from
    `current` are dropped."""
    stamped = current.withColumn("updated_as_of", F.lit(as_of))
    if previous is None:
        return stamped
    old = previous.select(*COHORT_KEY, *[F.col(c).alias(f"_old_{c}") for c in UPSERT_VALUES + ["updated_as_of"]])
    same = F.lit(True)
    for c in UPSERT_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    joined = stamped.join(old, COHORT_KEY, "left")
    keep_old = F.col("_old_updated_as_of").isNotNull() & same
    return joined.select(
        *COHORT_KEY,
        *UPSERT_VALUES,
        F.when(keep_old, F.col("_old_updated_as_of")).otherwise(F.col("updated_as_of")).alias("updated_as_of"),
    )


def upsert_unit_funnel(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Merge this run's user-level funnel into the persisted table. Each run writes a complete
    new version next to the one it reads (never rewriting its own input), and readers take the
    latest committed version, so a failed run leaves the table as it was."""
    run = load_run(spark, root, UPSELL_SCREEN_TEST.with_as_of(as_of))
    rows = funnel.funnel_rows(run.sources, run.cfg).select(*COHORT_KEY, *UPSERT_VALUES)
    table = dataset_dir(spark, root, "unit_funnel_table")
    latest = latest_version(spark, table)
    previous = None if latest is None else spark.read.parquet(version_path(table, latest))
    merged = merge_unit_funnel(rows, previous, as_of)
    target = next_version_path(spark, table)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(merged.schema).parquet(version_path(table, latest_version(spark, table)))


def unit_funnel_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the funnel of the default as_of into the persisted table and return the table."""
    return upsert_unit_funnel(spark, root, UPSELL_SCREEN_TEST.as_of_date)
