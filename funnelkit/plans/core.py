"""Jobs of the funnel report: each reads the inputs under `root` and returns one DataFrame.

Every function here takes `(spark, root)`, where `root` is a folder holding one
`<table>.parquet` per input, and runs with the settings of the upsell-screen test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import activity, cohort, funnel, report
from funnelkit.operators.cohort import COHORT_KEY
from funnelkit.plans.context import Run, dataset_dir, load_run
from funnelkit.plans.storage import PublishedTable
from funnelkit.spec import ExperimentSpec


def assigned_units(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return cohort.assigned_units(run.sources.assignments, run.cfg)


def account_segments(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return cohort.account_segments(run.sources.account_master, run.cfg)


def experiment_cohort(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return cohort.experiment_cohort(run.sources.assignments, run.sources.account_master, run.cfg)


def resolved_events(spark: SparkSession, root: str) -> DataFrame:
    s = load_run(spark, root).sources
    return activity.resolved_events(s.click_events, s.staged_events, s.account_keys)


def view_flags(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    return activity.view_flags(s.click_events, s.staged_events, s.account_keys, run.cfg)


def confirm_flags(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    return activity.confirm_flags(s.click_events, s.staged_events, s.account_keys, run.cfg)


def unit_revenue(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return activity.unit_revenue(run.sources.revenue_lines, run.sources.listed_products, run.cfg)


def contact_flags(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return activity.contact_flags(run.sources.care_contacts, run.cfg)


def attach_activity(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return funnel.attached_cohort(run.sources, run.cfg)


def _stage(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    run = load_run(spark, root)
    return funnel.funnel_rows(run.sources, run.cfg).select(*COHORT_KEY, *columns)


def matched_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "view_flag")


def gated_confirm(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "confirm_flag")


def confirm_subtypes(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "is_premium_confirm", "is_lite_chart_lite_confirm", "is_lite_chart_full_confirm")


def base_price(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "base_product_price")


def confirm_weight(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "adjusted_confirm_flag")


def offer_value(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "pm_inc_rev")


def gated_completion(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "complete_flag")


def gated_purchase(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "purchase_flag")


def attributed_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "funnel_revenue")


def contact_indicators(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "contact_review_flag", "contact_nonreview_flag", "contact_any_flag")


def funnel_schema(spec: ExperimentSpec) -> str:
    """Columns and types of the user-level funnel."""
    subtypes = "".join(f"{column} int, " for column, _, _ in spec.subtypes)
    return (
        f"unit_id long, variant string, tier string, age_segment string, tenure string, view_flag int, confirm_flag int, {subtypes}"
        f"base_product_price int, adjusted_confirm_flag {funnel.WEIGHT_TYPE}, pm_inc_rev int, complete_flag int, purchase_flag int, "
        f"funnel_revenue {funnel.MONEY_TYPE}, contact_review_flag int, contact_nonreview_flag int, contact_any_flag int"
    )


def unit_funnel_table(run: Run) -> PublishedTable:
    """Where the user-level funnel of an experiment is published."""
    path = dataset_dir(run.spark, run.root, f"unit_funnel_{run.cfg.spec.experiment_id}")
    return PublishedTable(run.spark, path, funnel_schema(run.cfg.spec))


def unit_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Compute the user-level funnel, publish it in place of the last one, and return it as stored."""
    run = load_run(spark, root)
    return unit_funnel_table(run).replace(funnel.unit_funnel(run.sources, run.cfg))


def _funnel(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return funnel.funnel_rows(run.sources, run.cfg)


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.funnel_counts(_funnel(spark, root))


def purchaser_contacts(spark: SparkSession, root: str) -> DataFrame:
    return report.purchaser_contacts(_funnel(spark, root))


def actual_revenue(spark: SparkSession, root: str) -> DataFrame:
    return report.actual_revenue(_funnel(spark, root))


def projected_revenue(spark: SparkSession, root: str) -> DataFrame:
    return report.projected_revenue(_funnel(spark, root))


def conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return report.conversion_rates(_funnel(spark, root))


def revenue_per_stage(spark: SparkSession, root: str) -> DataFrame:
    return report.revenue_per_stage(_funnel(spark, root))


def funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report: 26 measures per variant, tier, age band and tenure."""
    return report.funnel_report(_funnel(spark, root))


def funnel_report_by_variant(spark: SparkSession, root: str) -> DataFrame:
    return report.funnel_report_by_variant(_funnel(spark, root))


def funnel_cube(spark: SparkSession, root: str) -> DataFrame:
    return report.funnel_cube(_funnel(spark, root))
