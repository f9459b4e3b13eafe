"""Statistical jobs on the user-level funnel: each takes `(spark, root)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import activity, cohort, funnel, stats
from funnelkit.plans.context import load_run


def _funnel(spark: SparkSession, root: str):
    run = load_run(spark, root)
    return run, funnel.funnel_rows(run.sources, run.cfg)


def variant_lift(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.variant_lift(rows, run.cfg)


def conversion_significance(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.conversion_significance(rows, run.cfg)


def conversion_intervals(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.conversion_intervals(rows, run.cfg)


def sample_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return stats.sample_ratio_check(cohort.assigned_units(run.sources.assignments, run.cfg), run.cfg)


def covariate_balance_check(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return stats.covariate_balance_check(
        cohort.experiment_cohort(run.sources.assignments, run.sources.account_master, run.cfg)
    )


def cuped_revenue(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    s = run.sources
    revenue = activity.unit_revenue(s.revenue_lines, s.listed_products, run.cfg)
    return stats.cuped_revenue(rows, revenue, s.revenue_lines, s.listed_products, run.cfg)


def sequential_monitor(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.sequential_monitor(rows, run.sources.assignments, run.cfg)


def revenue_bootstrap_interval(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.revenue_bootstrap_interval(rows, run.cfg)


def bayes_win_probability(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.bayes_win_probability(rows, run.cfg)


def segment_significance(spark: SparkSession, root: str) -> DataFrame:
    run, rows = _funnel(spark, root)
    return stats.segment_significance(rows, run.cfg)
