"""Time-resolved and clickstream-shape jobs: each takes `(spark, root)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import audits, cohort, sessions, timeline
from funnelkit.operators.activity import qualifying_revenue_lines, resolved_events
from funnelkit.operators.lineage import materialised
from funnelkit.operators.stats import first_assignment_days
from funnelkit.plans.context import ensure_checkpoint_dir, load_run


def _cohort(run) -> DataFrame:
    return cohort.experiment_cohort(run.sources.assignments, run.sources.account_master, run.cfg)


def _daily(run) -> DataFrame:
    s = run.sources
    return timeline.daily_user_activity(s.click_events, s.staged_events, s.account_keys, run.cfg)


def daily_funnel_trend(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return timeline.daily_funnel_trend(_cohort(run), _daily(run))


def cumulative_viewers(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return timeline.cumulative_viewers(_cohort(run), _daily(run), run.cfg)


def _time_to_confirm(run) -> DataFrame:
    ensure_checkpoint_dir(run.spark)
    s = run.sources
    return timeline.time_to_confirm(_cohort(run), s.click_events, s.staged_events, s.account_keys, run.cfg)


def time_to_confirm(spark: SparkSession, root: str) -> DataFrame:
    return _time_to_confirm(load_run(spark, root))


def time_to_confirm_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return timeline.time_to_confirm_quantiles(_time_to_confirm(load_run(spark, root)))


def first_touch_page(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    return timeline.first_touch_page(_cohort(run), s.click_events, s.staged_events, s.account_keys)


def distinct_viewers_approx(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    return timeline.distinct_viewers_approx(s.click_events, s.staged_events, s.account_keys, run.cfg)


def events_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = load_run(spark, root).sources
    return timeline.events_per_user_quantiles(timeline.events_per_user(s.click_events, s.staged_events, s.account_keys))


def sessionize_clicks(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    resolved = resolved_events(s.click_events, s.staged_events, s.account_keys)
    return sessions.sessionize_clicks(resolved, s.experiment_variants, run.cfg.spec.session_gap_minutes)


def page_paths_top(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    run = load_run(spark, root)
    s = run.sources
    resolved = resolved_events(s.click_events, s.staged_events, s.account_keys)
    paths = materialised(sessions.page_paths(resolved, run.cfg.spec.session_gap_minutes))
    return audits.top_ranked(paths, "paths", 20).select("page_1", "page_2", "page_3", "paths")


def novelty_trend(spark: SparkSession, root: str) -> DataFrame:
    """Confirm rate by days since first assignment, per variant, up to the end of the daily series."""
    run = load_run(spark, root)
    spec = run.cfg.spec
    return timeline.novelty_trend(
        _cohort(run),
        first_assignment_days(run.sources.assignments, run.cfg),
        _time_to_confirm(run),
        spec.start_date,
        spec.series_end,
    )


def confirm_to_purchase_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from first accepting click to first qualifying sale, per variant."""
    run = load_run(spark, root)
    s = run.sources
    lines = qualifying_revenue_lines(s.revenue_lines, s.listed_products, run.cfg)
    return timeline.confirm_to_purchase_lag(_time_to_confirm(run), lines)
