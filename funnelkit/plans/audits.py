"""Audit and breakdown jobs: each takes `(spark, root)` and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import audits, cohort, funnel, report
from funnelkit.operators.activity import offer_activity, view_flags_from
from funnelkit.plans.context import load_run


def _cohort(run) -> DataFrame:
    return cohort.experiment_cohort(run.sources.assignments, run.sources.account_master, run.cfg)


def daily_assignment_counts(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return audits.daily_assignment_counts(run.sources.assignments, run.cfg)


def staging_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = load_run(spark, root).sources
    return audits.staging_reconciliation(s.click_events, s.staged_events)


def orphan_click_events(spark: SparkSession, root: str) -> DataFrame:
    s = load_run(spark, root).sources
    return audits.orphan_click_events(s.click_events, s.account_keys)


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_event_audit(load_run(spark, root).sources.click_events)


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_event_arrivals(load_run(spark, root).sources.click_events)


def multi_row_units(spark: SparkSession, root: str) -> DataFrame:
    return audits.multi_row_units(_cohort(load_run(spark, root)))


def cross_variant_exposure(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    views = view_flags_from(offer_activity(s.click_events, s.staged_events, s.account_keys, run.cfg), run.cfg)
    return audits.cross_variant_exposure(_cohort(run), views, run.cfg)


def clicks_without_view(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return audits.clicks_without_view(funnel.attached_cohort(run.sources, run.cfg), run.cfg)


def refund_units(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return audits.refund_units(funnel.funnel_rows(run.sources, run.cfg))


def revenue_by_item(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    return audits.revenue_by_item(_cohort(run), s.revenue_lines, s.listed_products, run.cfg)


def promo_exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    s = run.sources
    return audits.promo_exclusion_impact(_cohort(run), s.revenue_lines, s.listed_products, run.cfg)


def heavy_accounts_top(spark: SparkSession, root: str) -> DataFrame:
    s = load_run(spark, root).sources
    return audits.heavy_accounts_top(s.click_events, s.account_keys)


def test_account_excluded_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report after dropping click rows of accounts holding more than 5% of all keyed
    click rows (shared test or robot accounts)."""
    run = load_run(spark, root)
    clicks = audits.without_heavy_accounts(run.sources.click_events, run.cfg.spec.heavy_account_share)
    sources = run.sources.replace(click_events=clicks)
    return report.funnel_report(funnel.funnel_rows(sources, run.cfg))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    return audits.segment_mix(_cohort(load_run(spark, root)))


def contact_key_match(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return audits.contact_key_match(run.sources.care_contacts, _cohort(run))


def contact_rate_by_queue(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return audits.contact_rate_by_queue(funnel.funnel_rows(run.sources, run.cfg), run.sources.care_contacts, run.cfg)
