"""Jobs that keep the funnel current from day to day, and that rebuild its reports for many dates at once."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import history
from funnelkit.plans.context import Run, dataset_dir, load_run
from funnelkit.plans.refresh import snapshots
from funnelkit.plans.storage import PublishedTable
from funnelkit.plans.core import unit_funnel_table
from funnelkit.spec import UPSELL_SCREEN_TEST, ExperimentSpec


def _summaries(run: Run) -> PublishedTable:
    flags = ", ".join(f"{name} int" for name in history.flag_names(run.cfg))
    path = dataset_dir(run.spark, run.root, f"click_summaries_{run.cfg.spec.experiment_id}")
    return PublishedTable(run.spark, path, f"load_date date, account_key long, {flags}", "load_date")


def _taken(run: Run) -> PublishedTable:
    path = dataset_dir(run.spark, run.root, f"taken_load_dates_{run.cfg.spec.experiment_id}")
    return PublishedTable(run.spark, path, "load_date date, arrived string")


def take_in_clicks(run: Run, until: dt.date | None = None) -> list[dt.date]:
    """Summarise the clicks of load dates that are new, or for which more has arrived, and return those dates.

    Only their clicks are read. A changed experiment counts as a change of every date. The note of what
    was taken in is written last, so a run after a stop takes the same dates again, to the same effect.
    """
    s, taken = run.sources, _taken(run)
    settings = hashlib.sha256(repr((run.cfg.spec, run.cfg.variants, run.cfg.rules)).encode()).hexdigest()[:16]
    arrived = history.arrivals(s.click_events, s.staged_events)
    arrived = arrived.select("load_date", F.concat_ws("-", "arrived", F.lit(settings)).alias("arrived"))
    if until is not None:
        arrived = arrived.where(F.col("load_date") <= until)
    known = {row.load_date: row.arrived for row in taken.read().collect()}  # a row per load date
    found = {row.load_date: row.arrived for row in arrived.collect()}
    fresh = sorted(day for day, mark in found.items() if known.get(day) != mark)
    if fresh:
        clicks = s.click_events.where(F.col("load_date").isin(fresh))
        staged = s.staged_events.where(F.col("load_date").isin(fresh))
        _summaries(run).replace(history.click_summaries(clicks, staged, run.cfg), fresh)
        taken.replace(run.spark.createDataFrame(sorted((known | found).items()), taken.schema))
    return fresh


def update_funnel(
    spark: SparkSession, root: str, spec: ExperimentSpec = UPSELL_SCREEN_TEST, until: dt.date | None = None
) -> DataFrame:
    """Take in new clicks, publish the user-level funnel, and return its totals after each load date.

    Readers find the last complete funnel until the new one is. until leaves later load dates for
    another run. One row per load date taken in and variant: viewed, confirmed, purchased and
    projected_revenue.
    """
    run = load_run(spark, root, spec)
    take_in_clicks(run, until)
    firsts = history.first_dates(_summaries(run).read(), run.sources.account_keys, run.cfg)
    unit_funnel_table(run).replace(history.current_funnel(run.sources, firsts, run.cfg))
    return history.funnel_progress(run.sources, firsts, _taken(run).read(), run.cfg)


def incremental_funnel_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily run of the upsell-screen test over all load dates that have arrived."""
    return update_funnel(spark, root)


def backfill_reports(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rebuild the stored report snapshots of every date from first to last in one pass, and return them.

    All are published at once; dates of the range without rows lose their old snapshot, and dates
    outside it keep theirs.
    """
    run = load_run(spark, root, UPSELL_SCREEN_TEST.with_as_of(last))
    rows = history.reports_by_date(run.sources, run.cfg, first)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    stored = snapshots(run).replace(rows, days).where(F.col("as_of").between(first, last))
    return stored.orderBy("as_of", "tenure", "age_segment", "variant", "tier")


def funnel_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of every report date of the upsell-screen test, from the second day on."""
    start = UPSELL_SCREEN_TEST.start_date
    return backfill_reports(spark, root, start + dt.timedelta(days=1), UPSELL_SCREEN_TEST.as_of)


def holdout_decay_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report per week of first assignment, to see whether later cohorts convert differently."""
    run = load_run(spark, root)
    return history.reports_by_week(run.sources, run.cfg)
