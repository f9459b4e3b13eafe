"""Day-to-day updates and reports for many dates, against single runs over the whole inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from funnel_tables import TABLES, assert_same_rows, spark_rows
from pyspark.sql import functions as F

from funnelkit.operators import funnel, report
from funnelkit.plans import core, history, refresh
from funnelkit.plans.context import load_run
from funnelkit.sources import table_path

TOTALS = "sum(view_flag) viewed, sum(confirm_flag) confirmed, sum(purchase_flag) purchased, sum(pm_inc_rev) projected_revenue"


@pytest.fixture
def copy(spark, sf0001, tmp_path):
    """The inputs in a folder that a test may change."""
    for name in TABLES:
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def _rewrite(spark, root, name, change):
    path = table_path(root, name)
    rows = change(spark.read.parquet(path)).checkpoint()
    rows.write.mode("overwrite").parquet(path)


def test_totals_after_a_load_date_equal_a_funnel_of_its_clicks(spark, sf0001):
    got = history.incremental_funnel_run(spark, sf0001)
    run = load_run(spark, sf0001)
    days = [r[0] for r in run.sources.click_events.where("load_date is not null").select("load_date").distinct().collect()]
    assert got.count() == len(days) * len(run.cfg.variants)
    for day in (min(days), dt.date(2025, 3, 9), dt.date(2025, 3, 20), max(days)):
        sources = run.sources.replace(click_events=run.sources.click_events.where(F.col("load_date") <= day))
        want = spark.sql(f"SELECT variant, {TOTALS} FROM {{rows}} GROUP BY variant", rows=funnel.funnel_rows(sources, run.cfg))
        assert_same_rows(spark_rows(got.where(F.col("load_date") == day).drop("load_date")), spark_rows(want))


def test_several_runs_and_late_staging_equal_one_run(spark, copy):
    day = dt.date(2025, 3, 12)
    _rewrite(spark, copy, "staged_events", lambda df: df.where("event_id % 3 > 0 or load_date <> '2025-03-10'"))
    run = load_run(spark, copy)
    history.update_funnel(spark, copy, until=day)
    published = core.unit_funnel_table(run)
    early = run.sources.replace(click_events=run.sources.click_events.where(F.col("load_date") <= day))
    assert_same_rows(spark_rows(published.read()), spark_rows(funnel.unit_funnel(early, run.cfg)))

    late = run.sources.click_events.where("load_date = '2025-03-10'").select("event_id", "load_date")
    _rewrite(spark, copy, "staged_events", lambda df: df.union(late))
    run = load_run(spark, copy)
    assert history.take_in_clicks(run, until=day) == [dt.date(2025, 3, 10)]
    assert history.take_in_clicks(run, until=day) == []
    assert min(history.take_in_clicks(run)) > day
    history.incremental_funnel_run(spark, copy)
    want = spark_rows(funnel.unit_funnel(run.sources, run.cfg))
    assert_same_rows(spark_rows(published.read()), want)
    assert_same_rows(spark_rows(core.unit_funnel(spark, copy)), want)
    assert published.read().count() == len(want)  # a rerun leaves one copy


def test_backfilled_reports_equal_single_ones(spark, copy):
    first, last = dt.date(2025, 3, 4), dt.date(2025, 3, 31)
    refresh.refresh_report(spark, copy, dt.date(2025, 4, 2))
    got = history.funnel_report_backfill(spark, copy)
    assert got.agg(F.min("as_of"), F.max("as_of")).first() == (first, last)
    stored = refresh.snapshots(load_run(spark, copy))
    rows = stored.read().count()
    for day in (dt.date(2025, 3, 5), dt.date(2025, 3, 17), last):
        alone = spark_rows(got.where(F.col("as_of") == day))
        assert_same_rows(alone, spark_rows(refresh.refresh_report(spark, copy, day)))
    assert stored.read().count() == rows and stored.read().where("as_of = '2025-04-02'").count() > 0
    # Without assignments, snapshots of the range go, and only those.
    _rewrite(spark, copy, "assignments", lambda df: df.limit(0))
    assert history.backfill_reports(spark, copy, dt.date(2025, 3, 10), dt.date(2025, 3, 12)).count() == 0
    left = {r.as_of for r in stored.read().select("as_of").distinct().collect()}
    assert left & {first, dt.date(2025, 3, 9), dt.date(2025, 3, 13)} and not left & {dt.date(2025, 3, d) for d in (10, 11, 12)}


def test_weeks_add_up_to_the_report(spark, sf0001):
    weeks = history.holdout_decay_report(spark, sf0001)
    assert {r[0].weekday() for r in weeks.select("assignment_week").distinct().collect()} == {0}
    names = ["total_users", "viewed", "confirmed", "purchased", "actual_total_revenue", "projected_total_revenue"]
    added = weeks.groupBy(*report.DIMENSIONS).agg(*[F.sum(n).alias(n) for n in names])
    assert_same_rows(spark_rows(added), spark_rows(core.funnel_report(spark, sf0001).select(*report.DIMENSIONS, *names)))
