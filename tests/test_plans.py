"""Plans whose memory, shuffles and writes stay in proportion to the input tables."""

from __future__ import annotations

import datetime as dt

from funnelkit.operators import activity, audits, sessions
from funnelkit.plans import learned
from funnelkit.sources.tables import SCHEMAS

DAY = dt.date(2025, 3, 1)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolving_clicks_sorts_no_click_rows(spark):
    at = dt.datetime(2025, 3, 1, 9)
    clicks = [(i, DAY, i % 3, 2024, at, "home", None, None) for i in (1, 1, 2, 3, 4)] + [(None, DAY, 1, 2024, at, "home", None, None)]
    resolved = activity.resolved_events(
        spark.createDataFrame(clicks, SCHEMAS["click_events"]),
        spark.createDataFrame([(1, DAY), (1, DAY), (2, DAY), (3, None), (4, DAY), (None, DAY)], SCHEMAS["staged_events"]),
        spark.createDataFrame([(1, 10), (1, 11), (2, 20), (2, None)], SCHEMAS["account_keys"]),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        assert "Sort" not in _plan(resolved)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    got = sorted((r.event_id, r.unit_id) for r in resolved.collect())
    assert got == [(1, 10), (1, 10), (1, 11), (1, 11), (2, 20), (4, 10), (4, 11)]


def test_staging_is_reconciled_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 2)
    ids = [*range(100), 5, None]
    clicks = spark.createDataFrame([(i, DAY) for i in ids], "event_id bigint, load_date date")
    staged = spark.createDataFrame([(i, DAY) for i in [5, 5, 6, 200, None]], SCHEMAS["staged_events"])
    found = audits.staging_reconciliation(clicks, staged)
    assert "load_date" in _plan(found) and ", 54), REPARTITION_BY_NUM" in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(DAY, 102, 5, 3, 99, 2)]


def test_sessions_and_paths_write_no_click_rows(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("wrote an intermediate table")

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", refuse)
    start = dt.datetime(2025, 3, 1, 9)
    rows = [(1, i, start + dt.timedelta(minutes=25 * i), page) for i, page in enumerate(["a", "b", "b", None, "c", "a", "b", "c"])]
    clicks = spark.createDataFrame(rows, "unit_id bigint, event_id bigint, event_at timestamp_ntz, page string")
    pages = spark.createDataFrame([("b",)], "page string")
    found = sessions.sessionize_clicks(clicks, pages).collect()
    assert [tuple(r) for r in found] == [(1, start, start + dt.timedelta(minutes=175), 8, 3, 3)]
    paths = {tuple(r) for r in sessions.page_paths(clicks).collect()}
    assert paths == {("a", "b", "c", 2), ("b", "c", "a", 1), ("c", "a", "b", 1)}


def test_clusters_are_trained_on_stored_features(spark, sf0001, monkeypatch):
    given = []
    monkeypatch.setattr(learned.models, "engagement_clusters", lambda features: given.append(features) or features)
    learned.engagement_clusters(spark, sf0001)
    assert given[0].count() > 0 and "Join" not in _plan(given[0])
