"""Time-resolved jobs against DuckDB SQL; approximate jobs against exact counts within their
stated tolerance."""

from __future__ import annotations

import math

import pytest
from funnel_tables import assert_same_rows, duck_rows, spark_rows

from funnelkit.operators import timeline_sql as sql
from funnelkit.plans import timeline

CASES = {
    "daily_funnel_trend": (timeline.daily_funnel_trend, sql.DAILY_FUNNEL_TREND_SQL),
    "cumulative_viewers": (timeline.cumulative_viewers, sql.CUMULATIVE_VIEWERS_SQL),
    "time_to_confirm": (timeline.time_to_confirm, sql.TIME_TO_CONFIRM_SQL),
    "first_touch_page": (timeline.first_touch_page, sql.FIRST_TOUCH_PAGE_SQL),
    "sessionize_clicks": (timeline.sessionize_clicks, sql.SESSIONIZE_CLICKS_SQL),
    "page_paths_top": (timeline.page_paths_top, sql.PAGE_PATHS_TOP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, duck_sf001):
    job, query = CASES[name]
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck_sf001, query))


def _rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_distinct_viewers_within_five_percent(spark, sf001, duck_sf001):
    exact = {(p, d): n for p, d, n in duck_sf001.execute(sql.DISTINCT_VIEWERS_EXACT_SQL).fetchall()}
    approx = {(r.page, r.day): r.viewers for r in timeline.distinct_viewers_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_events_per_user_quantile_ranks(spark, sf001, duck_sf001):
    counts = sorted(n for _, n in duck_sf001.execute(sql.EVENTS_PER_USER_SQL).fetchall())
    row = timeline.events_per_user_quantiles(spark, sf001).collect()[0]
    assert row.users == len(counts)
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99), (0.999, row.p999)):
        assert _rank_ok(counts, value, q, 0.005)


def test_time_to_confirm_quantile_ranks(spark, sf001, duck_sf001):
    per_variant: dict[str, list[int]] = {}
    for _, variant, _, _, seconds in duck_sf001.execute(sql.TIME_TO_CONFIRM_SQL).fetchall():
        if seconds is not None:
            per_variant.setdefault(variant, []).append(seconds)
    rows = timeline.time_to_confirm_quantiles(spark, sf001).collect()
    assert {r.variant for r in rows} == set(per_variant)
    for r in rows:
        values = sorted(per_variant[r.variant])
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, value, q, 0.01)


def test_confirm_to_purchase_lag_matches_direct_count(spark, sf001, duck_sf001):
    timed = duck_sf001.execute(sql.TIME_TO_CONFIRM_SQL).fetchall()
    sales: dict[int, set] = {}
    for unit, day in duck_sf001.execute(
        """
        SELECT unit_id, sale_date FROM revenue_lines
        WHERE fiscal_year = 2025 AND sale_date >= DATE '2025-03-03' AND unit_id IS NOT NULL AND amount > 0
          AND (promo IS NULL OR promo NOT IN ('under25_deal', 'switch_bonus'))
          AND item_id IN (SELECT item_id FROM listed_products WHERE listed)
        """
    ).fetchall():
        sales.setdefault(unit, set()).add(day)
    confirmers: dict[str, int] = {}
    lags: dict[tuple[str, int], int] = {}
    for unit, variant, _, first_click, _ in timed:
        if first_click is None:
            continue
        confirmers[variant] = confirmers.get(variant, 0) + 1
        later = [d for d in sales.get(unit, ()) if d >= first_click.date()]
        if later:
            key = (variant, (min(later) - first_click.date()).days)
            lags[key] = lags.get(key, 0) + 1
    assert lags
    got = {(r.variant, r.lag_days): r for r in timeline.confirm_to_purchase_lag(spark, sf001).collect()}
    assert set(got) == set(lags)
    for (variant, lag), r in got.items():
        running = sum(n for (v, d), n in lags.items() if v == variant and d <= lag)
        assert (r.buyers, r.cumulative_buyers, r.confirmers) == (lags[(variant, lag)], running, confirmers[variant])
        assert math.isclose(r.cumulative_share, running / confirmers[variant])
