"""Jobs without one fixed answer in SQL: learned models by held-out accuracy and statistical
properties, components against a union-find, ingestion and persisted tables by exact round trip
and rerun, and the pre-run checks on deliberately broken reference tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from funnel_tables import assert_same_rows, duck_connection, rows_of, sf_dir, spark_rows

from funnelkit.operators import checks
from funnelkit.plans import core, learned, refresh
from funnelkit.plans.context import load_run


@pytest.fixture(scope="module")
def odd():
    return sf_dir("odd")


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Area under the ROC curve by the rank-sum formula, ties given their average rank."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


def _union_find_components(pairs: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    by_key: dict[int, list[int]] = {}
    for key, unit in pairs:
        parent.setdefault(unit, unit)
        by_key.setdefault(key, []).append(unit)
    for units in by_key.values():
        for u in units[1:]:
            a, b = find(units[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[int, list[int]] = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_key_components_match_union_find(spark, folder):
    root = sf_dir(folder)
    pairs = duck_connection(root).execute(
        "SELECT account_key, unit_id FROM account_keys WHERE account_key IS NOT NULL AND unit_id IS NOT NULL"
    ).fetchall()
    want = _union_find_components(pairs)
    got = {r.unit_id: (r.component_id, r.size) for r in learned.shared_key_components(spark, root).collect()}
    assert got == want


def test_report_refresh_keeps_one_copy_per_date(spark, sf001):
    report = spark_rows(core.funnel_report(spark, sf001))
    first = refresh.refresh_report(spark, sf001, dt.date(2025, 3, 31))
    assert first.columns[0] == "as_of"
    assert_same_rows(spark_rows(first.drop("as_of")), report)
    earlier = spark_rows(refresh.refresh_report(spark, sf001, dt.date(2025, 3, 20)))
    again = refresh.funnel_report_refresh(spark, sf001)
    assert_same_rows(spark_rows(again.drop("as_of")), report)
    stored = refresh.snapshots(load_run(spark, sf001)).read()
    assert stored.where("as_of = DATE '2025-03-31'").count() == len(report)
    assert rows_of(
        [tuple(r) for r in refresh.refresh_report(spark, sf001, dt.date(2025, 3, 20)).collect()]
    ) == earlier


def test_unit_funnel_upsert_rerun_equals_unit_funnel(spark, sf001):
    cols = ["unit_id", "variant", "tier", "age_segment", "tenure", *refresh.UPSERT_VALUES]
    want = spark_rows(core.unit_funnel(spark, sf001).select(*cols))
    first = refresh.unit_funnel_upsert(spark, sf001)
    second = refresh.unit_funnel_upsert(spark, sf001)
    for table in (first, second):
        assert_same_rows(spark_rows(table.select(*cols)), want)
        assert {r.updated_as_of for r in table.select("updated_as_of").distinct().collect()} == {dt.date(2025, 3, 31)}
    key = ["unit_id", "variant", "raw_complete_flag", "tier", "age_segment", "tenure"]
    assert second.groupBy(*key).count().where("count > 1").count() == 0


def test_merge_updates_changed_inserts_new_and_deletes_gone(spark):
    key = "unit_id bigint, variant string, raw_complete_flag int, tier string, age_segment string, tenure string"
    values = (
        "view_flag int, confirm_flag int, adjusted_confirm_flag decimal(11,1), pm_inc_rev int, complete_flag int, "
        "purchase_flag int, funnel_revenue decimal(28,2), contact_review_flag int, contact_nonreview_flag int, "
        "contact_any_flag int"
    )
    from decimal import Decimal

    def row(unit, view, revenue):
        return (unit, "solo", 1, "Pro", "25U", "New", view, view, Decimal("1.0"), 70, view, view,
                Decimal(revenue), 0, 0, 0)

    old_day, new_day = dt.date(2025, 3, 30), dt.date(2025, 3, 31)
    previous = spark.createDataFrame(
        [row(1, 1, "10.00") + (old_day,), row(2, 0, "0.00") + (old_day,), row(3, 1, "5.00") + (old_day,)],
        f"{key}, {values}, updated_as_of date",
    )
    current = spark.createDataFrame([row(1, 1, "10.00"), row(2, 1, "12.50"), row(4, 0, "0.00")], f"{key}, {values}")
    merged = {r.unit_id: r for r in refresh.merge_unit_funnel(current, previous, new_day).collect()}
    assert set(merged) == {1, 2, 4}
    assert merged[1].updated_as_of == old_day
    assert merged[2].updated_as_of == new_day and merged[2].funnel_revenue == Decimal("12.50")
    assert merged[4].updated_as_of == new_day


def test_input_schema_check_passes_on_inputs(spark, sf001, duck_sf001):
    from funnelkit.plans import checks as check_jobs

    got = check_jobs.input_schema_check(spark, sf001).collect()
    assert {r.status for r in got} == {"ok"}
    for r in got:
        assert r.row_count == duck_sf001.execute(f"SELECT count(*) FROM {r.table_name}").fetchone()[0]


def test_input_schema_check_fails_on_retyped_column(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("Pro", "50", True)], "tier string, base_price string, top_tier boolean").write.parquet(
        os.path.join(root, "tier_prices.parquet")
    )
    spark.createDataFrame([("q1", "review", 3)], "queue string, queue_group string, extra int").write.parquet(
        os.path.join(root, "support_queues.parquet")
    )
    found = {(r.table_name, r.column_name): r.status
             for r in checks.input_schema_check(spark, root, ("tier_prices", "support_queues")).collect()}
    assert found[("tier_prices", "base_price")] == "mismatch"
    assert found[("support_queues", "extra")] == "extra"
    with pytest.raises(ValueError):
        checks.require_valid_schemas(checks.input_schema_check(spark, root, ("tier_prices",)))


def test_offer_rules_check_clean_and_broken(spark, sf001):
    from funnelkit.plans import checks as check_jobs
    from funnelkit.sources import schema_of

    assert check_jobs.offer_rules_check(spark, sf001).count() == 0
    # Made-up reference rows, broken on purpose: two rules share a priority, a rule names an
    # unknown variant, one variant has no rule, two variants share a page, and nothing is a
    # control or a top tier.
    variants = spark.createDataFrame(
        [(1, 52113, "a", "p1", False), (2, 52113, "b", "p1", False), (3, 52113, "c", "p3", False)],
        schema_of("experiment_variants"),
    )
    from decimal import Decimal

    one = Decimal("1.0")
    rules = spark.createDataFrame(
        [(10, 52113, 1, 1, "x", "o", one, one, 1, 1), (11, 52113, 1, 1, "y", "o", one, one, 1, 1),
         (12, 52113, 2, 1, "x", "o", one, one, 1, 1), (13, 52113, 9, 1, "x", "o", one, one, 1, 1)],
        schema_of("offer_rules"),
    )
    tiers = spark.createDataFrame([("Pro", 50, False)], schema_of("tier_prices"))
    queues = spark.createDataFrame([("q", "review")], schema_of("support_queues"))
    got = {(r.problem, r.subject) for r in checks.offer_rules_check(variants, rules, tiers, queues, 52113).collect()}
    assert got == {
        ("duplicate_priority", "1"), ("unknown_variant", "13"), ("variant_without_rule", "3"),
        ("duplicate_page", "p1"), ("no_control", "52113"), ("no_top_tier", "tier_prices"),
    }
    with pytest.raises(ValueError):
        checks.require_consistent_reference(checks.offer_rules_check(variants, rules, tiers, queues, 52113))


def test_shared_key_components_on_long_chain(spark):
    from funnelkit.operators import graph

    # made-up keys: key i links users i and i + 1, so the chain is one component of 65 users;
    # user 1000 shares key 500 with nobody and is left out
    pairs = [(i, i) for i in range(64)] + [(i, i + 1) for i in range(64)] + [(500, 1000)]
    keys = spark.createDataFrame(pairs, "account_key bigint, unit_id bigint")
    got = {r.unit_id: (r.component_id, r.size) for r in graph.shared_key_components(keys).collect()}
    assert got == {u: (0, 65) for u in range(65)}
