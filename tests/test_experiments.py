"""Runs over many experiments, cohort losses and interactions, against single runs and direct counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace
from functools import reduce

import pytest
from funnel_tables import TABLES, assert_same_rows, duck_connection, duck_rows, sf_dir, spark_rows
from pyspark.sql import functions as F

from funnelkit.operators import experiments, experiments_sql, funnel, report
from funnelkit.plans import core
from funnelkit.plans import experiments as jobs
from funnelkit.plans.context import load_run
from funnelkit.sources import table_path
from funnelkit.spec import UPSELL_SCREEN_TEST


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_experiment_equals_its_own_run(spark, folder):
    root, as_of = sf_dir(folder), UPSELL_SCREEN_TEST.as_of
    got = jobs.run_experiments(spark, root, as_of)
    variants = spark.read.parquet(table_path(root, "experiment_variants")).select("experiment_id").distinct()
    for (number,) in variants.collect():
        own = got.where(F.col("experiment_id") == number).drop("experiment_id")
        spec = UPSELL_SCREEN_TEST if number == UPSELL_SCREEN_TEST.experiment_id else replace(UPSELL_SCREEN_TEST, experiment_id=number, subtypes=())
        run = load_run(spark, root, spec)
        rows = funnel.funnel_rows(run.sources, run.cfg)
        assert_same_rows(spark_rows(own), spark_rows(report.funnel_report(rows)))
    assert_same_rows(spark_rows(jobs.run_experiments(spark, root, as_of)), spark_rows(got))


def test_stored_funnel_has_all_columns_of_a_single_run(spark, sf0001):
    run = load_run(spark, sf0001)
    variants = run.sources.experiment_variants.where(F.col("experiment_id") == run.cfg.spec.experiment_id)
    got = experiments.unit_funnels(run.sources, variants, run.cfg.spec).drop("experiment_id")
    want = core.unit_funnel(spark, sf0001)
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_thousands_of_reference_rows_change_nothing(spark, sf0001, tmp_path):
    """Made-up variants, rules, tiers and queues beside the real ones."""
    root = str(tmp_path)
    more = {
        "experiment_variants": "id + 900000 variant_id, 7 experiment_id, concat('v', id) variant_name, concat('page', id) page, id = 0 is_control",
        "offer_rules": "int(id + 900000) rule_id, 7 experiment_id, id % 10 + 900000 variant_id, int(id) priority, concat('a', id) action, 'x' offer, 1.0 weight, 1.0 weight_top_tier, 1 offer_value, 1 offer_value_top_tier",
        "tier_prices": "concat('tier', id) tier, 5 base_price, false top_tier",
        "support_queues": "concat('queue', id) queue, 'other' queue_group",
    }
    for name in TABLES:
        rows = spark.read.parquet(table_path(sf0001, name))
        if name in more:
            rows = rows.unionByName(spark.sql(f"SELECT {more[name]} FROM range(3000)").select(*[F.col(f.name).cast(f.dataType) for f in rows.schema]))
        rows.write.parquet(table_path(root, name))
    as_of, number = UPSELL_SCREEN_TEST.as_of, UPSELL_SCREEN_TEST.experiment_id
    got = jobs.run_experiments(spark, root, as_of).where(F.col("experiment_id") == number).drop("experiment_id")
    assert_same_rows(spark_rows(got), spark_rows(core.funnel_report(spark, sf0001)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attrition_matches_its_sql(spark, folder):
    got = jobs.cohort_attrition(spark, sf_dir(folder))
    assert_same_rows(spark_rows(got), duck_rows(duck_connection(sf_dir(folder)), experiments_sql.COHORT_ATTRITION_SQL))
    kept = core.experiment_cohort(spark, sf_dir(folder)).select("unit_id", "variant").distinct().groupBy("variant").count()
    assert {tuple(r) for r in got.where("outcome = 'kept' and users > 0").select("variant", "users").collect()} == {tuple(r) for r in kept.collect()}


def test_interaction_matches_direct_counts(spark, sf001):
    run = load_run(spark, sf001)
    spec, names = run.cfg.spec, {v.name for v in run.cfg.variants}
    variants = {r.variant_id: r for r in run.sources.experiment_variants.collect() if r.experiment_id != spec.experiment_id}
    joined = defaultdict(set)
    for r in run.sources.assignments.where("unit_id is not null and assigned_at is not null").collect():
        known = variants.get(r.variant_id)
        if known and known.experiment_id == r.experiment_id and spec.start_date <= r.assigned_at.date() <= spec.last_assignment_day:
            joined[r.unit_id].add(r.variant_id)
    rows, bought = Counter(), Counter()
    for r in core.unit_funnel(spark, sf001).collect():
        for other in joined[r.unit_id]:
            rows[r.variant, other] += 1
            bought[r.variant, other] += r.purchase_flag
    got = {(r.variant, r.other_variant): r for r in jobs.experiment_interaction(spark, sf001).collect()}
    [control] = [i for i, v in variants.items() if v.is_control]
    assert got.keys() == {(name, v.variant_name) for name in names - {"chart"} for v in variants.values() if not v.is_control}
    for (name, other), row in got.items():
        [number] = [i for i, v in variants.items() if v.variant_name == other]
        groups = [(name, number), ("chart", number), (name, control), ("chart", control)]
        assert row.n_rows == rows[groups[0]]
        p = [bought[g] / rows[g] for g in groups]
        effect = p[0] - p[1] - p[2] + p[3]
        spread = reduce(lambda total, x: total + x[1] * (1 - x[1]) / rows[x[0]], zip(groups, p), 0)
        assert row.interaction == pytest.approx(effect) and row.z == pytest.approx(effect / math.sqrt(spread))
        assert row.p_value == pytest.approx(math.erfc(abs(row.z) / math.sqrt(2)))
