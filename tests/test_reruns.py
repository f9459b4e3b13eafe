"""Reruns and restarts on small tables that the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelkit.operators import stats
from funnelkit.plans.context import dataset_dir, load_run
from funnelkit.sources.tables import schema_of
from funnelkit.streaming.jobs import CurrentTable


def _write(spark, root, name, rows):
    """Stores made-up rows, given as dicts, as an input table."""
    schema = schema_of(name)
    tuples = [tuple(row.get(field.name) for field in schema.fields) for row in rows]
    spark.createDataFrame(tuples, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


DAY, TIME = dt.date(2025, 3, 4), dt.datetime(2025, 3, 4, 12)


def test_replayed_batch_keeps_earlier_keys(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "flags"), ["unit_id"])
    batches = [[(1, 1)], [(2, 1)], [(3, 1), (1, 0)]]
    for number, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, "unit_id long, flag int"), number)
    # Stopped after the sink returned and before Spark committed the batch: it runs again, in a new process.
    again = CurrentTable(spark, str(tmp_path / "flags"), ["unit_id"])
    again.merge(spark.createDataFrame(batches[2], "unit_id long, flag int"), 2)
    assert {tuple(row) for row in again.read("unit_id long, flag int").collect()} == {(1, 0), (2, 1), (3, 1)}


def test_variant_without_users_counts_as_zero(spark, sf0001):
    cfg = load_run(spark, sf0001).cfg
    names = [variant.name for variant in cfg.variants]
    users = spark.createDataFrame([(i, names[i % 3]) for i in range(300)], "unit_id long, variant string")
    rows = {row.variant: row for row in stats.sample_ratio_check(users, cfg).collect()}
    assert {name: row.observed for name, row in rows.items()} == dict(zip(names, (100, 100, 100, 0)))
    assert all(row.chi_square == pytest.approx(100) and row.expected == 75 for row in rows.values())


def test_variants_without_rows_stay_in_rates_and_win_chances(spark, sf0001):
    cfg = load_run(spark, sf0001).cfg
    names = [variant.name for variant in cfg.variants]
    counts = "1 view_flag, 1 confirm_flag, id % 2 purchase_flag, 0 funnel_revenue, 0 pm_inc_rev, 0 base_product_price"
    funnel = spark.range(90).selectExpr(f"element_at(array('{names[0]}', '{names[1]}', '{names[2]}'), int(id % 3) + 1) variant", *counts.split(", "))
    found = {(row.variant, row.metric): row for row in stats.conversion_intervals(funnel, cfg).collect()}
    assert len(found) == 2 * len(names) and found[names[3], "purchase"].n == 0 and found[names[3], "purchase"].rate is None
    wins = {row.variant: row for row in stats.bayes_win_probability(funnel, cfg, draws=4000, tasks=4).collect()}
    assert set(wins) == set(names) and wins[names[3]].n_rows == 0
    assert sum(row.win_probability for row in wins.values()) == pytest.approx(1)


def test_input_folders_of_one_name_keep_apart(spark):
    assert dataset_dir(spark, "/a/daily", "flags") != dataset_dir(spark, "/b/daily", "flags")
    assert dataset_dir(spark, "/a/daily", "flags") == dataset_dir(spark, "/a/daily/", "flags")
