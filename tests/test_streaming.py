"""Streaming jobs: once the streams are read completely they equal the batch definitions, and a
restart from the checkpoint neither loses nor double counts anything."""

from __future__ import annotations

import pytest
from funnel_tables import assert_same_rows, duck_rows, spark_rows

from funnelkit.streaming import jobs
from funnelkit.streaming import streaming_sql as sql

CASES = {
    "streaming_funnel_flags": (jobs.streaming_funnel_flags, sql.STREAMING_FUNNEL_FLAGS_SQL),
    "streaming_contact_flags": (jobs.streaming_contact_flags, sql.STREAMING_CONTACT_FLAGS_SQL),
    "streaming_hourly_page_views": (jobs.streaming_hourly_page_views, sql.STREAMING_HOURLY_PAGE_VIEWS_SQL),
    "streaming_revenue_by_variant": (jobs.streaming_revenue_by_variant, sql.STREAMING_REVENUE_BY_VARIANT_SQL),
    "streaming_funnel_report": (jobs.streaming_funnel_report, sql.STREAMING_FUNNEL_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_definition_after_restart(name, spark, sf001, duck_sf001):
    job, query = CASES[name]
    expected = duck_rows(duck_sf001, query)
    first = spark_rows(job(spark, sf001))
    assert_same_rows(first, expected)
    restarted = spark_rows(job(spark, sf001))
    assert_same_rows(restarted, expected)


@pytest.fixture(scope="module")
def split_inputs(spark, sf001, tmp_path_factory):
    """The sf0.01 tables with the click, sales and contact facts split into 150 files each, so
    a stream reading at most 100 files per trigger needs more than one micro-batch."""
    import os

    root = str(tmp_path_factory.mktemp("split-inputs"))
    for name in os.listdir(sf001):
        if not name.endswith(".parquet"):
            continue
        target = os.path.join(root, name)
        if name in ("click_events.parquet", "care_contacts.parquet", "revenue_lines.parquet"):
            spark.read.parquet(os.path.join(sf001, name)).repartition(150).write.parquet(target)
        else:
            os.symlink(os.path.join(sf001, name), target)
    return root


@pytest.mark.parametrize("name", ["streaming_funnel_flags", "streaming_contact_flags", "streaming_funnel_report"])
def test_stream_over_several_batches_matches_batch_definition(name, spark, split_inputs, duck_sf001):
    job, query = CASES[name]
    assert_same_rows(spark_rows(job(spark, split_inputs)), duck_rows(duck_sf001, query))
