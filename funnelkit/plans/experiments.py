"""Jobs over all configured experiments, and over the users that experiments share or lose."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import experiments, funnel
from funnelkit.plans.context import current_date, dataset_dir, ensure_checkpoint_dir, load_run
from funnelkit.plans.core import funnel_schema
from funnelkit.plans.storage import PublishedTable
from funnelkit.sources import read_sources
from funnelkit.spec import UPSELL_SCREEN_TEST


def run_experiments(
    spark: SparkSession, root: str, as_of: dt.date | None = None, experiment_ids: Sequence[int] | None = None
) -> DataFrame:
    """Publish the user-level funnel of every experiment, or of those given, and return their reports.

    Assignments count up to the day before as_of, by default today in the session's time zone. Only the
    tables of the experiments run are replaced.
    """
    sources = read_sources(spark, root)
    spec = UPSELL_SCREEN_TEST.with_as_of(as_of or current_date(spark))
    variants = sources.experiment_variants
    if experiment_ids is not None:
        variants = variants.where(F.col("experiment_id").isin(list(experiment_ids)))
    ids = [row.experiment_id for row in variants.select("experiment_id").distinct().collect()]
    table = PublishedTable(spark, dataset_dir(spark, root, "unit_funnels"), f"experiment_id long, {funnel_schema(spec)}", "experiment_id")
    stored = table.replace(experiments.unit_funnels(sources, variants, spec), ids)
    return experiments.reports_by_experiment(stored.where(F.col("experiment_id").isin(ids)))


def all_experiments_report(spark: SparkSession, root: str) -> DataFrame:
    """Today's run of every configured experiment."""
    return run_experiments(spark, root)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """How many assigned users each eligibility rule takes away, per variant, to spot uneven losses."""
    run = load_run(spark, root)
    return experiments.cohort_attrition(run.sources.assignments, run.sources.account_master, run.cfg)


def experiment_interaction(spark: SparkSession, root: str) -> DataFrame:
    """Whether another experiment on the same users changes a treatment's purchase lift."""
    run = load_run(spark, root)
    ensure_checkpoint_dir(spark)
    s = run.sources
    return experiments.experiment_interaction(funnel.unit_funnel(s, run.cfg), s.assignments, s.experiment_variants, run.cfg)
