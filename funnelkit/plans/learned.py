"""Graph and learned jobs: each takes `(spark, root)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import cohort, funnel, graph, models, sessions, timeline
from funnelkit.operators.activity import resolved_events, unit_revenue
from funnelkit.operators.lineage import materialised
from funnelkit.plans.context import ensure_checkpoint_dir, load_run


def shared_key_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of users linked through shared account keys (size two or more)."""
    ensure_checkpoint_dir(spark)
    return graph.shared_key_components(load_run(spark, root).sources.account_keys)


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return models.purchase_propensity(funnel.funnel_rows(run.sources, run.cfg))


def uplift_by_segment(spark: SparkSession, root: str) -> DataFrame:
    run = load_run(spark, root)
    return models.uplift_by_segment(funnel.funnel_rows(run.sources, run.cfg), run.cfg)


def engagement_features(run) -> DataFrame:
    """Per distinct cohort (unit_id, variant): resolved click rows, sessions, offer-page rows
    and net upsell revenue (0 where absent)."""
    s, cfg = run.sources, run.cfg
    units = cohort.cohort_units(cohort.experiment_cohort(s.assignments, s.account_master, cfg))
    resolved = resolved_events(s.click_events, s.staged_events, s.account_keys)
    per_session = sessions.sessionize_clicks(resolved, run.sources.experiment_variants, cfg.spec.session_gap_minutes)
    per_user_sessions = per_session.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("offer_events").alias("offer_events")
    )
    clicks = timeline.events_per_user(s.click_events, s.staged_events, s.account_keys).withColumnRenamed("events", "clicks")
    revenue = unit_revenue(s.revenue_lines, s.listed_products, cfg)
    return (
        units.join(clicks, "unit_id", "left")
        .join(per_user_sessions, "unit_id", "left")
        .join(revenue, "unit_id", "left")
        .select(
            "unit_id",
            "variant",
            F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks"),
            F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
            F.coalesce(F.col("offer_events"), F.lit(0)).alias("offer_events"),
            F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double").alias("revenue"),
        )
    )


def engagement_clusters(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    features = engagement_features(load_run(spark, root))
    # Training reads the features many times, and draws its first centres by their order.
    ordered = features.repartition("unit_id").sortWithinPartitions("unit_id", "variant")
    return models.engagement_clusters(materialised(ordered))
