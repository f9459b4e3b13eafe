"""Structured Streaming jobs: fact tables read as streams, reference and dimension tables as
static DataFrames, state kept in the checkpoint.

Each job runs until the stream has caught up (`availableNow`), and can be stopped and started
again from its checkpoint without counting anything twice:

* per-key state (flags, sums) lives in the streaming aggregation's state store; every micro-batch
  merges the keys it changed into a versioned current table (`CurrentTable`): version `b` is the
  previous version with the changed keys replaced, so a replayed batch rebuilds the same version
  and each trigger costs one pass over the keys;
* small results (hourly page views, revenue per variant) use complete output mode and replace
  the published table each trigger.

Checkpoints live in the session's shared checkpoint folder; tables in its output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import funnel, report
from funnelkit.operators.activity import (
    contact_unit_id,
    is_view,
    offer_flag_columns,
    offer_page_rows,
    qualifying_contacts,
    qualifying_revenue_lines,
    staged_clicks,
    user_keys,
)
from funnelkit.operators.cohort import cohort_units, experiment_cohort
from funnelkit.plans.context import checkpoint_root, dataset_dir, input_tag, load_run
from funnelkit.plans.storage import committed_versions, exists, latest_version, remove_path, version_path
from funnelkit.sources import schema_of, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """One input table as a file stream with its declared schema. A table stored as a folder is
    streamed as that folder; a table stored as one file is streamed from its parent folder with
    a file-name filter."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name)).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or not os.path.exists(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _checkpoint(spark: SparkSession, root: str, job: str) -> str:
    return os.path.join(checkpoint_root(spark), "streaming", input_tag(root), job)


def _run_until_caught_up(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


class CurrentTable:
    """A per-key table kept current by a foreachBatch sink.

    Micro-batch `b` writes version `b`: the newest committed version before `b` with the batch's
    changed keys replaced by their new rows. A replayed batch rebuilds the same version from the
    same predecessor, so a restart neither loses nor doubles a change, and each trigger costs one
    pass over the keys rather than a re-read of every change ever made.

    Spark commits a micro-batch only after its sink returns, so a stop in between replays it. The
    version before a batch therefore stays until the next batch starts; older ones written by this
    object go then."""

    def __init__(self, spark: SparkSession, table_dir: str, keys: list[str]):
        self.spark, self.table_dir, self.keys = spark, table_dir, keys
        self._written: list[int] = []

    def _previous(self, before: int) -> DataFrame | None:
        versions = [v for v in committed_versions(self.spark, self.table_dir) if v < before]
        return self.spark.read.parquet(version_path(self.table_dir, versions[-1])) if versions else None

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._remove_older(batch_id)
        previous = self._previous(batch_id)
        batch = batch.persist()
        current = batch
        if previous is not None:
            kept = previous.join(batch.select(*self.keys), self.keys, "left_anti")
            current = kept.unionByName(batch.select(*previous.columns))
        current.write.mode("overwrite").parquet(version_path(self.table_dir, batch_id))
        batch.unpersist()
        self._written.append(batch_id)

    def _remove_older(self, batch_id: int) -> None:
        """Removes own versions before the one that this batch builds on."""
        newest = max((v for v in committed_versions(self.spark, self.table_dir) if v < batch_id), default=-1)
        for old in [v for v in self._written if v < newest]:
            remove_path(self.spark, version_path(self.table_dir, old))
            self._written.remove(old)

    def read(self, schema: str) -> DataFrame:
        latest = latest_version(self.spark, self.table_dir)
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(version_path(self.table_dir, latest))


def _schema_of(df: DataFrame, columns: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"{c} {types[c]}" for c in columns)


def streaming_funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per-user view and confirm flags maintained from the click fact read as a stream (staging
    and account keys static). Equals the batch view and confirm flags joined per user, with 0
    where a user has only one kind."""
    run = load_run(spark, root)
    s, cfg = run.sources, run.cfg
    clicks = read_stream(spark, root, "click_events")
    resolved = staged_clicks(offer_page_rows(clicks, cfg), s.staged_events).join(
        user_keys(s.account_keys), "account_key", "inner"
    )
    flags = [*cfg.view_columns, *cfg.rule_columns]
    state = resolved.groupBy("unit_id").agg(
        *[F.max(c).alias(name) for name, c in offer_flag_columns(cfg).items() if name in flags]
    )
    table = CurrentTable(spark, dataset_dir(spark, root, "streaming_funnel_flags"), ["unit_id"])
    _run_until_caught_up(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint(spark, root, "funnel_flags"))
        .foreachBatch(table.merge)
    )
    schema = "unit_id bigint, " + ", ".join(f"{c} int" for c in flags)
    return table.read(schema).select("unit_id", *flags)


def _activity_stream(spark: SparkSession, root: str, run) -> DataFrame:
    """Clicks, sales lines and contact legs as one stream of per-user partial summaries."""
    s, cfg = run.sources, run.cfg
    flag_cols = offer_flag_columns(cfg)
    names = list(flag_cols)
    nothing_int = F.lit(None).cast("int")
    money = F.lit(None).cast("decimal(18,2)")

    def shaped(unit: Column, flags: dict[str, Column], amount: Column, has_revenue: Column,
               review: Column, nonreview: Column, has_contact: Column) -> list[Column]:
        return [
            unit.alias("unit_id"),
            *[flags.get(n, nothing_int).alias(n) for n in names],
            amount.alias("amount"),
            has_revenue.alias("has_revenue"),
            review.alias("contact_review"),
            nonreview.alias("contact_nonreview"),
            has_contact.alias("has_contact"),
        ]

    clicks = staged_clicks(offer_page_rows(read_stream(spark, root, "click_events"), cfg), s.staged_events).join(
        user_keys(s.account_keys), "account_key", "inner"
    )
    click_part = clicks.select(*shaped(F.col("unit_id"), flag_cols, money, nothing_int, nothing_int, nothing_int, nothing_int))
    lines = qualifying_revenue_lines(read_stream(spark, root, "revenue_lines"), s.listed_products, cfg).where(
        F.col("unit_id").isNotNull()
    )
    revenue_part = lines.select(
        *shaped(F.col("unit_id"), {}, F.col("amount"), F.lit(1), nothing_int, nothing_int, nothing_int)
    )
    legs = qualifying_contacts(read_stream(spark, root, "care_contacts"), cfg).select(
        contact_unit_id().alias("unit_id"), "queue"
    ).where(F.col("unit_id").isNotNull())
    review = F.when(F.col("queue").isin(list(cfg.review_queues)), 1).otherwise(0)
    nonreview = F.when(F.col("queue").isin(list(cfg.expert_queues)), 1).otherwise(0)
    contact_part = legs.select(*shaped(F.col("unit_id"), {}, money, nothing_int, review, nonreview, F.lit(1)))
    return click_part.unionByName(revenue_part).unionByName(contact_part)


def _activity_from_state(state: DataFrame, cfg) -> funnel.Activity:
    offers = state.where((F.col("has_view") == 1) | (F.col("has_confirm") == 1)).select(
        "unit_id", "has_view", "has_confirm", *cfg.view_columns, *cfg.rule_columns
    )
    revenue = state.where(F.col("has_revenue") == 1).select(
        "unit_id", F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue")
    )
    contacts = state.where(F.col("has_contact") == 1).select("unit_id", "contact_review", "contact_nonreview")
    return funnel.Activity(offers=offers, revenue=revenue, contacts=contacts)


def streaming_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report kept current while clicks, sales lines and contact legs stream in.

    The three facts form one stream of per-user partial summaries, aggregated per user in the
    state store (flags by MAX, revenue by SUM). Each trigger merges the users it changed into the
    current per-user table, then
    recomputes the report from the static cohort and the latest per-user state and publishes
    it in full."""
    run = load_run(spark, root)
    cfg = run.cfg
    flag_names = list(offer_flag_columns(cfg))
    state = _activity_stream(spark, root, run).groupBy("unit_id").agg(
        *[F.max(n).alias(n) for n in flag_names],
        F.sum("amount").alias("total_revenue"),
        F.max("has_revenue").alias("has_revenue"),
        F.max("contact_review").alias("contact_review"),
        F.max("contact_nonreview").alias("contact_nonreview"),
        F.max("has_contact").alias("has_contact"),
    )
    table = CurrentTable(spark, dataset_dir(spark, root, "streaming_activity"), ["unit_id"])
    report_dir = dataset_dir(spark, root, "streaming_funnel_report")
    cohort = experiment_cohort(run.sources.assignments, run.sources.account_master, cfg)
    columns = ["unit_id", *flag_names, "total_revenue", "has_revenue", "contact_review", "contact_nonreview", "has_contact"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*columns), batch_id)
        current = table.read(_schema_of(batch, columns))
        rows = funnel.derive_funnel(funnel.attach_activity(cohort, _activity_from_state(current, cfg), cfg), cfg)
        report.funnel_report(rows).write.mode("overwrite").parquet(report_dir)

    _run_until_caught_up(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint(spark, root, "funnel_report"))
        .foreachBatch(publish)
    )
    if not exists(spark, report_dir):
        current = table.read(_schema_of(state, columns))
        rows = funnel.derive_funnel(funnel.attach_activity(cohort, _activity_from_state(current, cfg), cfg), cfg)
        return report.funnel_report(rows)
    return spark.read.parquet(report_dir).orderBy(*report.REPORT_ORDER)


def streaming_hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Hourly view rows per page (NULL page its own group) from the click fact as a stream.
    No watermark: rows arriving days late still land in their event hour; the state holds one
    row per page and hour, which does not grow with the number of users."""
    clicks = read_stream(spark, root, "click_events")
    run = load_run(spark, root)
    views = clicks.where(F.col("event_at").isNotNull() & is_view(run.cfg))
    counts = views.groupBy("page", F.window("event_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views"))
    out_dir = dataset_dir(spark, root, "streaming_hourly_page_views")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("page", F.col("w.start").alias("window_start"), "views").write.mode("overwrite").parquet(out_dir)

    _run_until_caught_up(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(spark, root, "hourly_page_views"))
        .foreachBatch(publish)
    )
    if not exists(spark, out_dir):
        return spark.createDataFrame([], "page string, window_start timestamp_ntz, views bigint")
    return spark.read.parquet(out_dir)


def streaming_revenue_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying upsell revenue per variant as sales lines stream in, joined to the static
    cohort (each distinct (unit_id, variant) once): line count and exact net amount."""
    run = load_run(spark, root)
    s, cfg = run.sources, run.cfg
    units = cohort_units(experiment_cohort(s.assignments, s.account_master, cfg))
    lines = qualifying_revenue_lines(read_stream(spark, root, "revenue_lines"), s.listed_products, cfg).where(
        F.col("unit_id").isNotNull()
    )
    totals = lines.join(units, "unit_id", "inner").groupBy("variant").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("net_amount")
    )
    out_dir = dataset_dir(spark, root, "streaming_revenue_by_variant")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    _run_until_caught_up(
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(spark, root, "revenue_by_variant"))
        .foreachBatch(publish)
    )
    if not exists(spark, out_dir):
        return spark.createDataFrame([], "variant string, lines bigint, net_amount decimal(28,2)")
    return spark.read.parquet(out_dir)


def streaming_contact_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per contact id text, review and expert contact flags maintained from contact legs read as
    a stream; equals the batch contact flags."""
    run = load_run(spark, root)
    cfg = run.cfg
    legs = qualifying_contacts(read_stream(spark, root, "care_contacts"), cfg).where(F.col("unit_id").isNotNull())
    state = legs.groupBy("unit_id").agg(
        F.max(F.when(F.col("queue").isin(list(cfg.review_queues)), 1).otherwise(0)).alias("contact_review"),
        F.max(F.when(F.col("queue").isin(list(cfg.expert_queues)), 1).otherwise(0)).alias("contact_nonreview"),
    )
    table = CurrentTable(spark, dataset_dir(spark, root, "streaming_contact_flags"), ["unit_id"])
    _run_until_caught_up(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint(spark, root, "contact_flags"))
        .foreachBatch(table.merge)
    )
    return table.read("unit_id string, contact_review int, contact_nonreview int")

