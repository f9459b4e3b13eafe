"""Sessions of each user's resolved click stream and the most frequent three-page paths.

A session ends after more than `gap` of inactivity. A plain window partitioned by user would put
every row of a very active (robot or shared test) user into one task, so the stream is cut into
time buckets: rows are ordered and split into parts of sessions inside each (user, bucket), and
each part becomes one row. Only these few rows are ordered per user, to join parts that continue
each other; page paths across parts are counted from the parts' first and last steps. The work per
task is bounded by one user's rows in one bucket and one row per part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def _bucket(minutes: int) -> Column:
    since = F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), F.col("event_at"))
    return F.floor(since / F.lit(minutes)).cast("bigint")


def _after_gap(later: Column, earlier: Column, gap_minutes: int) -> Column:
    """later is strictly more than `gap_minutes` after earlier."""
    return later > earlier + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")


def _parts_marked(
    events: DataFrame, order: list[str], gap_minutes: int, bucket_minutes: int
) -> tuple[DataFrame, WindowSpec]:
    """Rows with non-NULL event_at, their bucket `b` and part_start, the first event time of their
    session inside the bucket; and the window that orders a bucket's rows."""
    rows = events.where(F.col("event_at").isNotNull()).withColumn("b", _bucket(bucket_minutes))
    in_bucket = Window.partitionBy("unit_id", "b").orderBy(*order)
    return _with_starts(rows, in_bucket, "event_at", "event_at", gap_minutes, "part_start"), in_bucket


def _with_starts(
    rows: DataFrame, ordered: WindowSpec, begin: str, end: str, gap_minutes: int, name: str
) -> DataFrame:
    """Adds the `begin` of the last row up to this one that comes more than the gap after the row before it."""
    before = F.lag(end).over(ordered)
    opens = F.when(before.isNull() | _after_gap(F.col(begin), before, gap_minutes), F.col(begin))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_opens", opens).withColumn(name, F.max("_opens").over(so_far)).drop("_opens")


def _with_session_start(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Adds session_start to parts of sessions, which have unit_id, part_start and part_end."""
    per_user = Window.partitionBy("unit_id").orderBy("part_start")
    return _with_starts(parts, per_user, "part_start", "part_end", gap_minutes, "session_start")


def sessionize_clicks(
    resolved: DataFrame, offer_pages: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60
) -> DataFrame:
    """One row per session: unit_id, session_start, session_end, rows (repeats counted), rows on
    offer pages, distinct non-NULL pages."""
    offers = offer_pages.select("page").distinct().withColumn("on_offer", F.lit(1))
    events = resolved.select("unit_id", "event_at", "page")
    marked, _ = _parts_marked(events, ["event_at"], gap_minutes, bucket_minutes)
    parts = (
        marked.join(F.broadcast(offers), "page", "left")
        .groupBy("unit_id", "b", "part_start")
        .agg(
            F.max("event_at").alias("part_end"),
            F.count(F.lit(1)).alias("events"),
            F.count("on_offer").alias("offer_events"),
            F.collect_set("page").alias("pages"),
        )
    )
    return _with_session_start(parts, gap_minutes).groupBy("unit_id", "session_start").agg(
        F.max("part_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("offer_events").alias("offer_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("bigint").alias("pages"),
    )


def _paths(steps: DataFrame) -> DataFrame:
    """Every three consecutive non-NULL entries of the `steps` arrays."""
    shifted = [F.slice("steps", i, F.size("steps")).alias(f"page_{i}") for i in (1, 2, 3)]
    long_enough = steps.where(F.size("steps") >= 3).select(*shifted)
    paths = long_enough.select(F.inline(F.arrays_zip("page_1", "page_2", "page_3")))
    return paths.where(F.col("page_1").isNotNull() & F.col("page_2").isNotNull() & F.col("page_3").isNotNull())


def page_paths(resolved: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Counts of every three consecutive steps within sessions. Rows are ordered by event time
    then event id; NULL pages are skipped and consecutive repeats of a page form one step."""
    order = ["event_at", "event_id"]
    marked, in_bucket = _parts_marked(resolved.select("unit_id", *order, "page"), order, gap_minutes, bucket_minutes)
    here = F.when(F.col("page").isNotNull(), F.struct("part_start", "page"))
    seen = F.last(here, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    steps = marked.withColumn("_step", F.when(~here.eqNullSafe(seen), F.when(here.isNotNull(), F.struct(*order, "page"))))
    parts = (
        steps.groupBy("unit_id", "b", "part_start")
        .agg(F.max("event_at").alias("part_end"), F.array_sort(F.collect_list("_step")).alias("_steps"))
        .select("unit_id", "part_start", "part_end", F.col("_steps.page").alias("steps"))
    )

    # Paths across parts need two steps at each end; a NULL stands for what lies between them.
    n = F.size("steps")
    between = F.array(F.lit(None).cast("string"))
    ends = F.when(n < 3, F.col("steps")).otherwise(F.concat(F.slice("steps", 1, 2), between, F.slice("steps", n - 1, 2)))
    joined = (
        _with_session_start(parts.select("unit_id", "part_start", "part_end", ends.alias("ends")), gap_minutes)
        .groupBy("unit_id", "session_start")
        .agg(F.array_sort(F.collect_list(F.struct("part_start", "ends"))).alias("_parts"))
        .where(F.size("_parts") > 1)
        .select(F.flatten("_parts.ends").alias("_all"))
        .select(F.filter("_all", lambda page, i: ~page.eqNullSafe(F.get("_all", i - 1))).alias("steps"))
    )
    return (
        _paths(parts.select("steps"))
        .unionByName(_paths(joined))
        .groupBy("page_1", "page_2", "page_3")
        .agg(F.count(F.lit(1)).alias("paths"))
    )
