"""Data-quality audits and breakdowns around the funnel: staging coverage, unresolved and
repeated click facts, late arrivals, multi-row users, exposure to other variants, revenue by item
and promotion, heavy (test or robot) accounts, and the segment mix.

Where an audit needs a table-wide scalar (a total, a top-k threshold) it uses a scalar subquery
(`DataFrame.scalar()`), which Spark evaluates once and inlines as a literal, instead of a global
window or a cross join that would pull every row into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import day_of, flag, is_one
from funnelkit.operators.activity import contact_unit_id, qualifying_contacts, qualifying_revenue_lines, user_keys
from funnelkit.operators.cohort import cohort_units, variant_name
from funnelkit.spec import ExperimentConfig

ROWS_PER_TASK = 2_000_000


def daily_assignment_counts(assignments: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Assignments of the experiment per day and variant id before any window or eligibility
    filter: rows (repeats counted) and distinct users."""
    return (
        assignments.where((F.col("experiment_id") == F.lit(cfg.spec.experiment_id)) & F.col("assigned_at").isNotNull())
        .groupBy(day_of("assigned_at").alias("day"), "variant_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("unit_id").alias("users"))
        .select("day", "variant_id", variant_name(cfg).alias("variant"), "rows", "users")
    )


def staging_reconciliation(click_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Per load date: fact rows, staged rows, fact rows confirmed by staging, and rows present on
    one side only. Rows of both tables are dealt together by (event_id, load_date) into tasks of
    about ROWS_PER_TASK rows and counted per pair, so a task's memory doesn't grow with the tables.
    Rows with a NULL event id never match and are only counted."""
    keys = ["event_id", "load_date"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    facts = click_events.select(*keys, one.alias("f"), none.alias("s"))
    rows = facts.unionByName(staged_events.select(*keys, none.alias("f"), one.alias("s")))
    rows = rows.where(F.col("load_date").isNotNull())
    tasks = max(
        click_events.sparkSession.sparkContext.defaultParallelism,
        (click_events.count() + staged_events.count()) // ROWS_PER_TASK + 1,
    )
    pairs = (
        rows.where(F.col("event_id").isNotNull())
        .repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(F.sum("f").alias("f"), F.sum("s").alias("s"))
    )
    counted = pairs.unionByName(rows.where(F.col("event_id").isNull()))
    return (
        counted.groupBy("load_date")
        .agg(
            F.sum("f").alias("fact_rows"),
            F.sum("s").alias("staged_rows"),
            F.sum(F.when(F.col("s") > 0, F.col("f")).otherwise(none)).alias("matched_fact_rows"),
            F.sum(F.when(F.col("f") == 0, F.col("s")).otherwise(none)).alias("staging_only_rows"),
        )
        .select(
            "load_date", "fact_rows", "staged_rows", "matched_fact_rows",
            (F.col("fact_rows") - F.col("matched_fact_rows")).alias("fact_only_rows"),
            "staging_only_rows",
        )
    )


def orphan_click_events(click_events: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Account keys of the click fact (NULL as its own row) that resolve to no user, with their
    row count and first and last event time. Rows are reduced per key before the anti join,
    so a hot key costs one row per task."""
    per_key = click_events.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )
    resolved = user_keys(account_keys).select("account_key").distinct()
    return per_key.join(resolved, "account_key", "left_anti")


def duplicate_event_audit(click_events: DataFrame) -> DataFrame:
    """Event ids with more than one fact row: copies, distinct whole-row versions (NULLs equal),
    and whether all copies are exact repeats."""
    versions = click_events.where(F.col("event_id").isNotNull()).groupBy(*click_events.columns).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy("event_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select("event_id", "copies", "versions", (F.col("versions") == 1).alias("exact_repeat"))
    )


def late_event_arrivals(click_events: DataFrame) -> DataFrame:
    """Per load date: rows, rows loaded after their event day, and the largest delay in days."""
    delay = F.datediff(F.col("load_date"), day_of("event_at"))
    return (
        click_events.where(F.col("load_date").isNotNull() & F.col("event_at").isNotNull())
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.sum(flag(delay > 0)).cast("bigint").alias("late_rows"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


def multi_row_units(cohort: DataFrame) -> DataFrame:
    """Users with more than one cohort row: rows, distinct variants, distinct account versions."""
    return (
        cohort.groupBy("unit_id")
        .agg(
            F.count(F.lit(1)).alias("cohort_rows"),
            F.countDistinct("variant").alias("variants"),
            F.countDistinct("raw_complete_flag", "tier", "age_segment", "tenure").alias("account_versions"),
        )
        .where(F.col("cohort_rows") > 1)
    )


def cross_variant_exposure(cohort: DataFrame, views: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per assigned variant and other viewed variant: distinct cohort users who viewed that other
    variant's offer page."""
    seen = F.array(
        *[F.when(is_one(cfg.view_column(v)), F.lit(v.name)) for v in cfg.variants]
    )
    return (
        cohort_units(cohort)
        .join(views, "unit_id", "inner")
        .select("unit_id", "variant", F.explode(seen).alias("viewed_variant"))
        .where(F.col("viewed_variant").isNotNull() & (F.col("viewed_variant") != F.col("variant")))
        .groupBy("variant", "viewed_variant")
        .agg(F.countDistinct("unit_id").alias("users"))
    )


def clicks_without_view(attached: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per variant: cohort rows that clicked an accepting action of their own variant, and those
    of them that never viewed their own page (they cannot confirm)."""
    clicked = F.lit(False)
    viewed = F.lit(False)
    for v in cfg.variants:
        own = F.col("variant") == F.lit(v.name)
        any_rule = F.lit(False)
        for r in cfg.rules_of(v):
            any_rule = any_rule | is_one(r.column)
        clicked = clicked | (own & F.coalesce(any_rule, F.lit(False)))
        viewed = viewed | (own & F.coalesce(is_one(cfg.view_column(v)), F.lit(False)))
    return attached.groupBy("variant").agg(
        F.sum(flag(clicked)).cast("bigint").alias("rows_clicked"),
        F.sum(flag(clicked & ~viewed)).cast("bigint").alias("rows_without_view"),
    )


def refund_units(funnel: DataFrame) -> DataFrame:
    """Completed, confirmed cohort rows whose attributed revenue is a net refund."""
    return funnel.where(is_one("complete_flag") & (F.col("funnel_revenue") < 0)).select(
        "unit_id", "variant", "tier", "funnel_revenue"
    )


def revenue_by_item(
    cohort: DataFrame, revenue_lines: DataFrame, listed_products: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """Qualifying upsell revenue of cohort users per variant and item: line count and exact net
    amount. Lines are reduced per (user, item) before joining the cohort."""
    per_user_item = (
        qualifying_revenue_lines(revenue_lines, listed_products, cfg)
        .where(F.col("unit_id").isNotNull())
        .groupBy("unit_id", "item_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("net_amount"))
    )
    return (
        per_user_item.join(cohort_units(cohort), "unit_id", "inner")
        .groupBy("variant", "item_id")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("net_amount").cast("decimal(28,2)").alias("net_amount"))
    )


def promo_exclusion_impact(
    cohort: DataFrame, revenue_lines: DataFrame, listed_products: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """Listed-item revenue of cohort users per variant and promotion as stored, and whether the
    promotion is excluded from upsell revenue (exact spelling)."""
    spec = cfg.spec
    lines = revenue_lines.where(
        (F.col("fiscal_year") == F.lit(spec.fiscal_year))
        & (F.col("sale_date") >= F.lit(spec.start_date))
        & F.col("unit_id").isNotNull()
    )
    lines = lines.join(listed_products.where(F.col("listed")).select("item_id"), "item_id", "left_semi")
    per_user_promo = lines.groupBy("unit_id", "promo").agg(F.sum("amount").alias("net_amount"))
    return (
        per_user_promo.join(cohort_units(cohort), "unit_id", "inner")
        .groupBy("variant", "promo")
        .agg(F.sum("net_amount").cast("decimal(28,2)").alias("net_amount"))
        .select(
            "variant",
            "promo",
            F.coalesce(F.col("promo").isin(list(spec.excluded_promos)), F.lit(False)).alias("excluded"),
            "net_amount",
        )
    )


def key_activity(click_events: DataFrame) -> DataFrame:
    """Click rows and active days per non-NULL account key."""
    return (
        click_events.where(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(day_of("event_at")).alias("active_days"))
    )


def top_ranked(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank by `value` descending (ties share a rank) is at most k, with that rank.

    The k-th largest value is found with a bounded top-k (per-partition top k, then k rows per
    partition merged), rows at or above it are kept, and ranks come from counting rows per
    distinct kept value (at most k values), so no step sorts the whole table in one task.
    """
    threshold = df.select(value).orderBy(F.col(value).desc()).limit(k).select(F.min(value)).scalar()
    kept = df.where(F.col(value) >= threshold)
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = per_value.select(
        value,
        (F.sum("_n").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_ahead"),
    ).select(value, (F.coalesce(F.col("_ahead"), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), value, "inner").where(F.col("rank") <= k)


def heavy_accounts_top(click_events: DataFrame, account_keys: DataFrame, k: int = 20) -> DataFrame:
    """Account keys with the most click rows (rank by rows, ties sharing a rank, at most k):
    rows, share of all keyed rows, active days, and whether the key resolves to a user."""
    per_key = key_activity(click_events)
    total = per_key.select(F.sum("events")).scalar()
    resolved = user_keys(account_keys).select("account_key").distinct().withColumn("resolved", F.lit(True))
    top = top_ranked(per_key, "events", k)
    return (
        top.join(resolved, "account_key", "left")
        .select(
            "account_key",
            "events",
            (F.col("events") / total).alias("share"),
            "active_days",
            F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved"),
        )
    )


def heavy_account_keys(click_events: DataFrame, share: float) -> DataFrame:
    """Account keys holding more than `share` of all keyed click rows (repeats counted). At most
    1/share keys can qualify, so the result is small by construction."""
    per_key = click_events.where(F.col("account_key").isNotNull()).groupBy("account_key").agg(
        F.count(F.lit(1)).alias("events")
    )
    total = per_key.select(F.sum("events")).scalar()
    return per_key.where(F.col("events") > F.lit(share) * total).select("account_key")


def without_heavy_accounts(click_events: DataFrame, share: float) -> DataFrame:
    """The click fact without rows of heavy (shared test or robot) account keys. NULL keys stay.
    The heavy-key side holds fewer than 1/share rows, so broadcasting it is bounded."""
    heavy = heavy_account_keys(click_events, share)
    return click_events.join(F.broadcast(heavy), "account_key", "left_anti")


def dimension_cells(cohort: DataFrame, dimensions: tuple[str, ...] = ("tier", "age_segment", "tenure")) -> DataFrame:
    """Cohort rows per (variant, dimension, level) for several dimensions in one scan: each row
    is exploded into one (dimension, level) pair per dimension and counted with a single
    aggregation, instead of one scan and aggregation per dimension."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dimensions])
    return (
        cohort.select("variant", F.explode(pairs).alias("_cell"))
        .groupBy("variant", F.col("_cell.dimension").alias("dimension"), F.col("_cell.level").alias("level"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def segment_mix(cohort: DataFrame) -> DataFrame:
    """Share of each variant's cohort rows in each tier, age band and tenure (unrounded). Every
    cohort row falls in exactly one level per dimension, so a variant's rows are the sum of its
    cells within any one dimension."""
    per_variant = Window.partitionBy("variant", "dimension")
    return dimension_cells(cohort).select(
        "variant", "dimension", "level", "n_rows", (F.col("n_rows") / F.sum("n_rows").over(per_variant)).alias("share")
    )


def contact_key_match(care_contacts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per distinct contact id text: the cohort user it names under exact decimal-text matching
    (else NULL), and its integer value when it is an optionally signed decimal number after
    trimming (else NULL). Malformed texts never raise."""
    texts = care_contacts.where(F.col("unit_id").isNotNull()).select(F.col("unit_id").alias("contact_unit_id")).distinct()
    members = cohort.select(F.col("unit_id").alias("matched_unit_id")).distinct()
    trimmed = F.trim(F.col("contact_unit_id"))
    numeric = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    return (
        texts.withColumn("_id", contact_unit_id("contact_unit_id"))
        .join(members, F.col("_id") == F.col("matched_unit_id"), "left")
        .select("contact_unit_id", "matched_unit_id", numeric.alias("numeric_unit_id"))
    )


def contact_rate_by_queue(funnel: DataFrame, care_contacts: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per variant and each review or expert queue: buyers (distinct cohort users with a
    purchase) who had a qualifying contact leg in that queue, matched by exact decimal text of
    the user id, and their share of the variant's buyers (NULL when it has none).

    The funnel is read once: it is reduced to one row per (unit_id, variant) with a buyer flag,
    the contact legs to one row per user with a flag per queue, and one aggregation per variant
    sums both; the configured queues (a bounded list) become rows at the end."""
    queues = list(cfg.review_queues + cfg.expert_queues)
    users = funnel.groupBy("unit_id", "variant").agg(F.max(flag(is_one("purchase_flag"))).alias("buyer"))
    legs = (
        qualifying_contacts(care_contacts, cfg)
        .select(contact_unit_id().alias("unit_id"), "queue")
        .where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(*[F.max(flag(F.col("queue") == F.lit(q))).alias(f"_q{i}") for i, q in enumerate(queues)])
    )
    per_variant = users.join(legs, "unit_id", "left").groupBy("variant").agg(
        F.sum("buyer").alias("buyers"),
        *[F.sum(F.col("buyer") * F.coalesce(F.col(f"_q{i}"), F.lit(0))).alias(f"_q{i}") for i in range(len(queues))],
    )
    cells = F.array(*[F.struct(F.lit(q).alias("queue"), F.col(f"_q{i}").alias("n")) for i, q in enumerate(queues)])
    return per_variant.select("variant", "buyers", F.explode(cells).alias("_c")).select(
        "variant",
        F.col("_c.queue").alias("queue"),
        F.col("_c.n").cast("bigint").alias("buyers_with_contact"),
        F.when(F.col("buyers") > 0, F.col("_c.n") / F.col("buyers")).alias("rate"),
    )
