"""Time-resolved views of the funnel: daily viewers and clickers, cumulative reach, time from
first view to first accepting click, first touch, distinct viewers and approximate quantiles.

Events are reduced per account key (and day or page where the measure needs it) before the key
lookup, so the shared test account costs one row per task and day, not one row per click.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import case_map, day_of, ever
from funnelkit.operators.activity import (
    offer_page_rows,
    qualifying_click,
    qualifying_view,
    staged_clicks,
    user_keys,
)
from funnelkit.operators.cohort import cohort_units
from funnelkit.operators.lineage import materialised
from funnelkit.spec import ExperimentConfig

QUANTILE_ACCURACY = 10_000  # rank error of percentile_approx is at most n / accuracy


def page_variant(cfg: ExperimentConfig) -> Column:
    """Name of the variant whose offer page the row is on, NULL for other pages."""
    return case_map(F.col("page"), [(v.page, v.name) for v in cfg.variants], None).cast("string")


def accepting_action(cfg: ExperimentConfig) -> Column:
    """The clicked action accepts an offer of the variant whose page it is on."""
    cond = F.lit(False)
    for v in cfg.variants:
        actions = [r.action for r in cfg.rules_of(v)]
        if actions:
            cond = cond | ((F.col("page") == F.lit(v.page)) & F.col("action").isin(actions))
    return cond


def offer_events(click_events: DataFrame, staged_events: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Staged offer-page rows with their page's variant and view / accepting-click markers."""
    return staged_clicks(offer_page_rows(click_events, cfg), staged_events).select(
        "account_key",
        "event_id",
        "event_at",
        page_variant(cfg).alias("variant"),
        qualifying_view(cfg).alias("is_view"),
        (qualifying_click(cfg) & accepting_action(cfg)).alias("is_click"),
    )


def daily_user_activity(
    click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """Per (unit_id, day, page variant): viewed the page that day, clicked an accepting action."""
    per_key = (
        offer_events(click_events, staged_events, cfg)
        .where(F.col("account_key").isNotNull())
        .groupBy("account_key", day_of("event_at").alias("day"), "variant")
        .agg(ever(F.col("is_view")).alias("viewed"), ever(F.col("is_click")).alias("clicked"))
    )
    return (
        per_key.join(user_keys(account_keys), "account_key", "inner")
        .groupBy("unit_id", "day", "variant")
        .agg(F.max("viewed").alias("viewed"), F.max("clicked").alias("clicked"))
    )


def daily_funnel_trend(cohort: DataFrame, daily: DataFrame) -> DataFrame:
    """Per variant and day: distinct cohort users viewing their own offer page, and those
    clicking an accepting action of their own variant, that day (not cumulative)."""
    own = daily.join(cohort_units(cohort), ["unit_id", "variant"], "inner")
    return (
        own.groupBy("variant", "day")
        .agg(F.sum("viewed").cast("bigint").alias("viewers"), F.sum("clicked").cast("bigint").alias("clickers"))
        .where((F.col("viewers") > 0) | (F.col("clickers") > 0))
    )


def cumulative_viewers(cohort: DataFrame, daily: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per variant and each day of the reporting span: cohort users whose first own-page view
    is on or before the day, and their share of the variant's distinct cohort users. Qualifying
    views start on the start date, so the running count over the span is complete.

    The cohort is read once: users are counted per (variant, first-view day, NULL for never),
    and each count is spread over every day of the span, adding to the day's reach only from its
    first-view day on and to the variant's size always. That is at most days x days rows per
    variant, bounded by the calendar, not by the data."""
    spec = cfg.spec
    first_view = (
        daily.where(F.col("viewed") == 1).groupBy("unit_id", "variant").agg(F.min("day").alias("first_day"))
    )
    counts = (
        cohort_units(cohort)
        .join(first_view, ["unit_id", "variant"], "left")
        .groupBy("variant", "first_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = F.sequence(F.lit(spec.start_date), F.lit(spec.series_end), F.expr("INTERVAL 1 DAY"))
    spread = counts.select("variant", "first_day", "n", F.explode(days).alias("day"))
    reached_by = F.when(F.col("first_day") <= F.col("day"), F.col("n")).otherwise(F.lit(0))
    return (
        spread.groupBy("variant", "day")
        .agg(F.sum(reached_by).cast("bigint").alias("reached"), F.sum("n").alias("users"))
        .select("variant", "day", "reached", (F.col("reached") / F.col("users")).alias("share"))
    )


def time_to_confirm(
    cohort: DataFrame, click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """Per cohort (unit_id, variant) with an own-page view: first view time, first accepting
    click at or after it, and whole seconds between them (NULL without such a click).

    Views are reduced to their earliest time per key before the key lookup. Click times cannot
    be reduced before the first view is known, so they are joined on (unit_id, variant); a very
    active user makes that join skewed, which adaptive execution splits (skew join). The offer-page
    events and the first views each feed two branches, so each is checkpointed once."""
    events = materialised(
        offer_events(click_events, staged_events, cfg)
        .where(F.col("account_key").isNotNull() & (F.col("is_view") | F.col("is_click")))
        .select("account_key", "variant", "event_at", "is_view", "is_click")
    )
    keys = user_keys(account_keys)
    views = materialised(
        events.where(F.col("is_view"))
        .groupBy("account_key", "variant")
        .agg(F.min("event_at").alias("first_view_at"))
        .join(keys, "account_key", "inner")
        .groupBy("unit_id", "variant")
        .agg(F.min("first_view_at").alias("first_view_at"))
        .join(cohort_units(cohort), ["unit_id", "variant"], "inner")
    )
    clicks = (
        events.where(F.col("is_click"))
        .select("account_key", "variant", F.col("event_at").alias("click_at"))
        .distinct()
        .join(keys, "account_key", "inner")
        .select("unit_id", "variant", "click_at")
    )
    first_click = (
        clicks.join(views, ["unit_id", "variant"], "inner")
        .where(F.col("click_at") >= F.col("first_view_at"))
        .groupBy("unit_id", "variant")
        .agg(F.min("click_at").alias("first_click_at"))
    )
    return views.join(first_click, ["unit_id", "variant"], "left").select(
        "unit_id",
        "variant",
        "first_view_at",
        "first_click_at",
        F.timestamp_diff("SECOND", F.col("first_view_at"), F.col("first_click_at")).alias("seconds"),
    )


def time_to_confirm_quantiles(times: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds to confirm per variant."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        times.where(F.col("seconds").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "variant",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def first_touch_page(
    cohort: DataFrame, click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame
) -> DataFrame:
    """Earliest resolved click row of each cohort user (ties: smaller event_id, then page in
    byte order with NULL last). The earliest row is a MIN over a struct, reduced per key and
    then per user, so it aggregates map-side like any MIN."""
    order = F.struct(
        F.col("event_at"), F.col("event_id"), F.col("page").isNull().alias("no_page"), F.col("page")
    )
    per_key = (
        staged_clicks(click_events.where(F.col("event_at").isNotNull()), staged_events)
        .where(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(F.min(order).alias("first"))
    )
    members = cohort.select("unit_id").distinct()
    return (
        per_key.join(user_keys(account_keys), "account_key", "inner")
        .groupBy("unit_id")
        .agg(F.min("first").alias("first"))
        .join(members, "unit_id", "left_semi")
        .select("unit_id", F.col("first.event_at").alias("first_at"), F.col("first.page").alias("first_page"))
    )


def distinct_viewers_approx(
    click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """Distinct viewing users per offer page and day.

    The count is exact: HyperLogLog's error on small groups (a single register collision among a
    dozen users) can exceed the 5% the report promises. Spark plans the distinct count in two
    phases, first de-duplicating (page, day, user) across all tasks and then counting per
    (page, day), so no group is ever held in one task and the cost is that of one extra shuffle
    of the already de-duplicated triples."""
    rows = staged_clicks(offer_page_rows(click_events, cfg), staged_events).where(qualifying_view(cfg))
    per_key = rows.groupBy("account_key", "page", day_of("event_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.join(user_keys(account_keys), "account_key", "inner")
        .groupBy("page", "day")
        .agg(F.countDistinct("unit_id").alias("viewers"))
    )


def events_per_user(click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Resolved click rows per user (repeats counted)."""
    per_key = (
        staged_clicks(click_events, staged_events)
        .where(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.join(user_keys(account_keys), "account_key", "inner").groupBy("unit_id").agg(
        F.sum("n").alias("events")
    )


def events_per_user_quantiles(per_user: DataFrame) -> DataFrame:
    """Exact user count and approximate 50/90/99/99.9th percentiles of rows per user."""
    q = F.percentile_approx("events", [0.5, 0.9, 0.99, 0.999], QUANTILE_ACCURACY)
    return per_user.agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "users",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("q")[3].cast("bigint").alias("p999"),
    )


def novelty_trend(
    cohort: DataFrame, first_days: DataFrame, confirm_times: DataFrame, start: dt.date, series_end: dt.date
) -> DataFrame:
    """Per variant and day offset since the user's first in-window assignment: users at risk
    (cohort users whose first assignment day plus the offset is at most `series_end`), users
    whose first own-page view falls on that offset, users whose first accepting click after it
    falls on that offset, and that day's confirm rate among users at risk. A treatment whose
    effect fades shows confirm rates that fall with the offset faster than the control's.

    `first_days` is (unit_id, variant, first_day); `confirm_times` is the output of
    `time_to_confirm`. Views or clicks before the first assignment day, or after `series_end`,
    fall on no offset. Users at risk are counted once per user by the last offset they can
    reach, then summed from the highest offset down, so no user-by-day grid is built."""
    users = materialised(
        cohort_units(cohort).join(first_days, ["unit_id", "variant"], "inner").select(
            "unit_id", "variant", "first_day", F.datediff(F.lit(series_end), F.col("first_day")).alias("reach")
        )
    )
    reach = users.where(F.col("reach") >= 0).groupBy("variant", F.col("reach").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("reaching")
    )
    timed = confirm_times.join(users, ["unit_id", "variant"], "inner")

    def first_on(column: str, name: str) -> DataFrame:
        offset = F.datediff(F.to_date(F.col(column)), F.col("first_day"))
        return (
            timed.where(F.col(column).isNotNull())
            .select("variant", offset.alias("day_offset"), "reach")
            .where((F.col("day_offset") >= 0) & (F.col("day_offset") <= F.col("reach")))
            .groupBy("variant", "day_offset")
            .agg(F.count(F.lit(1)).alias(name))
        )

    horizon = (series_end - start).days
    grid = users.select("variant").distinct().select(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset")
    )
    downward = Window.partitionBy("variant").orderBy(F.col("day_offset").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    at_risk = F.coalesce(F.sum("reaching").over(downward), F.lit(0)).cast("bigint")
    return (
        grid.join(reach, ["variant", "day_offset"], "left")
        .join(first_on("first_view_at", "new_viewers"), ["variant", "day_offset"], "left")
        .join(first_on("first_click_at", "new_confirmers"), ["variant", "day_offset"], "left")
        .select(
            "variant",
            F.col("day_offset").cast("int").alias("day_offset"),
            at_risk.alias("users_at_risk"),
            F.coalesce(F.col("new_viewers"), F.lit(0)).cast("bigint").alias("new_viewers"),
            F.coalesce(F.col("new_confirmers"), F.lit(0)).cast("bigint").alias("new_confirmers"),
        )
        .withColumn(
            "confirm_rate",
            F.when(F.col("users_at_risk") > 0, F.col("new_confirmers") / F.col("users_at_risk")),
        )
    )


def confirm_to_purchase_lag(confirm_times: DataFrame, qualifying_lines: DataFrame) -> DataFrame:
    """Per variant and lag in days: confirmed cohort users whose first qualifying sale with a
    positive amount on or after the day of their first accepting click came that many days
    later, the running count of such buyers, the variant's confirmers, and the running share of
    confirmers who have bought by that lag. Sizes the window a funnel should credit sales to.

    `confirm_times` is the output of `time_to_confirm`; `qualifying_lines` the sales lines that
    count as upsell revenue. Sales are reduced to distinct (user, day) pairs before the join, so a
    user with many lines costs one row per sale day."""
    confirmed = confirm_times.where(F.col("first_click_at").isNotNull()).select(
        "unit_id", "variant", F.to_date("first_click_at").alias("click_day")
    )
    sale_days = (
        qualifying_lines.where(F.col("unit_id").isNotNull() & (F.col("amount") > 0))
        .select("unit_id", "sale_date")
        .distinct()
    )
    lags = (
        confirmed.join(sale_days, "unit_id", "inner")
        .where(F.col("sale_date") >= F.col("click_day"))
        .groupBy("unit_id", "variant", "click_day")
        .agg(F.min("sale_date").alias("first_sale"))
        .select("variant", F.datediff(F.col("first_sale"), F.col("click_day")).alias("lag_days"))
        .groupBy("variant", "lag_days")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    confirmers = confirmed.groupBy("variant").agg(F.count(F.lit(1)).alias("confirmers"))
    running = Window.partitionBy("variant").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    return lags.join(confirmers, "variant", "inner").select(
        "variant",
        F.col("lag_days").cast("int").alias("lag_days"),
        "buyers",
        F.sum("buyers").over(running).alias("cumulative_buyers"),
        "confirmers",
        (F.sum("buyers").over(running) / F.col("confirmers")).alias("cumulative_share"),
    )
