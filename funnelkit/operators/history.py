"""The funnel over time without computing it once per day: clicks summarised by load date, cohort rows by
first assignment day.

A flag that was ever true stays true. The first load date of each flag therefore gives a user's funnel
after any load date, and the first assignment day tells in which report dates a cohort row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import day_of, flag
from funnelkit.operators import funnel
from funnelkit.operators.activity import offer_flag_columns, offer_page_rows, staged_clicks, user_keys
from funnelkit.operators.cohort import experiment_cohort, in_assignment_window, variant_name
from funnelkit.operators.report import DIMENSIONS, MEASURES, measures_from_sums, rollup_sums, segment_sums
from funnelkit.sources import Sources
from funnelkit.spec import ExperimentConfig

PROGRESS = {"viewed": "view_flag", "confirmed": "confirm_flag", "purchased": "purchase_flag", "projected_revenue": "pm_inc_rev"}


def flag_names(cfg: ExperimentConfig) -> list[str]:
    return [*offer_flag_columns(cfg)]


def arrivals(click_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """load_date and a fingerprint of what has arrived for it: the number of clicks, and the staging rows."""
    clicks = click_events.where("load_date is not null").groupBy("load_date").agg(F.count(F.lit(1)).alias("clicks"))
    parts = F.pmod(F.xxhash64("event_id"), F.lit(1 << 31))
    staged = staged_events.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"), F.sum(parts).alias("parts"))
    arrived = clicks.join(staged, "load_date", "left")
    return arrived.select("load_date", F.concat_ws("-", "clicks", "rows", "parts").alias("arrived"))


def click_summaries(click_events: DataFrame, staged_events: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per load date and account key, which offer pages were viewed and which rules clicked that day."""
    rows = staged_clicks(offer_page_rows(click_events, cfg), staged_events).where("account_key is not null")
    return rows.groupBy("load_date", "account_key").agg(*[F.max(c).alias(n) for n, c in offer_flag_columns(cfg).items()])


def first_dates(summaries: DataFrame, account_keys: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per user, the first load date on which each flag was true. Reduced per key before the join to users."""
    names = flag_names(cfg)
    per_key = summaries.groupBy("account_key").agg(*[F.min(F.when(F.col(n) == 1, F.col("load_date"))).alias(n) for n in names])
    per_user = per_key.join(user_keys(account_keys), "account_key").groupBy("unit_id")
    return per_user.agg(*[F.min(n).alias(n) for n in names])


def _offers_on(dates: DataFrame, cfg: ExperimentConfig, day: Column | None = None) -> DataFrame:
    """The flags as they stood after a load date, or now."""
    return dates.withColumns({n: flag(F.col(n).isNotNull() if day is None else F.col(n) <= day) for n in flag_names(cfg)})


def current_funnel(sources: Sources, firsts: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """The user-level funnel from the first dates of flags."""
    activity = funnel.activity_summaries(sources, cfg, offers=_offers_on(firsts, cfg))
    cohort = experiment_cohort(sources.assignments, sources.account_master, cfg)
    rows = funnel.derive_funnel(funnel.attach_activity(cohort, activity, cfg), cfg)
    return rows.select(*funnel.unit_funnel_columns(cfg))


def funnel_progress(sources: Sources, firsts: DataFrame, load_dates: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per load date and variant, the funnel's totals after that date's clicks, zeros included.

    A cohort row changes at most once per page and rule of its variant. Each of its states is added at
    the date it begins and taken off where the next begins; running sums of these few dates do the rest.
    """
    activity = funnel.activity_summaries(sources, cfg, offers=firsts)
    cohort = experiment_cohort(sources.assignments, sources.account_master, cfg)
    rows = cohort.join(activity.offers, "unit_id").join(activity.revenue, "unit_id", "left")
    own = [
        F.when(F.col("variant") == v.name, F.col(c))
        for v in cfg.variants
        for c in [cfg.view_column(v), *(r.column for r in cfg.rules_of(v))]
    ]
    begins = F.array_sort(F.array_distinct(F.array_compact(F.array(*own))))
    rows = rows.withColumn("begins", begins).select("*", F.posexplode("begins").alias("at", "begin"))
    rows = _offers_on(rows.withColumn("end", F.get("begins", F.col("at") + 1)), cfg, F.col("begin"))
    nothing = F.lit(None).cast("int")
    states = funnel.derive_funnel(rows.withColumns({"contact_review": nothing, "contact_nonreview": nothing}), cfg)
    edges = F.array(F.struct(F.col("begin").alias("load_date"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("load_date"), F.lit(-1).alias("sign")))
    changes = states.select("variant", *PROGRESS.values(), F.explode(edges).alias("e")).where("e.load_date is not null")
    sums = [F.sum(F.col("e.sign") * F.col(column)).alias(name) for name, column in PROGRESS.items()]
    changes = changes.groupBy("e.load_date", "variant").agg(*sums)
    names = F.explode(F.array(*[F.lit(v.name) for v in cfg.variants])).alias("variant")
    so_far = Window.partitionBy("variant").orderBy("load_date")
    days = load_dates.select("load_date", names).join(changes, ["load_date", "variant"], "left")
    totals = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name) for name in PROGRESS]
    return days.select("load_date", "variant", *totals)


def first_assignment_days(assignments: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """unit_id, variant and the day of the first assignment within the window."""
    rows = assignments.where(in_assignment_window(cfg))
    return rows.groupBy("unit_id", variant_name(cfg).alias("variant")).agg(F.min(day_of("assigned_at")).alias("first_day"))


def _sums_by_first_day(sources: Sources, cfg: ExperimentConfig) -> DataFrame:
    rows = funnel.funnel_rows(sources, cfg).join(first_assignment_days(sources.assignments, cfg), ["unit_id", "variant"])
    return segment_sums(rows, ["first_day", *DIMENSIONS])


def reports_by_date(sources: Sources, cfg: ExperimentConfig, first: dt.date) -> DataFrame:
    """The flagship report as of each date from first to that of cfg, from one pass over the inputs.

    Only assignments depend on the report date, so each date's sums are those of the first assignment
    days before it.
    """
    begin = F.greatest(F.date_add("first_day", 1), F.lit(first))
    last = F.lit(cfg.spec.as_of_date)
    dates = F.when(begin <= last, F.sequence(begin, last))
    by = ["as_of", *DIMENSIONS]
    sums = rollup_sums(_sums_by_first_day(sources, cfg).withColumn("as_of", F.explode(dates)), by)
    return measures_from_sums(sums, by, MEASURES)


def reports_by_week(sources: Sources, cfg: ExperimentConfig) -> DataFrame:
    """The flagship report per week of first assignment, named by its Monday."""
    by = ["assignment_week", *DIMENSIONS]
    sums = _sums_by_first_day(sources, cfg).withColumn("assignment_week", F.to_date(F.date_trunc("week", "first_day")))
    return measures_from_sums(rollup_sums(sums, by), by, MEASURES).orderBy("assignment_week", "tenure", "age_segment", "variant", "tier")
