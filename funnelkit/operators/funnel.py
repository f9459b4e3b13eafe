"""The user-level funnel: cohort rows widened with their activity, then gated stage flags,
weights, projected values and attributed revenue.

Each stage is a `DataFrame -> DataFrame` transform that adds columns; `unit_funnel` chains them.
The offer logic is generated from the offer-rule table: one searched CASE per measure, rules of
a variant in priority order, so the lowest priority number wins whatever order the clicks came in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import case_map, flag, is_one
from funnelkit.operators.activity import contact_flags_by_unit, offer_activity, unit_revenue
from funnelkit.operators.cohort import COHORT_KEY, experiment_cohort
from funnelkit.sources import Sources
from funnelkit.spec import ExperimentConfig, OfferRule

WEIGHT_TYPE = "decimal(11,1)"
MONEY_TYPE = "decimal(28,2)"

UNIT_FUNNEL_COLUMNS = [
    "unit_id", "variant", "tier", "age_segment", "tenure",
    "view_flag", "confirm_flag",
]
UNIT_FUNNEL_TAIL = [
    "base_product_price", "adjusted_confirm_flag", "pm_inc_rev", "complete_flag", "purchase_flag",
    "funnel_revenue", "contact_review_flag", "contact_nonreview_flag", "contact_any_flag",
]


@dataclass(frozen=True)
class Activity:
    """Per-user summaries that the cohort is widened with.

    `offers` carries view and confirm flags together (with has_view / has_confirm markers), so
    the click fact is scanned, matched to staging and reduced once for both.
    """

    offers: DataFrame
    revenue: DataFrame
    contacts: DataFrame


def activity_summaries(sources: Sources, cfg: ExperimentConfig, offers: DataFrame | None = None) -> Activity:
    """All summaries; offers may come from stored results instead of the clicks."""
    if offers is None:
        offers = offer_activity(sources.click_events, sources.staged_events, sources.account_keys, cfg)
    return Activity(
        offers=offers,
        revenue=unit_revenue(sources.revenue_lines, sources.listed_products, cfg),
        contacts=contact_flags_by_unit(sources.care_contacts, cfg),
    )


def attach_activity(cohort: DataFrame, activity: Activity, cfg: ExperimentConfig) -> DataFrame:
    """Left-join the summaries to the cohort on unit_id. Every summary has one row per user, so
    the cohort keeps its row count; missing summaries leave NULL (a user with clicks but no
    qualifying view has NULL view flags, and vice versa). All inputs are partitioned by
    unit_id, so the joins chain without re-shuffling the cohort."""
    viewed = F.col("has_view") == 1
    clicked = F.col("has_confirm") == 1
    return (
        cohort.join(activity.offers, "unit_id", "left")
        .join(activity.revenue, "unit_id", "left")
        .join(activity.contacts, "unit_id", "left")
        .select(
            *COHORT_KEY,
            *[F.when(viewed, F.col(c)).alias(c) for c in cfg.view_columns],
            *[F.when(clicked, F.col(c)).alias(c) for c in cfg.rule_columns],
            "total_revenue",
            "contact_review",
            "contact_nonreview",
        )
    )


def _own_variant(cfg: ExperimentConfig, per_variant) -> Column:
    """Searched CASE over the row's variant; 0 when no branch holds."""
    expr = None
    for v in cfg.variants:
        cond = (F.col("variant") == F.lit(v.name)) & per_variant(v)
        expr = F.when(cond, F.lit(1)) if expr is None else expr.when(cond, F.lit(1))
    return expr.otherwise(F.lit(0))


def matched_exposure(df: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """view_flag: 1 only if the user viewed their own variant's page."""
    return df.withColumn("view_flag", _own_variant(cfg, lambda v: is_one(cfg.view_column(v))))


def _any_rule(rules: list[OfferRule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        cond = cond | is_one(r.column)
    return cond


def gated_confirm(df: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """confirm_flag: exposed to the own page and clicked any accepting action of the own variant."""
    own_click = _own_variant(cfg, lambda v: _any_rule(cfg.rules_of(v)))
    return df.withColumn("confirm_flag", flag(is_one("view_flag") & is_one(own_click)))


def confirm_subtypes(df: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Ungated sub-type flags: the named rules' confirm flags with NULL as 0, whatever the
    row's variant or exposure."""
    cols = {}
    for column, rule in cfg.subtype_rules():
        cols[column] = F.lit(0) if rule is None else F.coalesce(F.col(rule.column), F.lit(0))
    return df.withColumns(cols)


def is_top_tier(cfg: ExperimentConfig) -> Column:
    return F.col("tier").isin([t.name for t in cfg.tiers if t.top_tier])


def base_price(df: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """List price of the row's tier, 0 for any other tier."""
    price = case_map(F.col("tier"), [(t.name, t.base_price) for t in cfg.tiers], 0).cast("int")
    return df.withColumn("base_product_price", price)


def _winning_offer(cfg: ExperimentConfig, value_of) -> Column:
    """Value of the winning rule: among the exposed row's own-variant rules that were clicked,
    the one with the lowest priority number; 0 if none."""
    top = is_top_tier(cfg)
    expr = None
    for v in cfg.variants:
        for r in cfg.rules_of(v):
            cond = is_one("view_flag") & (F.col("variant") == F.lit(v.name)) & is_one(r.column)
            normal, top_value = value_of(r)
            value = F.when(top, F.lit(top_value)).otherwise(F.lit(normal))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def confirm_weight(df: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """adjusted_confirm_flag: exact decimal weight of the winning offer for the row's tier."""
    weight = _winning_offer(cfg, lambda r: (r.weight, r.weight_top_tier)).cast(WEIGHT_TYPE)
    return df.withColumn("adjusted_confirm_flag", weight)


def offer_value(df: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """pm_inc_rev: projected incremental revenue of the winning offer for the row's tier."""
    value = _winning_offer(cfg, lambda r: (r.offer_value, r.offer_value_top_tier)).cast("int")
    return df.withColumn("pm_inc_rev", value)


def gated_completion(df: DataFrame) -> DataFrame:
    """complete_flag: confirmed and the return was completed (no date bound on completion)."""
    return df.withColumn("complete_flag", flag(is_one("confirm_flag") & is_one("raw_complete_flag")))


def gated_purchase(df: DataFrame) -> DataFrame:
    """purchase_flag: completed with positive net upsell revenue (NULL, zero or refunds are not)."""
    return df.withColumn("purchase_flag", flag(is_one("complete_flag") & (F.col("total_revenue") > F.lit(0))))


def attributed_revenue(df: DataFrame) -> DataFrame:
    """funnel_revenue: net revenue of any sign when completed, else 0."""
    revenue = F.when(is_one("complete_flag"), F.coalesce(F.col("total_revenue"), F.lit(0))).otherwise(F.lit(0))
    return df.withColumn("funnel_revenue", revenue.cast(MONEY_TYPE))


def contact_indicators(df: DataFrame) -> DataFrame:
    """Zero-filled review, non-review and either-contact flags (not gated on purchase)."""
    return df.withColumns(
        {
            "contact_review_flag": flag(is_one("contact_review")),
            "contact_nonreview_flag": flag(is_one("contact_nonreview")),
            "contact_any_flag": flag(is_one("contact_review") | is_one("contact_nonreview")),
        }
    )


def derive_funnel(attached: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """All stage columns on attached cohort rows, in dependency order."""
    return (
        attached.transform(matched_exposure, cfg)
        .transform(gated_confirm, cfg)
        .transform(confirm_subtypes, cfg)
        .transform(base_price, cfg)
        .transform(confirm_weight, cfg)
        .transform(offer_value, cfg)
        .transform(gated_completion)
        .transform(gated_purchase)
        .transform(attributed_revenue)
        .transform(contact_indicators)
    )


def unit_funnel_columns(cfg: ExperimentConfig) -> list[str]:
    return [*UNIT_FUNNEL_COLUMNS, *[c for c, _, _ in cfg.spec.subtypes], *UNIT_FUNNEL_TAIL]


def attached_cohort(sources: Sources, cfg: ExperimentConfig) -> DataFrame:
    cohort = experiment_cohort(sources.assignments, sources.account_master, cfg)
    return attach_activity(cohort, activity_summaries(sources, cfg), cfg)


def funnel_rows(sources: Sources, cfg: ExperimentConfig) -> DataFrame:
    """Attached cohort rows with every derived column (cohort key kept)."""
    return derive_funnel(attached_cohort(sources, cfg), cfg)


def unit_funnel(sources: Sources, cfg: ExperimentConfig) -> DataFrame:
    """The user-level funnel table: one row per cohort row."""
    return funnel_rows(sources, cfg).select(*unit_funnel_columns(cfg))
