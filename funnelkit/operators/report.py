"""Segment report over the user-level funnel.

Every measure is built from a handful of additive sums (counts, flag sums, exact decimal sums),
so the report is one partial + final aggregation of the funnel and the ratios are computed on
the at most 64 aggregated rows. Coarser groupings (per variant, the full cube) re-aggregate those
sums instead of re-reading the funnel: the cube costs 16 tiny aggregations over <= 64 rows rather
than a 16-fold expansion of every user row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import rounded_ratio

DIMENSIONS = ["variant", "tier", "age_segment", "tenure"]
REPORT_ORDER = ["tenure", "age_segment", "variant", "tier"]

COUNT_MEASURES = ["total_users", "viewed", "confirmed", "adj_confirmed", "purchased"]
CONTACT_MEASURES = [
    "purchasers_review_expert", "purchasers_nonreview_expert", "purchasers_any_contact",
    "review_expert_rate_of_purchasers", "nonreview_expert_rate_of_purchasers", "any_contact_rate_of_purchasers",
]
ACTUAL_MEASURES = ["actual_base_revenue", "actual_incremental_revenue", "actual_total_revenue"]
PROJECTED_MEASURES = ["projected_base_revenue", "projected_incremental_revenue", "projected_total_revenue"]
RATE_MEASURES = [
    "reach_rate", "take_rate", "adjusted_take_rate", "complete_rate_of_view", "complete_rate_of_confirm",
    "purchase_rate_of_view", "purchase_rate_of_confirm",
]
STAGE_REVENUE_MEASURES = ["avg_rev_per_view", "avg_rev_per_confirm"]
MEASURES = COUNT_MEASURES + CONTACT_MEASURES + ACTUAL_MEASURES + PROJECTED_MEASURES + RATE_MEASURES + STAGE_REVENUE_MEASURES


def _when_bought(value: Column) -> Column:
    return F.when(F.col("purchase_flag") == 1, value).otherwise(F.lit(0))


def _bought_with(flag_column: str) -> Column:
    return F.sum(F.when((F.col("purchase_flag") == 1) & (F.col(flag_column) == 1), 1).otherwise(0))


def base_sums() -> list[Column]:
    """The additive sums every measure is derived from."""
    return [
        F.count("unit_id").alias("n"),
        F.sum("view_flag").alias("v"),
        F.sum("confirm_flag").alias("c"),
        F.sum("adjusted_confirm_flag").alias("a"),
        F.sum("complete_flag").alias("k"),
        F.sum("purchase_flag").alias("p"),
        _bought_with("contact_review_flag").alias("p_review"),
        _bought_with("contact_nonreview_flag").alias("p_nonreview"),
        _bought_with("contact_any_flag").alias("p_any"),
        F.sum(_when_bought(F.col("base_product_price"))).alias("bought_base"),
        F.sum(_when_bought(F.col("funnel_revenue"))).alias("bought_revenue"),
        F.sum(F.col("confirm_flag") * F.col("base_product_price")).alias("confirmed_base"),
        F.sum("pm_inc_rev").alias("offer_value"),
        F.sum("funnel_revenue").alias("revenue"),
    ]


SUM_COLUMNS = [
    "n", "v", "c", "a", "k", "p", "p_review", "p_nonreview", "p_any",
    "bought_base", "bought_revenue", "confirmed_base", "offer_value", "revenue",
]


def segment_sums(funnel: DataFrame, by: list[str]) -> DataFrame:
    """Additive sums per group of funnel rows (one shuffle of at most a few rows per task)."""
    return funnel.groupBy(*by).agg(*base_sums())


def rollup_sums(sums: DataFrame, by: list[str]) -> DataFrame:
    """Re-aggregate additive sums to a coarser grouping."""
    return sums.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def measure_columns() -> dict[str, Column]:
    """The 26 report measures from the additive sums, in report order."""
    n, v, c, a, k, p = (F.col(x) for x in ("n", "v", "c", "a", "k", "p"))
    return {
        "total_users": n.cast("bigint"),
        "viewed": v.cast("bigint"),
        "confirmed": c.cast("bigint"),
        "adj_confirmed": a.cast("double"),
        "purchased": p.cast("bigint"),
        "purchasers_review_expert": F.col("p_review").cast("bigint"),
        "purchasers_nonreview_expert": F.col("p_nonreview").cast("bigint"),
        "purchasers_any_contact": F.col("p_any").cast("bigint"),
        "review_expert_rate_of_purchasers": rounded_ratio(F.col("p_review"), p),
        "nonreview_expert_rate_of_purchasers": rounded_ratio(F.col("p_nonreview"), p),
        "any_contact_rate_of_purchasers": rounded_ratio(F.col("p_any"), p),
        "actual_base_revenue": F.col("bought_base").cast("double"),
        "actual_incremental_revenue": F.col("bought_revenue").cast("double"),
        "actual_total_revenue": (F.col("bought_revenue") + F.col("bought_base")).cast("double"),
        "projected_base_revenue": F.col("confirmed_base").cast("double"),
        "projected_incremental_revenue": F.col("offer_value").cast("double"),
        "projected_total_revenue": (F.col("offer_value") + F.col("confirmed_base")).cast("double"),
        "reach_rate": rounded_ratio(v, n),
        "take_rate": rounded_ratio(c, v),
        "adjusted_take_rate": rounded_ratio(a, v, scale=1),
        "complete_rate_of_view": rounded_ratio(k, v),
        "complete_rate_of_confirm": rounded_ratio(k, c),
        "purchase_rate_of_view": rounded_ratio(p, v),
        "purchase_rate_of_confirm": rounded_ratio(p, c),
        "avg_rev_per_view": rounded_ratio(F.col("revenue"), v, scale=2),
        "avg_rev_per_confirm": rounded_ratio(F.col("revenue"), c, scale=2),
    }


def measures_from_sums(sums: DataFrame, by: list[str], names: list[str] | None = None) -> DataFrame:
    cols = measure_columns()
    wanted = names if names is not None else MEASURES
    return sums.select(*by, *[cols[m].alias(m) for m in wanted])


def _segment_measures(funnel: DataFrame, names: list[str]) -> DataFrame:
    return measures_from_sums(segment_sums(funnel, DIMENSIONS), DIMENSIONS, names)


def funnel_counts(funnel: DataFrame) -> DataFrame:
    """Stage totals per segment: users, viewers, confirmers, weighted confirms, buyers."""
    return _segment_measures(funnel, COUNT_MEASURES)


def purchaser_contacts(funnel: DataFrame) -> DataFrame:
    """Number and share of buyers who contacted a review queue, an expert queue, or either."""
    return _segment_measures(funnel, CONTACT_MEASURES)


def actual_revenue(funnel: DataFrame) -> DataFrame:
    """Base (list price), incremental and total revenue of buyers."""
    return _segment_measures(funnel, ACTUAL_MEASURES)


def projected_revenue(funnel: DataFrame) -> DataFrame:
    """Revenue if every confirmer paid list price plus the winning offer's value."""
    return _segment_measures(funnel, PROJECTED_MEASURES)


def conversion_rates(funnel: DataFrame) -> DataFrame:
    """Seven stage-to-stage rates per segment."""
    return _segment_measures(funnel, RATE_MEASURES)


def revenue_per_stage(funnel: DataFrame) -> DataFrame:
    """Net funnel revenue (refunds included) per viewer and per confirmer."""
    return _segment_measures(funnel, STAGE_REVENUE_MEASURES)


def funnel_report(funnel: DataFrame) -> DataFrame:
    """All 26 measures per variant, tier, age band and tenure, sorted by tenure, age band,
    variant, tier."""
    return _segment_measures(funnel, MEASURES).orderBy(*REPORT_ORDER)


def funnel_report_by_variant(funnel: DataFrame) -> DataFrame:
    """The 26 measures per variant over the whole cohort, sorted by variant."""
    sums = rollup_sums(segment_sums(funnel, DIMENSIONS), ["variant"])
    return measures_from_sums(sums, ["variant"]).orderBy("variant")


def funnel_cube(funnel: DataFrame) -> DataFrame:
    """The 26 measures for all 16 subsets of the four dimensions. grouping_level has bit 8, 4,
    2, 1 set when variant, tier, age_segment, tenure is grouped; other dimensions are NULL."""
    sums = segment_sums(funnel, DIMENSIONS)
    cubed = sums.cube(*DIMENSIONS).agg(
        (F.lit(15) - F.grouping_id(*DIMENSIONS)).cast("int").alias("grouping_level"),
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
    )
    return measures_from_sums(cubed, ["grouping_level", *DIMENSIONS]).orderBy(
        F.col("grouping_level").desc(), *[F.col(d).asc_nulls_first() for d in DIMENSIONS]
    )
