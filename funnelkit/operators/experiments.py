"""The funnel of many experiments at once, who leaves on the way into the cohort, and how experiments interact.

Variants, rules, tiers and queues are joined as tables here, so their number is free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import day_of, flag
from funnelkit.functions.stats import two_sided_p_value
from funnelkit.operators import funnel
from funnelkit.operators.activity import contact_unit_id, is_confirm, is_view, staged_clicks, unit_revenue, user_keys
from funnelkit.operators.cohort import variant_name
from funnelkit.operators.report import DIMENSIONS, MEASURES, measures_from_sums, segment_sums
from funnelkit.sources import Sources
from funnelkit.spec import ExperimentConfig, ExperimentSpec

OUTCOMES = ["outside_window", "no_account", "tenure", "tier", "kept"]
MEMBER = ["unit_id", "experiment_id", "variant_id"]


def members(assignments: DataFrame, variants: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Distinct users assigned to any of variants in the window of spec, with the variant's columns."""
    day = day_of("assigned_at")
    rows = assignments.where(F.col("unit_id").isNotNull() & day.between(F.lit(spec.start_date), F.lit(spec.last_assignment_day)))
    return rows.select(*MEMBER).distinct().join(variants, ["experiment_id", "variant_id"])


def _segments(sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """Distinct segments of each user's eligible accounts, with the tier's price and whether it is a top one."""
    eligible = (F.col("product_year") == spec.product_year) & F.col("tenure").isin(list(spec.tenures))
    age = F.when(F.col("age") <= spec.age_cutoff, F.lit(spec.young_label)).otherwise(F.lit(spec.old_label))
    rows = sources.account_master.where(eligible)
    rows = rows.select("unit_id", "tier", age.alias("age_segment"), "tenure", flag(F.col("completed_at").isNotNull()).alias("raw_complete_flag"))
    return rows.distinct().join(sources.tier_prices, "tier")


def _contacts(sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """Per user, whether a handled contact reached a review or an expert queue."""
    countries = list(spec.countries)
    there = F.upper("agent_country").isin(countries) | F.upper("skill_country").isin(countries)
    rows = sources.care_contacts.where((day_of("started_at") >= F.lit(spec.start_date)) & there & (F.col("handled") == 1))
    rows = rows.where(F.col("business_unit") == spec.business_unit).select(contact_unit_id().alias("unit_id"), "queue")
    rows = rows.where("unit_id is not null").distinct().join(sources.support_queues, "queue")
    groups = {"contact_review": spec.review_group, "contact_nonreview": spec.expert_group}
    return rows.groupBy("unit_id").agg(*[F.max(flag(F.col("queue_group") == group)).alias(name) for name, group in groups.items()])


def _touches(sources: Sources, variants: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per user and variant: each accepting action on the variant's page, and whether the page was viewed.

    Clicks are read once for all experiments and reduced per account key, page and action before any
    join that could multiply them.
    """
    spec, action = cfg.spec, F.when(is_confirm(cfg), F.col("action")).alias("action")
    viewed = is_view(cfg) & (F.col("product_year") == spec.product_year)
    rows = sources.click_events.where((day_of("event_at") >= F.lit(spec.start_date)) & (viewed | is_confirm(cfg)))
    rows = rows.join(variants.select("page").distinct(), "page", "left_semi")
    rows = staged_clicks(rows, sources.staged_events).where("account_key is not null")
    rows = rows.groupBy("account_key", "page", action).agg(F.max(flag(viewed)).alias("viewed"))
    return rows.join(user_keys(sources.account_keys), "account_key").join(variants, "page")


def unit_funnels(sources: Sources, variants: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """The user-level funnel of every experiment in variants: experiment_id and the columns of the funnel table.

    spec gives the dates, years and names that all experiments share. A user in several experiments
    has rows in each; a variant without rules has viewers but no confirmers.
    """
    cfg = ExperimentConfig(spec, (), (), (), (), ())
    variants = variants.select("experiment_id", "variant_id", F.col("variant_name").alias("variant"), "page")
    touches = _touches(sources, variants, cfg)
    clicked = touches.join(sources.offer_rules, ["experiment_id", "variant_id", "action"], "left")
    rule = F.when(F.col("priority").isNotNull(), F.struct("priority", "rule_id", "weight", "weight_top_tier", "offer_value", "offer_value_top_tier"))
    own = clicked.groupBy(*MEMBER).agg(F.max("viewed").alias("viewed"), F.min(rule).alias("won"))
    named = {column: (F.col("variant") == name) & (F.col("offer") == offer) for column, name, offer in spec.subtypes}
    rows = members(sources.assignments, variants.drop("page"), spec).join(_segments(sources, spec), "unit_id")
    rows = rows.join(own, MEMBER, "left")
    if named:
        subtypes = clicked.where("offer is not null").groupBy("unit_id", "experiment_id")
        rows = rows.join(subtypes.agg(*[F.max(flag(test)).alias(c) for c, test in named.items()]), ["unit_id", "experiment_id"], "left")
    rows = rows.join(unit_revenue(sources.revenue_lines, sources.listed_products, cfg), "unit_id", "left")
    rows = rows.join(_contacts(sources, spec), "unit_id", "left")

    def of_rule(column: str, kind: str):
        value = F.when(F.col("top_tier"), F.col(f"won.{column}_top_tier")).otherwise(F.col(f"won.{column}"))
        return F.when(F.col("confirm_flag") == 1, value).otherwise(F.lit(0)).cast(kind)

    rows = rows.withColumns(
        {"view_flag": flag(F.col("viewed") == 1), "confirm_flag": flag((F.col("viewed") == 1) & F.col("won").isNotNull())}
        | {column: F.coalesce(column, F.lit(0)) for column in named}
        | {"base_product_price": F.col("base_price")}
    )
    rows = rows.withColumns({"adjusted_confirm_flag": of_rule("weight", funnel.WEIGHT_TYPE), "pm_inc_rev": of_rule("offer_value", "int")})
    rows = rows.transform(funnel.gated_completion).transform(funnel.gated_purchase)
    rows = rows.transform(funnel.attributed_revenue).transform(funnel.contact_indicators)
    return rows.select("experiment_id", *funnel.unit_funnel_columns(cfg))


def reports_by_experiment(funnels: DataFrame) -> DataFrame:
    """The 26 measures per experiment, variant, tier, age band and tenure."""
    by = ["experiment_id", *DIMENSIONS]
    return measures_from_sums(segment_sums(funnels, by), by, MEASURES)


def cohort_attrition(assignments: DataFrame, account_master: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per variant and outcome, how many assigned users the first failing eligibility rule takes away.

    All outcomes have a row, also without users; share is of the variant's users, null without any.
    """
    spec = cfg.spec
    inside = day_of("assigned_at").between(F.lit(spec.start_date), F.lit(spec.last_assignment_day))
    assigned = assignments.where((F.col("experiment_id") == spec.experiment_id) & F.col("unit_id").isNotNull())
    assigned = assigned.groupBy("unit_id", variant_name(cfg).alias("variant")).agg(F.max(flag(inside)).alias("inside"))
    tenure = F.col("tenure").isin(list(spec.tenures))
    tier = F.col("tier").isin([t.name for t in cfg.tiers])
    # How many of the rules after one another the user's best account row passes.
    passed = F.when(tenure & tier, 3).when(tenure, 2).otherwise(1)
    accounts = account_master.where(F.col("product_year") == spec.product_year).groupBy("unit_id").agg(F.max(passed).alias("passed"))
    reached = F.when(F.col("inside") == 1, F.coalesce("passed", F.lit(0)) + 1).otherwise(0)
    pairs = assigned.where("variant is not null").join(accounts, "unit_id", "left")
    counts = pairs.groupBy("variant", reached.alias("at")).agg(F.count(F.lit(1)).alias("users"))
    grid = assignments.sparkSession.createDataFrame(
        [(v.name, i, outcome) for v in cfg.variants for i, outcome in enumerate(OUTCOMES)], "variant string, at int, outcome string"
    )
    users = F.coalesce("users", F.lit(0)).cast("long")
    found = grid.join(counts, ["variant", "at"], "left").select("variant", "outcome", users.alias("users"))
    total = F.sum("users").over(Window.partitionBy("variant"))
    return found.withColumn("share", F.when(total > 0, F.col("users") / total))


def experiment_interaction(unit_funnel: DataFrame, assignments: DataFrame, variants: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Whether a treatment's purchase lift differs between the groups of another experiment on the same users.

    One row per treatment and non-control variant of every other experiment. The interaction is the lift
    within that variant less the lift within the other experiment's control. What needs the purchase
    share of an empty group is null.
    """
    others = variants.where(F.col("experiment_id") != cfg.spec.experiment_id)
    buyers = unit_funnel.groupBy("unit_id", "variant").agg(F.count(F.lit(1)).alias("n"), F.sum("purchase_flag").alias("bought"))
    joined = buyers.join(members(assignments, others, cfg.spec), "unit_id")
    groups = joined.groupBy("variant", "variant_id").agg(F.sum("n").alias("n"), F.sum("bought").alias("bought")).checkpoint()

    def group(name: str, variant: str, other: str) -> tuple[DataFrame, list[str]]:
        keys = [F.col("variant").alias(variant), F.col("variant_id").alias(other)]
        return groups.select(*keys, F.col("n").alias(f"n_{name}"), (F.col("bought") / F.col("n")).alias(f"p_{name}")), [variant, other]

    treatments = F.explode(F.array(*[F.lit(v.name) for v in cfg.variants if v != cfg.control]).cast("array<string>"))
    controls = others.where("is_control").select("experiment_id", F.col("variant_id").alias("other_control"))
    rows = others.where("not is_control").join(controls, "experiment_id", "left")
    rows = rows.withColumn("variant", treatments).withColumn("control", F.lit(cfg.control.name))
    for name, variant, other in (("vw", "variant", "variant_id"), ("cw", "control", "variant_id"), ("vk", "variant", "other_control"), ("ck", "control", "other_control")):
        found, keys = group(name, variant, other)
        rows = rows.join(found, keys, "left")
    spread = sum((F.col(f"p_{g}") * (1 - F.col(f"p_{g}")) / F.col(f"n_{g}") for g in ("vw", "cw", "vk", "ck")), F.lit(0.0))
    rows = rows.withColumns({"lift": F.col("p_vw") - F.col("p_cw"), "lift_in_control": F.col("p_vk") - F.col("p_ck"), "spread": spread})
    rows = rows.withColumn("interaction", F.col("lift") - F.col("lift_in_control"))
    rows = rows.withColumn("z", F.when(F.col("spread") > 0, F.col("interaction") / F.sqrt("spread")))
    return rows.select(
        "variant",
        F.col("experiment_id").alias("other_experiment_id"),
        F.col("variant_name").alias("other_variant"),
        F.coalesce("n_vw", F.lit(0)).cast("long").alias("n_rows"),
        "lift",
        "lift_in_control",
        "interaction",
        "z",
        two_sided_p_value(F.col("z")).alias("p_value"),
    )
