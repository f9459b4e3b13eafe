"""Settings of one upsell-screen experiment.

`ExperimentSpec` holds the constants a report run needs (experiment id, windows, years, event
names, filters). `ExperimentConfig` adds the rows of the small reference tables (variants,
offer rules, tiers, support queues) that the operators turn into column expressions. Reference tables are configuration, not facts: they are read with a hard row cap,
so a table that has grown past configuration size fails loudly instead of being pulled into the
Spark driver.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Reference tables larger than this are not treated as configuration.
MAX_CONFIG_ROWS = 1000


@dataclass(frozen=True)
class ExperimentSpec:
    """Constants of one experiment run."""

    experiment_id: int
    start_date: dt.date
    as_of: dt.date | None  # None: today, as a scheduled daily run would use
    product_year: int
    fiscal_year: int
    tenures: tuple[str, ...]
    age_cutoff: int
    young_label: str
    old_label: str
    view_event: str
    confirm_event: str
    excluded_promos: tuple[str, ...]
    countries: tuple[str, ...]
    business_unit: str
    review_group: str
    expert_group: str
    # (output column, variant name, offer) of the ungated confirm sub-type flags
    subtypes: tuple[tuple[str, str, str], ...]
    control_name: str
    heavy_account_share: float = 0.05
    session_gap_minutes: int = 30
    report_end: dt.date | None = None  # last day of daily series; None: as_of + 14 days

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of if self.as_of is not None else dt.date.today()

    @property
    def last_assignment_day(self) -> dt.date:
        """Assignments count up to the day before as_of."""
        return self.as_of_date - dt.timedelta(days=1)

    @property
    def series_end(self) -> dt.date:
        return self.report_end if self.report_end is not None else self.as_of_date + dt.timedelta(days=14)

    def with_as_of(self, as_of: dt.date) -> ExperimentSpec:
        return replace(self, as_of=as_of)


# The tax-filing upsell-screen test: four variants, control "chart".
UPSELL_SCREEN_TEST = ExperimentSpec(
    experiment_id=52113,
    start_date=dt.date(2025, 3, 3),
    as_of=dt.date(2025, 3, 31),
    product_year=2024,
    fiscal_year=2025,
    tenures=("New", "Returning"),
    age_cutoff=25,
    young_label="25U",
    old_label="26O",
    view_event="screen:viewed",
    confirm_event="screen:engaged",
    excluded_promos=("under25_deal", "switch_bonus"),
    countries=("CA", "CAN"),
    business_unit="cx",
    review_group="review",
    expert_group="expert",
    subtypes=(
        ("is_premium_confirm", "chart", "premium"),
        ("is_lite_chart_lite_confirm", "lite_chart", "lite"),
        ("is_lite_chart_full_confirm", "lite_chart", "full"),
    ),
    control_name="chart",
    report_end=dt.date(2025, 4, 14),
)


@dataclass(frozen=True)
class Variant:
    variant_id: int
    name: str
    page: str
    is_control: bool


@dataclass(frozen=True)
class OfferRule:
    rule_id: int
    variant_id: int
    priority: int
    action: str
    offer: str
    weight: Decimal
    weight_top_tier: Decimal
    offer_value: int
    offer_value_top_tier: int

    @property
    def column(self) -> str:
        return f"confirm_rule_{self.rule_id}"


@dataclass(frozen=True)
class Tier:
    name: str
    base_price: int
    top_tier: bool


@dataclass(frozen=True)
class ExperimentConfig:
    """An `ExperimentSpec` plus the reference rows that configure it."""

    spec: ExperimentSpec
    variants: tuple[Variant, ...]
    rules: tuple[OfferRule, ...]
    tiers: tuple[Tier, ...]
    review_queues: tuple[str, ...]
    expert_queues: tuple[str, ...]

    @property
    def pages(self) -> list[str]:
        return [v.page for v in self.variants]

    @property
    def control(self) -> Variant:
        return next(v for v in self.variants if v.name == self.spec.control_name)

    def variant(self, name: str) -> Variant:
        return next(v for v in self.variants if v.name == name)

    def rules_of(self, variant: Variant) -> list[OfferRule]:
        """Rules of one variant, winning order first (lowest priority number)."""
        return sorted((r for r in self.rules if r.variant_id == variant.variant_id), key=lambda r: r.priority)

    def view_column(self, variant: Variant) -> str:
        return f"view_{variant.name}"

    @property
    def view_columns(self) -> list[str]:
        return [self.view_column(v) for v in self.variants]

    @property
    def rule_columns(self) -> list[str]:
        return [r.column for r in self.rules]

    def subtype_rules(self) -> list[tuple[str, OfferRule | None]]:
        out = []
        for column, variant_name, offer in self.spec.subtypes:
            variant = self.variant(variant_name)
            rule = next((r for r in self.rules_of(variant) if r.offer == offer), None)
            out.append((column, rule))
        return out

    def with_spec(self, spec: ExperimentSpec) -> ExperimentConfig:
        return replace(self, spec=spec)


def _bounded_tables(tables: dict[str, tuple[DataFrame, int]]) -> dict[str, list[Row]]:
    """Rows of several small tables in one Spark job. Each table is cut at its cap plus one row
    before the union, so at most the caps' sum of rows reaches the driver; a table over its cap
    is an error, not configuration."""
    parts = [
        df.limit(cap + 1).select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, (df, cap) in tables.items()
    ]
    collected = reduce(DataFrame.unionByName, parts).collect()
    out: dict[str, list[Row]] = {name: [] for name in tables}
    for r in collected:
        values = json.loads(r.row, parse_float=Decimal)
        columns = tables[r.table_name][0].columns
        out[r.table_name].append(Row(**{c: values.get(c) for c in columns}))
    for name, (_, cap) in tables.items():
        if len(out[name]) > cap:
            raise ValueError(f"reference table {name} has more than {cap} rows; it is not configuration")
    return out


def load_config(sources, spec: ExperimentSpec) -> ExperimentConfig:
    """Read the reference tables of `sources` for `spec.experiment_id` (bounded reads, one job)."""
    rows = _bounded_tables({
        "experiment_variants": (
            sources.experiment_variants.where(F.col("experiment_id") == spec.experiment_id), MAX_CONFIG_ROWS
        ),
        "offer_rules": (sources.offer_rules.where(F.col("experiment_id") == spec.experiment_id), MAX_CONFIG_ROWS),
        "tier_prices": (sources.tier_prices, MAX_CONFIG_ROWS),
        "support_queues": (sources.support_queues, MAX_CONFIG_ROWS),
    })
    variants = tuple(
        sorted(
            (
                Variant(int(r.variant_id), r.variant_name, r.page, bool(r.is_control))
                for r in rows["experiment_variants"]
            ),
            key=lambda v: v.variant_id,
        )
    )
    if not variants:
        raise ValueError(f"experiment {spec.experiment_id} has no variants")
    known = {v.variant_id for v in variants}
    rules = tuple(
        sorted(
            (
                OfferRule(
                    int(r.rule_id), int(r.variant_id), int(r.priority), r.action, r.offer,
                    Decimal(r.weight), Decimal(r.weight_top_tier), int(r.offer_value), int(r.offer_value_top_tier),
                )
                for r in rows["offer_rules"]
                if int(r.variant_id) in known
            ),
            key=lambda r: r.rule_id,
        )
    )
    tiers = tuple(
        sorted(
            (Tier(r.tier, int(r.base_price), bool(r.top_tier)) for r in rows["tier_prices"]),
            key=lambda t: t.base_price,
        )
    )
    queue_rows = rows["support_queues"]
    review = tuple(sorted(r.queue for r in queue_rows if r.queue_group == spec.review_group))
    expert = tuple(sorted(r.queue for r in queue_rows if r.queue_group == spec.expert_group))
    return ExperimentConfig(spec, variants, rules, tiers, review, expert)
