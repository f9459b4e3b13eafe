"""Declared input schemas and the bundle of input DataFrames.

Every input is read with its declared schema, so a renamed or retyped column fails at the scan
instead of silently changing a measure. The raw tables may hold NULL in any column and repeated
rows; nothing here assumes a unique key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared columns and types of the twelve inputs, in table order.
SCHEMAS: dict[str, str] = {
    "assignments": "unit_id BIGINT, experiment_id BIGINT, variant_id BIGINT, assigned_at TIMESTAMP_NTZ",
    "experiment_variants": "variant_id BIGINT, experiment_id BIGINT, variant_name STRING, page STRING, is_control BOOLEAN",
    "account_master": (
        "unit_id BIGINT, product_year INT, tier STRING, age INT, tenure STRING, completed_at TIMESTAMP_NTZ"
    ),
    "tier_prices": "tier STRING, base_price INT, top_tier BOOLEAN",
    "click_events": (
        "event_id BIGINT, load_date DATE, account_key BIGINT, product_year INT, event_at TIMESTAMP_NTZ, "
        "page STRING, event_name STRING, action STRING"
    ),
    "staged_events": "event_id BIGINT, load_date DATE",
    "account_keys": "account_key BIGINT, unit_id BIGINT",
    "offer_rules": (
        "rule_id INT, experiment_id BIGINT, variant_id BIGINT, priority INT, action STRING, offer STRING, "
        "weight DECIMAL(3,1), weight_top_tier DECIMAL(3,1), offer_value INT, offer_value_top_tier INT"
    ),
    "revenue_lines": (
        "unit_id BIGINT, fiscal_year INT, sale_date DATE, promo STRING, item_id BIGINT, amount DECIMAL(18,2)"
    ),
    "listed_products": "item_id BIGINT, product_name STRING, listed BOOLEAN",
    "care_contacts": (
        "unit_id STRING, started_at TIMESTAMP_NTZ, queue STRING, agent_country STRING, skill_country STRING, "
        "business_unit STRING, handled INT"
    ),
    "support_queues": "queue STRING, queue_group STRING",
}

RAW_TABLES = (
    "assignments", "account_master", "account_keys", "click_events", "staged_events", "revenue_lines", "care_contacts",
)
REFERENCE_TABLES = ("experiment_variants", "offer_rules", "tier_prices", "listed_products", "support_queues")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input from `root` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The twelve inputs of the funnel, as lazily scanned DataFrames."""

    assignments: DataFrame
    experiment_variants: DataFrame
    account_master: DataFrame
    tier_prices: DataFrame
    click_events: DataFrame
    staged_events: DataFrame
    account_keys: DataFrame
    offer_rules: DataFrame
    revenue_lines: DataFrame
    listed_products: DataFrame
    care_contacts: DataFrame
    support_queues: DataFrame

    def replace(self, **changes: DataFrame) -> Sources:
        return replace(self, **changes)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_sources(spark: SparkSession, root: str) -> Sources:
    """Scan all twelve inputs under `root` (one `<name>.parquet` per table)."""
    return Sources(**{name: read_table(spark, root, name) for name in SCHEMAS})
