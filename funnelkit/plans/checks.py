"""Pre-run check jobs: each takes `(spark, root)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import checks
from funnelkit.sources import read_sources
from funnelkit.spec import UPSELL_SCREEN_TEST


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared versus found columns and types of every input; raises when any is not ok."""
    return checks.require_valid_schemas(checks.input_schema_check(spark, root))


def offer_rules_check(spark: SparkSession, root: str) -> DataFrame:
    """Problems found in the experiment's reference tables (none for consistent tables)."""
    s = read_sources(spark, root)
    return checks.offer_rules_check(
        s.experiment_variants, s.offer_rules, s.tier_prices, s.support_queues, UPSELL_SCREEN_TEST.experiment_id
    )
