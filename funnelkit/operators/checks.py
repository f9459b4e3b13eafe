"""Pre-run checks: input tables carry their declared columns and types, and the experiment's
reference tables are consistent. Both stop a report run that would otherwise produce wrong
numbers quietly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from funnelkit.sources import SCHEMAS, schema_of, table_path

CHECK_SCHEMA = (
    "table_name string, column_name string, expected_type string, found_type string, status string, row_count bigint"
)


def _type_name(data_type) -> str:
    # Documented timestamps carry no zone; both Spark timestamp types satisfy them.
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return data_type.simpleString()


def column_statuses(name: str, declared: StructType, found: StructType) -> list[tuple]:
    """(table, column, expected type, found type, status) for one table's schemas."""
    found_by_name = {f.name: f for f in found.fields}
    declared_names = {f.name for f in declared.fields}
    out = []
    for f in declared.fields:
        expected = _type_name(f.dataType)
        got = found_by_name.get(f.name)
        if got is None:
            out.append((name, f.name, expected, None, "missing"))
        else:
            found_name = got.dataType.simpleString()
            status = "ok" if _type_name(got.dataType) == expected else "mismatch"
            out.append((name, f.name, expected, found_name, status))
    for f in found.fields:
        if f.name not in declared_names:
            out.append((name, f.name, None, f.dataType.simpleString(), "extra"))
    return out


def input_schema_check(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """One row per (table, declared column) plus one per undeclared column found, with the type
    read from the files, a status, and the table's row count. Schemas come from file footers;
    row counts are one Spark job over all tables (Parquet answers counts from metadata)."""
    raw = {name: spark.read.parquet(table_path(root, name)) for name in tables}
    statuses = [row for name in tables for row in column_statuses(name, schema_of(name), raw[name].schema)]
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in raw.items()],
    )
    meta = spark.createDataFrame(
        statuses, "table_name string, column_name string, expected_type string, found_type string, status string"
    )
    return meta.join(counts, "table_name", "left").select(*[c.split()[0] for c in CHECK_SCHEMA.split(", ")])


def require_valid_schemas(check: DataFrame) -> DataFrame:
    """Raise if any input column is missing, extra or mistyped; return the check otherwise."""
    bad = check.where(F.col("status") != "ok").limit(20).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.status}" for r in bad)
        raise ValueError(f"input schemas do not match their declarations: {detail}")
    return check


def offer_rules_check(
    experiment_variants: DataFrame,
    offer_rules: DataFrame,
    tier_prices: DataFrame,
    support_queues: DataFrame,
    experiment_id: int,
) -> DataFrame:
    """One row per problem in the reference tables: duplicate rule priority within a variant,
    a rule for a variant unknown to its experiment, a variant of the experiment with no rule, two
    variants of one experiment sharing a page, an experiment without or with several controls,
    and no top tier. `subject` names the offending id or value."""
    problems = []
    dup_priority = (
        offer_rules.groupBy("variant_id", "priority").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    )
    problems.append(dup_priority.select(F.lit("duplicate_priority").alias("problem"), F.col("variant_id").cast("string").alias("subject")))
    unknown = offer_rules.join(
        experiment_variants.select("variant_id", "experiment_id"), ["variant_id", "experiment_id"], "left_anti"
    )
    problems.append(unknown.select(F.lit("unknown_variant").alias("problem"), F.col("rule_id").cast("string").alias("subject")))
    without_rule = experiment_variants.where(F.col("experiment_id") == F.lit(experiment_id)).join(
        offer_rules.select("variant_id"), "variant_id", "left_anti"
    )
    problems.append(
        without_rule.select(F.lit("variant_without_rule").alias("problem"), F.col("variant_id").cast("string").alias("subject"))
    )
    dup_page = (
        experiment_variants.groupBy("experiment_id", "page").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    )
    problems.append(dup_page.select(F.lit("duplicate_page").alias("problem"), F.col("page").alias("subject")))
    controls = experiment_variants.groupBy("experiment_id").agg(
        F.sum(F.when(F.col("is_control"), 1).otherwise(0)).alias("controls")
    )
    problems.append(
        controls.where(F.col("controls") == 0).select(
            F.lit("no_control").alias("problem"), F.col("experiment_id").cast("string").alias("subject")
        )
    )
    problems.append(
        controls.where(F.col("controls") > 1).select(
            F.lit("many_controls").alias("problem"), F.col("experiment_id").cast("string").alias("subject")
        )
    )
    top = tier_prices.agg(F.max(F.when(F.col("top_tier"), 1).otherwise(0)).alias("has_top"))
    problems.append(
        top.where(F.coalesce(F.col("has_top"), F.lit(0)) == 0).select(
            F.lit("no_top_tier").alias("problem"), F.lit("tier_prices").alias("subject")
        )
    )
    # support_queues is consistent by construction of its key; it is read so a missing table fails here
    problems.append(
        support_queues.where(F.lit(False)).select(F.lit("").alias("problem"), F.lit("").alias("subject"))
    )
    return reduce(DataFrame.unionByName, problems).distinct()


def require_consistent_reference(problems: DataFrame) -> None:
    """Stop a run when the reference tables have any problem."""
    found = problems.limit(20).collect()
    if found:
        raise ValueError("reference tables are inconsistent: " + ", ".join(f"{r.problem} {r.subject}" for r in found))
