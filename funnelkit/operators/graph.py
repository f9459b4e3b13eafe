"""Users linked through shared account keys, as connected components.

The graph is kept bipartite (user - key) instead of materialising user pairs, so a key shared
by many users costs one edge per user, never one per pair. Labels are propagated by minimum:
each round, every key takes the smallest label among its users and every user the smallest label
among its keys, then jumps to its label's own label (pointer jumping). A label is always a user
of the same component, labels only decrease, and they settle at the smallest user id of the
component; the jump lets a long chain of shared keys settle in a number of rounds near the
logarithm of its length instead of its length. Each round's labels are checkpointed to reliable
storage so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_key_edges(account_keys: DataFrame) -> DataFrame:
    """Distinct (account_key, unit_id) pairs of keys that map to two or more users."""
    pairs = (
        account_keys.where(F.col("unit_id").isNotNull() & F.col("account_key").isNotNull())
        .select("account_key", "unit_id")
        .distinct()
    )
    shared = pairs.groupBy("account_key").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= 2)
    return pairs.join(shared.select("account_key"), "account_key", "left_semi")


def propagate_min_labels(edges: DataFrame) -> DataFrame:
    """(unit_id, label) with label the smallest user id reachable through shared keys."""
    edges = edges.checkpoint()
    labels = edges.select("unit_id").distinct().withColumn("label", F.col("unit_id")).checkpoint()
    while True:
        key_min = edges.join(labels, "unit_id", "inner").groupBy("account_key").agg(F.min("label").alias("m"))
        hop = edges.join(key_min, "account_key", "inner").groupBy("unit_id").agg(F.min("m").alias("label"))
        jumped = hop.alias("u").join(hop.alias("l"), F.col("u.label") == F.col("l.unit_id"), "left")
        updated = jumped.select(
            F.col("u.unit_id").alias("unit_id"),
            F.least(F.col("u.label"), F.coalesce(F.col("l.label"), F.col("u.label"))).alias("label"),
        ).checkpoint()
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "unit_id", "inner")
            .where(F.col("n.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def shared_key_components(account_keys: DataFrame) -> DataFrame:
    """One row per user in a component of two or more users linked by shared account keys:
    unit_id, component_id (smallest user id of the component) and component size."""
    labels = propagate_min_labels(shared_key_edges(account_keys))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label", "inner").select(
        "unit_id", F.col("label").alias("component_id"), "size"
    )
