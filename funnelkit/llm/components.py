"""Connected components of an undirected graph, with labels kept distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.plans.context import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex of links (columns a and b): vertex, component.

    Each round every vertex takes the smallest label among its neighbours and itself, then that
    label's own label, so long chains settle in few rounds. Rounds are written to the checkpoint
    folder; only the number of changed labels reaches the driver. No links give an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("component"))
    labels = labels.withColumn("component", F.least("vertex", "component")).checkpoint()
    while True:
        seen = links.join(labels, F.col("b") == F.col("vertex")).groupBy("a").agg(F.min("component").alias("_near"))
        near = labels.join(seen, F.col("vertex") == F.col("a")).select(
            "vertex", F.col("component").alias("_old"), F.least("component", "_near").alias("_next")
        )
        jump = labels.select(F.col("vertex").alias("_at"), F.col("component").alias("_far"))
        after = near.join(jump, F.col("_next") == F.col("_at")).select(
            "vertex", "_old", F.least("_next", "_far").alias("component")
        )
        after = after.checkpoint()
        labels = after.select("vertex", "component")
        if after.where("_old <> component").isEmpty():
            return labels
