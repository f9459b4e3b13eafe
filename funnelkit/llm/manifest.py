"""A Merkle manifest of a table: a hash tree over its records, with a proof for each of them.

Every node is labelled with the interval of leaf places that it covers. A node's ancestors are the
nodes whose intervals contain its own, and its sibling is what its parent's interval holds besides it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.running import with_places

LEVELS = 6  # levels of a tree that one family of neighbouring nodes spans
FAMILIES = 64  # families turned into rows at once
Node = tuple[int, int, str]  # the interval's start and end, and the digest


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record in hex: a dash for each null, else the value's length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _levels(nodes: list[Node], size: int) -> list[list[Node]]:
    """Neighbouring nodes and everything above them, up to LEVELS higher or the root of a tree of size leaves."""
    levels, whole = [nodes], nodes[-1][1] - nodes[0][0] == size
    while len(levels[-1]) > 1 or not whole and len(levels) <= LEVELS:
        below = levels[-1]
        pairs = [below[i : i + 2] for i in range(0, len(below), 2)]
        levels.append([(p[0][0], p[-1][1], sha256("".join(n[2] for n in p).encode()).hexdigest()) for p in pairs])
    return levels


def _paths(levels: list[list[Node]], path: list[str]) -> list[list[str]]:
    """The path of each node of the lowest level, given that of the only node of the highest.

    A path has a step for each level: < or > for a sibling on the left or right and its digest, or
    nothing where a node has no sibling.
    """
    parents, above = levels[-1], [path]
    for nodes in reversed(levels[:-1]):
        found, at = [], 0
        for low, high, digest in nodes:
            while parents[at][1] <= low:
                at += 1
            # What the parent covers on either side of this node belongs to the sibling.
            left, right = parents[at][0] < low, high < parents[at][1]
            sibling = nodes[len(found) - 1 if left else len(found) + 1][2] if left or right else ""
            found.append([("<" if left else ">" if right else "") + sibling, *above[at]])
        parents, above = nodes, found
    return above


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.StructArray, list[list[list[Node]]]]]:
    """Families in small batches, their members end to end, and the levels of each family."""
    for batch in (b.slice(i, FAMILIES) for b in batches for i in range(0, b.num_rows, FAMILIES)):
        members = batch["members"].flatten()
        nodes = [*zip(*(members.field(name).to_pylist() for name in ("low", "high", "digest")))]
        levels, start = [], 0
        for size, count in zip(batch["size"].to_pylist(), pc.list_value_length(batch["members"]).to_pylist()):
            levels.append(_levels(nodes[start : start + count], size))
            start += count
        yield batch, members, levels


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All families of the trees that stand on nodes, lowest first, and the roots: tree, size, low, high, digest.

    nodes has the leaves of any number of trees: tree, size, low, high, digest and item.
    """

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, levels in _families(batches):
            digests = pa.array([family[-1][0][2] for family in levels], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("tree", "size", "low", "high")), digests], top_names)

    top_names, width = ["tree", "size", "low", "high", "digest"], 1
    strata, roots = [], []
    while not strata or not nodes.isEmpty():
        width <<= LEVELS
        member = F.struct("low", "high", "digest", "item")
        families = nodes.groupBy("tree", "size", F.expr(f"low div {width}").alias("_bucket"))
        families = families.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.array_sort(F.collect_list(member)).alias("members"))
        strata.append(families.drop("_bucket").checkpoint())
        above = strata[-1].mapInArrow(tops, "tree string, size long, low long, high long, digest string").checkpoint()
        done = F.col("high") - F.col("low") == F.col("size")
        roots.append(above.where(done))
        nodes = above.where(~done).withColumn("item", F.lit(None).cast("string"))
    return strata, reduce(DataFrame.union, roots)


def _attach(strata: list[DataFrame], above: DataFrame) -> DataFrame:
    """item, digest, path and roots of every leaf, given path and roots of each tree's root in above.

    Going down, each family meets the node above it that covers the same interval.
    """

    def expand(item: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, members, levels in _families(batches):
                paths = [p for family, top in zip(levels, batch["path"].to_pylist()) for p in _paths(family, top)]
                owner = pa.array([i for i, family in enumerate(levels) for _ in family[0]], pa.int64())
                kept = [members.field(c) for c in ("low", "high", "digest", "item")]
                columns = [batch["tree"].take(owner), *kept, pa.array(paths, pa.list_(pa.string())), batch["roots"].take(owner)]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "low", "high", "digest", "item", "path", "roots"])

        return run

    ends = above
    for families in reversed(strata):
        item = families.schema["members"].dataType.elementType["item"].dataType.simpleString()
        schema = f"tree string, low long, high long, digest string, item {item}, path array<string>, roots array<string>"
        found = families.join(above, ["tree", "low", "high"]).mapInArrow(expand(item), schema)
        above = ends.unionByName(found.select(*ends.columns))
    return found.select("item", "digest", "path", "roots")


def prove(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The place of every row of docs in a hash tree over all of them, and whether a received copy fits it.

    Rows of one lang form a tree, in the order of doc_id; the roots of these trees, in the order of
    lang, form the tree of the whole table. Null comes first in both. Each two neighbours make a node,
    whose digest is that of their digests in hex, end to end; a node left over makes one by itself.
    received is the `record_digest` of doc_id, source, lang, n_chars and text as somebody else got
    them; by default, the row's own.

    Returns doc_id, leaf, subroot (of the lang), root, path, proof_sha256 (of the siblings' digests in
    hex, end to end, lowest first), folded_root (what received and the path lead to) and verified.
    Rows that repeat a doc_id are ordered by their digests; equal rows take neighbouring places. An
    empty table gives an empty result, and other columns are left out.
    """
    leaf = record_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # never null, in the same order
    copy = leaf if received is None else received
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), copy.alias("received"))
    leaves = with_places(leaves, "tree", ["doc_id", "digest"])
    high = (F.col("low") + 1).alias("high")
    leaves = leaves.select("tree", "size", "low", high, "digest", F.struct("doc_id", "received").alias("item"))
    strata, subroots = _grow(leaves)

    crown = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    crown = with_places(crown, "tree", ["item"]).select("tree", "size", "low", high, "digest", "item")
    levels, root = _grow(crown)
    none = F.array().cast("array<string>")
    top = _attach(levels, root.select("tree", "low", "high", none.alias("path"), F.array("digest").alias("roots")))
    top = top.select(F.col("item").alias("tree"), "path", F.concat(F.array("digest"), "roots").alias("roots"))
    proven = _attach(strata, subroots.join(top, "tree").select("tree", "low", "high", "path", "roots"))

    def fold(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        both = F.when(step.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling))
        return F.sha2(both.cast("binary"), 256)

    siblings = F.array_join(F.transform("path", lambda step: F.substring(step, 2, 64)), "")
    proven = proven.select(
        "item.doc_id",
        F.col("digest").alias("leaf"),
        F.get("roots", F.lit(0)).alias("subroot"),
        F.get("roots", F.lit(1)).alias("root"),
        "path",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        F.aggregate("path", F.col("item.received"), fold).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
