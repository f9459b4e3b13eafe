"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

A sketch has a register for each of 128 buckets of shingle hashes: the leading zeros of the bucket's
smallest hash and the ten bits after them. Bands of registers propose candidates, sketches estimate
their similarity, and links are confirmed on the full shingle sets. Documents with equal sets are one
vertex from the start, so copies never meet as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.text_arrays import mixed, shingle_hashes, small_batches
from funnelkit.plans.context import ensure_checkpoint_dir

REGISTERS = 128
REGISTER_BITS = 57  # of a 64-bit hash, after the 7 bits that choose the register
MANTISSA_BITS = 10
EMPTY = 0xFFFF
BAND_REGISTERS = 5
BANDS = REGISTERS // BAND_REGISTERS
HUBS = 4
BLOCK = 256
BATCH_BYTES = 1 << 20  # of text at once; the arrays made of it take some fifty times as much
MARGIN = 5.0  # standard deviations by which an estimate may fall short before a pair is dropped


def _registers(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A row of compressed registers for each text; monotone in the smallest hash of each bucket."""
    none = np.uint64(1 << REGISTER_BITS)
    smallest = np.full(texts * REGISTERS, none)
    bucket = (hashes >> np.uint64(REGISTER_BITS)).astype(np.int64)
    np.minimum.at(smallest, owner * REGISTERS + bucket, (hashes & (none - np.uint64(1))) | np.uint64(1 << MANTISSA_BITS))
    # The exponent of a double is the position of the leading one, its first mantissa bits follow.
    bits = smallest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    lowest = np.uint64((1023 + MANTISSA_BITS) << MANTISSA_BITS)
    return np.where(smallest == none, EMPTY, bits - lowest).astype(np.uint16).reshape(texts, REGISTERS)


def _chance(na: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Probability that the registers of two disjoint sets of these sizes collide.

    Smallest hashes are nearly exponential; the sum runs over the octaves that leading zeros tell
    apart, each cut into 2^MANTISSA_BITS cells.
    """
    a, b = np.maximum(na, 1) / REGISTERS, np.maximum(nb, 1) / REGISTERS
    low = 0.5 ** np.arange(1, 40)
    total = (a + b)[:, None]
    inside = np.exp(-total * low) - np.exp(-2 * total * low)
    return (inside * low).sum(1) * a * b / (a + b) / 2**MANTISSA_BITS


def estimate(sa: np.ndarray, sb: np.ndarray, na: np.ndarray, nb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collision-corrected Jaccard estimates of rows of sketches, and how many registers they rest on."""
    used = ((sa != EMPTY) | (sb != EMPTY)).sum(1)
    equal = ((sa == sb) & (sa != EMPTY)).sum(1)
    chance = _chance(na, nb)
    return (equal / np.maximum(used, 1) - chance) / (1 - chance), used


def _may_link(found: np.ndarray, used: np.ndarray, similarity: float) -> np.ndarray:
    spread = np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))
    return found >= similarity - MARGIN * spread


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    hashes, offsets = shingle_hashes(batch["text"], words, lower=True)
    for start, end in zip(offsets, offsets[1:]):
        yield np.unique(hashes[start:end])


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_key (a digest of the shingle set, null if empty), sketch and bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=BATCH_BYTES):
            sets = [*_sets(batch, words)]
            sizes = np.array([len(s) for s in sets])
            rows = _registers(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
            banded = rows[:, : BANDS * BAND_REGISTERS].reshape(len(sets), BANDS, BAND_REGISTERS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
            for i in range(BAND_REGISTERS):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, i] + np.uint64(1))
            filled = (banded != EMPTY).any(2)
            bands = [key[full].view(np.int64) for key, full in zip(keys, filled)]
            columns = [
                batch["doc_id"],
                batch["text_hash"],
                pa.array(sizes, pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([row.tobytes() for row in rows], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_key", "sketch", "bands"])

    schema = "doc_id long, text_hash long, n_shingles long, set_key binary, sketch binary, bands array<long>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """set_key and the sorted shingle hashes of one document for each row of wanted (set_key, first_id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=BATCH_BYTES):
            sets = [*_sets(batch, words)]
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_key, sets), pa.binary()), shingles], ["set_key", "shingles"])

    chosen = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    found = chosen.mapInArrow(run, "set_key binary, shingles array<long>")
    # Rows that repeat a doc_id with another text, or with the same one, bring sets that weren't asked for.
    return found.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(F.any_value("shingles").alias("shingles"))


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of set keys whose sketches leave it open that they are similar enough, and the estimate.

    One step estimates and filters. A filter on a Python function's result would call it a second time,
    in a second worker process for each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(b"".join(batch[s].to_pylist()), np.uint16) for s in ("sketch_a", "sketch_b")]
            sizes = [batch[n].to_numpy() for n in ("n_shingles_a", "n_shingles_b")]
            found, used = estimate(*[row.reshape(-1, REGISTERS) for row in rows], *sizes)
            likely = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found)], ["a", "b", "likeness"])
            yield likely.filter(pa.array(_may_link(found, used, similarity) & (found >= 0)))

    both = _with_both(pairs, sets.select("set_key", "sketch", "n_shingles"))
    both = both.select("a", "b", "sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b")
    return both.mapInArrow(run, "a binary, b binary, likeness double")


def _confirmed(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """Rows of pairs whose set keys a and b stand for sets that are similar enough in full."""
    both = _with_both(pairs, full.select("set_key", "shingles"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(_similar(shared, F.size("shingles_a") + F.size("shingles_b") - shared, similarity)).select(*pairs.columns)


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """labels (vertex, component) after joining the components that links (a, b) name."""
    into = connected_components(links).select(F.col("vertex").alias("component"), F.col("component").alias("_into"))
    merged = labels.join(into, "component", "left")
    return merged.select("vertex", F.coalesce("_into", "component").alias("component")).checkpoint()


def _with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    sides = [sets.select(*[F.col(old).alias(f"{old}_{side}") for old in sets.columns]) for side in "ab"]
    return pairs.join(sides[0], F.col("a") == F.col("set_key_a")).join(sides[1], F.col("b") == F.col("set_key_b"))


def _similar(shared: Column, united: Column, similarity: float) -> Column:
    """shared / united >= similarity in whole percents, without rounding."""
    return 100 * shared.cast("long") >= round(100 * similarity) * united.cast("long")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    owners = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    common = np.intersect1d(*flat)
    counts = np.zeros((len(left), len(right)), np.float32)
    for columns in np.array_split(common, len(common) // 4096 + 1):
        sides = []
        for sets, values, owner in zip((left, right), flat, owners):
            at = np.minimum(np.searchsorted(columns, values), max(len(columns) - 1, 0))
            has = columns[at] == values if len(columns) else np.zeros(len(values), bool)
            side = np.zeros((len(sets), len(columns)), np.float32)
            side[owner[has], at[has]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts.astype(np.int64)


def _forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns of links that connect all that linked connects, fewer than rows and columns together."""
    new = [np.ones(side, bool) for side in linked.shape]
    ends: tuple[list[int], list[int]] = ([], [])
    for start in np.flatnonzero(linked.any(1)):
        stack = [(0, int(start))] if new[0][start] else []
        new[0][start] = False
        while stack:
            side, at = stack.pop()
            found = np.flatnonzero((linked[:, at] if side else linked[at]) & new[1 - side])
            new[1 - side][found] = False
            ends[side].extend([at] * len(found))
            ends[1 - side].extend(found.tolist())
            stack.extend((1 - side, other) for other in found.tolist())
    return ends


def _left_over(crowded: DataFrame, full: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Links between components that still share a bucket after the comparison with hubs.

    Members of all buckets with one first hub form a group, so that a family of near-copies is one
    group and not one for each band. Groups are dealt into blocks of about BLOCK members, and each two
    blocks are compared on the full sets inside one task. It returns no more links than there are
    components in the two blocks, which is all that it takes to connect them.
    """
    named = crowded.join(labels, F.col("set_key") == F.col("vertex"), "left")
    named = named.withColumn("component", F.coalesce("component", "set_key")).drop("vertex")
    split = named.groupBy("bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
    split = split.where("_a <> _b").select("bucket")
    grouped = named.join(split, "bucket").select("hub", "set_key", "component").distinct()
    sizes = grouped.groupBy("hub").agg(F.count(F.lit(1)).alias("members"))
    grouped = grouped.join(sizes, "hub").join(full.select("set_key", "shingles"), "set_key")
    block = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("members") / BLOCK)).alias("block")
    member = F.struct("set_key", "component", "shingles")
    blocks = grouped.groupBy("hub", block).agg(F.collect_list(member).alias("rows")).checkpoint()
    others = blocks.select("hub", F.col("block").alias("other"), F.col("rows").alias("others"))
    pairs = blocks.join(others, "hub").where("block <= other").select("rows", "others")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (single for many in batches for single in (many.slice(i, 1) for i in range(many.num_rows))):
            keys, parts, sets = [], [], []
            for column in ("rows", "others"):
                rows = batch[column].flatten()
                keys.append(rows.field("set_key").to_pylist())
                parts.append(rows.field("component").to_pylist())
                sets.append([s.values.to_numpy() for s in rows.field("shingles")])
            names = {part: i for i, part in enumerate({*parts[0], *parts[1]})}
            codes = [np.array([names[part] for part in side]) for side in parts]
            shared = _shared_counts(*sets)
            sizes = [np.array([len(s) for s in side]) for side in sets]
            united = sizes[0][:, None] + sizes[1] - shared
            linked = (codes[0][:, None] != codes[1]) & (100 * shared >= round(100 * similarity) * united)
            # Members of a component are one end, so each side has as many ends as it has components.
            x, y = np.nonzero(linked)
            between = np.zeros((len(names), len(names)), bool)
            between[codes[0][x], codes[1][y]] = True
            named = [*names]
            found = [[named[i] for i in side] for side in _forest(between)]
            yield pa.RecordBatch.from_arrays([pa.array(f, pa.binary()) for f in found], ["a", "b"])

    return pairs.mapInArrow(run, "a binary, b binary")


def find_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The group of near-duplicates of each document: doc_id, n_shingles, component_id, kept.

    Documents link when the Jaccard similarity of their sets of word shingles (A-Z as a-z) is at least
    similarity, a whole percentage; component_id is the smallest doc_id reachable over links, and kept
    marks that document. A text shorter than a shingle has one, its whole sequence; texts without
    words, and null ones, link with nothing. Rows that repeat a doc_id are judged by their own texts.
    Banding misses a link right at the threshold with a probability below 1 in 10,000.

    Inside a band's bucket, members are first compared with a few hubs, those with the fewest shingles
    of their own; buckets that this joins into one component, as groups of copies do, are finished.
    Members with too many shingles of their own to link with any other are left out before that.
    """
    return _judged(docs, words, similarity).drop("text_hash")


def _judged(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The result of `find_near_duplicates`, with a hash of each row's text."""
    ensure_checkpoint_dir(docs.sparkSession)
    base = sketches(docs, words).checkpoint()
    sets = base.where("set_key is not null").groupBy("set_key")
    sets = sets.agg(F.min("doc_id").alias("first_id"), F.any_value(F.struct("n_shingles", "sketch", "bands")).alias("s"))
    sets = sets.select("set_key", "first_id", "s.*")
    members = sets.select("set_key", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = members.join(shared, "bucket").checkpoint()

    wanted = sets.join(members, "set_key", "left_semi").select("set_key", "first_id")
    full = _full_sets(docs, wanted, words).checkpoint()
    crowded = members.where(F.col("members") > HUBS + 1)
    counted = full.join(crowded, "set_key", "left_semi").select("set_key", F.explode("shingles").alias("shingle"))
    own = counted.groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.count(F.lit(1)).alias("n")).where("n = 1")
    own = own.groupBy("set_key").agg(F.count(F.lit(1)).alias("n_own"))
    members = members.join(own, "set_key", "left").withColumn("n_own", F.coalesce("n_own", F.lit(0)))
    # What no other member of a crowded bucket has bounds the similarity to all of them.
    may_link = _similar(F.col("n_shingles") - F.col("n_own"), F.col("n_shingles"), similarity)
    members = members.where((F.col("members") <= HUBS + 1) | may_link).drop("n_shingles").checkpoint()
    crowded = members.where(F.col("members") > HUBS + 1)

    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("n_own", "set_key"))
    hubs = members.withColumn("_rank", rank).where(F.col("_rank") <= HUBS)
    hubs = hubs.select("bucket", F.col("set_key").alias("hub"), "_rank").checkpoint()
    pairs = members.join(hubs, "bucket").where("set_key <> hub")
    pairs = pairs.select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    likely = _likely(pairs, sets, similarity).checkpoint()
    # One link is enough to place a member, so the likeliest goes first, and pairs that it joins need no other.
    likeliest = likely.groupBy("a").agg(F.max_by("b", "likeness").alias("b"))
    labels = members.select(F.col("set_key").alias("vertex"), F.col("set_key").alias("component")).distinct()
    labels = _merged(labels, _confirmed(likeliest, full, similarity))
    sides = [labels.select(F.col("vertex").alias(end), F.col("component").alias(f"part_{end}")) for end in "ab"]
    apart = likely.join(sides[0], "a").join(sides[1], "b").where("part_a <> part_b")
    links = _confirmed(apart.select("a", "b", "part_a", "part_b"), full, similarity)
    labels = _merged(labels, links.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))

    crowded = crowded.join(hubs.where("_rank = 1"), "bucket").select("bucket", "set_key", "hub")
    labels = _merged(labels, _left_over(crowded, full, labels, similarity))

    grouped = sets.select("set_key", "first_id").join(labels, F.col("set_key") == F.col("vertex"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("_smallest"))
    linked = grouped.join(smallest, "component").select("set_key", "_smallest")
    first = sets.select("set_key", "first_id").join(linked, "set_key", "left")
    first = first.select("set_key", F.coalesce("_smallest", "first_id").alias("_first"))
    judged = base.select("doc_id", "text_hash", "n_shingles", "set_key").join(first, "set_key", "left")
    judged = judged.withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("_first")))
    return judged.select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """docs without the near-duplicates of a document with a smaller doc_id; columns unchanged.

    Rows that share a doc_id are judged by their own texts, and one of those with the same text stays.
    A null doc_id counts as the largest; a group without any other stays whole. Texts without words
    stay, as they are like no other.
    """
    judged = _judged(docs, words, similarity).checkpoint()
    keys = ["doc_id", "text_hash"]
    dropped = judged.where(~F.col("kept")).select(*[F.col(key).alias(f"no_{key}") for key in keys])
    # Each row travels in a struct, so its columns can't clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    gone = F.col("doc_id").eqNullSafe(F.col("no_doc_id")) & (F.col("text_hash") == F.col("no_text_hash"))
    rows = rows.join(dropped, gone, "left_anti")
    repeated = judged.where("kept and doc_id is not null").groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if not repeated.isEmpty():  # else whole texts would be shuffled for nothing
        rows = rows.dropDuplicates(keys)
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
