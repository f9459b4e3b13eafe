"""Document fingerprints by one-permutation MinHash with optimal densification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.text_arrays import BATCH_BYTES, mixed, shingle_hashes

BINS = 256
SHINGLE_WORDS = 5
KEPT_BITS = 8
RANGES_PER_PARTITION = 4
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The low-order bits of each text's bin minima, a row of BINS bytes each, and which have shingles.

    Each shingle hash falls into one bin, and the bin keeps its minimum. An empty bin copies the first
    filled one in a sequence of bins drawn from its own number, the same for every document, so
    equal sets still agree in every bin. Texts without words get zeros.
    """
    hashes, offsets = shingle_hashes(texts, SHINGLE_WORDS)
    filled = np.diff(offsets) > 0
    bins = np.full((len(texts), BINS), _EMPTY)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    np.minimum.at(bins.reshape(-1), owner * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes)
    source = bins.copy()
    rows, columns = np.nonzero((bins == _EMPTY) & filled[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        tried = (mixed((columns + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = source[rows, tried]
        bins[rows, columns] = found
        left = found == _EMPTY
        rows, columns = rows[left], columns[left]
    bins[~filled] = 0
    return (bins & np.uint64(255)).astype(np.uint8), filled


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets behind rows of two sets of fingerprints.

    Kept bits agree by chance in one of 2^KEPT_BITS unequal bins, which the estimate takes off. Two
    texts without words are alike (1); one without and one with words aren't (0).
    """
    chance = 2.0**-KEPT_BITS
    agree = (a[0] == b[0]).mean(1)
    estimate = np.clip((agree - chance) / (1 - chance), 0, 1)
    return np.where(a[1] & b[1], estimate, (a[1] == b[1]).astype(float))


def _followed(docs: DataFrame) -> DataFrame:
    """docs dealt by ranges of doc_id, each range sorted from its highest doc_id down.

    The first document of each range is sent to the range above it as well (marked `borrowed`), and
    the very first to the lowest range, so every row's successor comes right after it. Range ends are
    doc_ids from approximate percentiles, a few for each shuffle partition.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = partitions * RANGES_PER_PARTITION
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_at"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = F.array(*[F.lit((i + 1) / ranges) for i in range(ranges)])
    ends = rows.agg(F.percentile_approx("_at", shares, 10 * ranges).alias("ends"), F.max("_at").alias("top")).first()
    cuts = np.unique(np.array([*(ends["ends"] or []), ends["top"] or 0], np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(np.int64))
        top = cuts[own] == ids.to_numpy(np.int64)
        return pd.Series([[k, (k + 1) % len(cuts)] if first else [k] for k, first in zip(own.tolist(), top.tolist())])

    rows = rows.select("*", F.posexplode(ranges_of("_at")).alias("_copy", "_range"))
    rows = rows.withColumn("borrowed", F.col("_copy") == 1)
    rows = rows.repartition(partitions, "_range")
    return rows.sortWithinPartitions("_range", "borrowed", F.desc("_at"), F.xxhash64("text"))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of an edited version that shares its first half.

    The edited text ends in the beginning of the next document in descending doc_id (after the last,
    the first) instead of its own second half. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hex), near_edited and near_next, the likeness to the edited text and to the
    next document. Null texts count as empty and a null doc_id as the lowest; rows that repeat a
    doc_id follow each other, ordered by their texts. A single document is followed by itself.
    """
    columns = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def finish(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Rows for all texts but the last, which only follows."""
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
        own, changed = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
        here, after = (own[0][:-1], own[1][:-1]), (own[0][1:], own[1][1:])
        values = [
            ids[:-1],
            [len(text) for text in texts[:-1]],
            [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            [row.tobytes().hex() for row in here[0]],
            [row.tobytes().hex() for row in changed[0]],
            likeness(here, changed),
            likeness(here, after),
        ]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], [*columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, current = [], [], 0, None
        for batch in batches:
            for at, borrowed, doc_id, text in zip(*(batch[c].to_pylist() for c in ("_range", "borrowed", "doc_id", "text"))):
                if at != current or size >= BATCH_BYTES:
                    if len(texts) > 1:
                        yield finish(ids, texts)
                    keep = -1 if at == current else len(texts)
                    ids, texts = ids[keep:], texts[keep:]
                    size, current, closed = sum(map(len, texts)), at, closed if at == current else False
                if not closed:
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text)
                    closed = borrowed
        if len(texts) > 1:
            yield finish(ids, texts)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _followed(docs).select("_range", "borrowed", "doc_id", "text").mapInArrow(run, schema)
