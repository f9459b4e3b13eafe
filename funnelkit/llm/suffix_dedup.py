"""Removing long repeated passages with a logarithmic family of suffix arrays.

Indexing every suffix would take many times the corpus. Each string of MATCH bytes has an anchor: the
place inside it where 16 bytes hash lowest. Equal strings have equal anchors, so only suffixes that
begin at anchors are indexed, with the text around them, and strings are compared around anchors.

Texts are dealt into blocks. A first pass sends only a short hash of each anchor and learns which
anchors other blocks have too; a second one indexes the suffixes at those anchors alone.

The index is cut by anchor into buckets. Blocks arrive in batches; each batch's suffixes are
sorted, merge-scanned against the bucket's existing arrays, and added as a new array. Arrays of like
size merge, so a bucket keeps a logarithmic number of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.text_arrays import mixed, text_bytes

MATCH = 50
ANCHOR = 16
REACH = MATCH - ANCHOR  # how far before its anchor a string may start
AROUND = REACH + MATCH
PIECE = 1 << 18  # string starts that are searched for anchors at a time
BLOCK_BYTES = 2 << 20  # text in a block, about; a longer text makes its block larger
BUCKET_BYTES = 128 << 20  # text whose anchors share a bucket, at most about
BATCH = 1 << 18  # suffixes that are sorted and added to an index at a time, about
FOUND_AT_ONCE = 1 << 21  # repeated strings that a task gathers before it passes them on, about
NO_ID = np.iinfo(np.int64).max
_FACTORS = np.array([(0x9E3779B97F4A7C15 * k | 1) & 0xFFFFFFFFFFFFFFFF for k in range(1, 13)], np.uint64)

# One anchored suffix: the 16 bytes it starts with, the text around, the strings that it stands for
# (they start at first..last, counted from REACH before the anchor), and where it comes from.
SUFFIX = np.dtype(
    [
        ("anchor", f"S{ANCHOR}"),
        ("around", np.uint8, (AROUND,)),
        ("first", np.uint8),
        ("last", np.uint8),
        ("doc_id", np.int64),
        ("row", np.int64),
        ("at", np.int64),
    ]
)


def _eights(raw: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as an integer; raw must extend 7 bytes further."""
    return np.ndarray((len(raw) - 7,), np.uint64, buffer=np.ascontiguousarray(raw).data, strides=(1,))


class Anchors:
    """All anchors of a block of texts, and the strings that each stands for; strings don't cross texts."""

    def __init__(self, texts: pa.Array) -> None:
        raw, self.offsets = text_bytes(texts)
        self.padded = np.concatenate([np.zeros(REACH, np.uint8), raw, np.zeros(MATCH + 8, np.uint8)])
        # A string may start where MATCH bytes of its text are left.
        edge = np.zeros(len(raw) + 1, np.int32)
        np.add.at(edge, np.maximum(self.offsets[1:] - MATCH + 1, self.offsets[:-1]), 1)
        np.add.at(edge, self.offsets[1:], -1)
        fits = edge.cumsum()[:-1] == 0
        pieces = [self._search(at, fits[at : at + PIECE]) for at in range(0, max(len(raw), 1), PIECE)]
        self.anchor, self.first, self.last, self.hashes = (np.concatenate(column) for column in zip(*pieces))

    def _search(self, begin: int, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchors of the strings that start from begin on: place, first and last start, hash of its 16 bytes."""
        reach = len(fits) + REACH
        eights = _eights(self.padded[REACH + begin : REACH + begin + reach + ANCHOR])
        hashes = mixed(eights[:reach] * _FACTORS[0] + mixed(eights[8 : 8 + reach] * _FACTORS[1]))
        # Minima over ever longer windows, with their positions; the first of equal hashes wins.
        best, where, span = hashes, np.arange(reach), 1
        while span <= REACH:
            step = min(span, REACH + 1 - span)
            take = best[step:] < best[:-step]
            best, where = np.where(take, best[step:], best[:-step]), np.where(take, where[step:], where[:-step])
            span += step
        starts = np.flatnonzero(fits)
        anchors = where[starts]
        fresh = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
        opens = np.flatnonzero(np.concatenate([[True], fresh])[: len(starts)])
        closes = np.concatenate([opens[1:], [len(starts)]])[: len(opens)] - 1
        return begin + anchors[opens], begin + starts[opens], begin + starts[closes], mixed(hashes[anchors[opens]])

    def suffixes(self, chosen: np.ndarray, doc_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The suffixes at the chosen anchors, given each text's doc_id and row."""
        anchor = self.anchor[chosen]
        out = np.zeros(len(anchor), SUFFIX)
        out["first"], out["last"] = self.first[chosen] - anchor + REACH, self.last[chosen] - anchor + REACH
        columns = np.arange(AROUND)
        inside = (columns >= out["first"][:, None]) & (columns < out["last"][:, None] + MATCH)
        around = np.lib.stride_tricks.sliding_window_view(self.padded, AROUND)[anchor]
        out["around"] = np.where(inside, around, 0)
        out["anchor"] = np.ascontiguousarray(around[:, REACH : REACH + ANCHOR]).view(f"S{ANCHOR}")[:, 0]
        owner = self.owners()[chosen]
        out["doc_id"], out["row"], out["at"] = doc_ids[owner], rows[owner], anchor - REACH - self.offsets[owner]
        return out

    def owners(self) -> np.ndarray:
        """Which text each anchor is in."""
        return np.searchsorted(self.offsets, self.anchor, "right") - 1


def _digest(bytes_: np.ndarray) -> np.ndarray:
    """64-bit hashes of the rows of a byte matrix."""
    width = -(-bytes_.shape[1] // 8) * 8
    padded = np.zeros((len(bytes_), width), np.uint8)
    padded[:, : bytes_.shape[1]] = bytes_
    total = np.zeros(len(bytes_), np.uint64)
    for i, column in enumerate(padded.view(np.uint64).T):
        total = mixed(total + column * _FACTORS[i])
    return total


def _smallest(strings: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each row of a byte matrix, the smallest doc_id among equal rows."""
    _, one, group = np.unique(_digest(strings), return_index=True, return_inverse=True)
    if not np.array_equal(strings[one[group]], strings):  # different strings with one hash
        _, group = np.unique(np.ascontiguousarray(strings).view(f"V{strings.shape[1]}")[:, 0], return_inverse=True)
    return _extremes(group, doc_ids)[0]


def _extremes(group: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the smallest and the largest doc_id of its group."""
    low = np.full(len(group), NO_ID)
    high = np.full(len(group), np.iinfo(np.int64).min)
    np.minimum.at(low, group, doc_ids)
    np.maximum.at(high, group, doc_ids)
    return low[group], high[group]


def compare(suffixes: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Finds strings that a smaller doc_id has as well, among suffixes with shared anchors.

    Returns which suffixes still matter, and row, start and number of the repeated strings. A suffix
    that a smaller doc_id has in full no longer matters: whatever it matches, that one matches too.
    """
    extra = np.stack([suffixes["first"], suffixes["last"]], 1)
    whole = _smallest(np.hstack([suffixes["around"], extra]), suffixes["doc_id"]) < suffixes["doc_id"]
    gone = suffixes[whole]
    found = [(gone["row"], gone["at"] + gone["first"], gone["last"].astype(np.int64) - gone["first"] + 1)]
    rest = suffixes[~whole]
    _, group = np.unique(rest["anchor"], return_inverse=True)
    low, high = _extremes(group, rest["doc_id"])
    rest = rest[low < high]
    # Equal strings start equally far before their anchor: compare them start by start.
    for start in range(REACH + 1):
        have = rest[(rest["first"] <= start) & (rest["last"] >= start)]
        have = have[_smallest(have["around"][:, start : start + MATCH], have["doc_id"]) < have["doc_id"]]
        found.append((have["row"], have["at"] + start, np.ones(len(have), np.int64)))
    return ~whole, tuple(np.concatenate(column) for column in zip(*found))


class IndexFamily:
    """Suffix arrays of one bucket; each is sorted by anchor, and sizes at least double down the list."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sorts a batch, compares it with itself and every level, then merges it in; yields repeated strings."""
        batch = batch[np.argsort(batch["anchor"], kind="stable")]
        matter, found = compare(batch)
        yield found
        batch = batch[matter]
        for i, level in enumerate(self.levels):
            known = np.minimum(np.searchsorted(level["anchor"], batch["anchor"]), len(level) - 1)
            new = level["anchor"][known] == batch["anchor"]
            if not new.any():
                continue
            old = np.isin(level["anchor"], batch["anchor"][new])
            matter, found = compare(np.concatenate([batch[new], level[old]]))
            yield found
            keep_new, keep_old = np.ones(len(batch), bool), np.ones(len(level), bool)
            keep_new[new], keep_old[old] = matter[: new.sum()], matter[new.sum() :]
            batch, self.levels[i] = batch[keep_new], level[keep_old]
        self.levels = [level for level in self.levels if len(level)]
        while self.levels and len(self.levels[-1]) < 2 * len(batch):
            both = np.concatenate([self.levels.pop(), batch])
            batch = both[np.argsort(both["anchor"], kind="stable")]
        if len(batch):
            self.levels.append(batch)


_FOUND = "block long, row array<long>, at array<long>, count array<long>"


def _by_block(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], blocks: int) -> pa.RecordBatch:
    """Repeated strings as one record for each block of texts, neighbours joined into runs."""
    row, at, count = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((at, row, row % blocks))
    row, at, count = row[order], at[order], count[order]
    if len(row):
        ends = at + count
        fresh = np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] > ends[:-1])])
        first = np.flatnonzero(fresh)
        row, at, count = row[first], at[first], np.maximum.reduceat(ends, first) - at[first]
    block, starts = np.unique(row % blocks, return_index=True)
    offsets = pa.array(np.append(starts, len(row)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(column)) for column in (row, at, count)]
    return pa.RecordBatch.from_arrays([pa.array(block), *lists], ["block", "row", "at", "count"])


def _text_blocks(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Texts with a hash of doc_id and text as their row, dealt by it into blocks; numbers of blocks and buckets."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    return texts.withColumn("block", F.pmod("row", F.lit(blocks))), blocks, buckets


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets that ascend with the hashes; the lower 32 bits tell hashes of a bucket apart."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket, a byte for each distinct anchor hash in order: 1 if other blocks have it."""

    def send(table: pa.Table) -> pa.Table:
        hashes = np.unique(Anchors(table["text"].combine_chunks()).hashes)
        bucket, starts = np.unique(_bucket_of(hashes, buckets), return_index=True)
        short = [part.astype(np.uint32).tobytes() for part in np.split(hashes, starts[1:])][: len(bucket)]
        block = pa.array(np.full(len(bucket), table["block"][0].as_py()), pa.int64())
        return pa.table({"bucket": pa.array(bucket, pa.int64()), "block": block, "hashes": pa.array(short, pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part.as_py(), np.uint32) for part in table["hashes"]]
        _, group, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.split((counts > 1)[group], np.cumsum([len(part) for part in parts])[:-1])
        table = table.select(["block", "bucket"])
        return table.append_column("shared", pa.array([part.tobytes() for part in shared], pa.binary()))

    sent = texts.groupBy("block").applyInArrow(send, "bucket long, block long, hashes binary")
    return sent.groupBy("bucket").applyInArrow(judge, "block long, bucket long, shared binary")


def repeated_strings(texts: DataFrame, blocks: int, buckets: int) -> DataFrame:
    """Runs of string starts that a smaller doc_id has too: for each block lists of row, at and count.

    A block first compares its own texts, which leaves one copy of each passage, and sends the rest of
    what other blocks may have as compressed slices of its suffix array, one for each bucket.
    """

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        ids, rows = table["doc_id"].fill_null(NO_ID).to_numpy(), table["row"].to_numpy()
        anchors = Anchors(table["text"].combine_chunks())
        _, group = np.unique(anchors.hashes, return_inverse=True)
        flags = b"".join(part.as_py() for part in known.sort_by("bucket")["shared"])
        elsewhere = np.frombuffer(flags, bool)[group]
        low, high = _extremes(group, ids[anchors.owners()])
        chosen = np.flatnonzero(elsewhere | (low < high))
        suffixes = anchors.suffixes(chosen, ids, rows)
        matter, found = compare(suffixes)
        matter &= elsewhere[chosen]
        suffixes, bucket = suffixes[matter], _bucket_of(anchors.hashes[chosen[matter]], buckets)
        order = np.lexsort((suffixes["anchor"], bucket))
        bucket, starts = np.unique(bucket[order], return_index=True)
        pack = zstandard.ZstdCompressor(level=3).compress
        slices = [pack(part.tobytes()) for part in np.split(suffixes[order], starts[1:])][: len(bucket)]
        sent = pa.table({"bucket": pa.array(bucket, pa.int64()), "suffixes": pa.array(slices, pa.binary())})
        mine = pa.Table.from_batches([_by_block([found], blocks)])
        both = pa.concat_tables([sent, mine], promote_options="default")
        return both.select(["bucket", "suffixes", "block", "row", "at", "count"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, current, waiting, found = IndexFamily(), None, [], []
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            local = batch.filter(batch["bucket"].is_null())
            if local.num_rows:
                yield local.select(["block", "row", "at", "count"])
            sent = batch.filter(batch["bucket"].is_valid())
            for bucket, part in zip(sent["bucket"].to_pylist(), sent["suffixes"]):
                if waiting and (bucket != current or sum(map(len, waiting)) >= BATCH):
                    found += family.add(np.concatenate(waiting))
                    waiting = []
                    if sum(len(rows) for rows, _, _ in found) >= FOUND_AT_ONCE:
                        yield _by_block(found, blocks)
                        found = []
                if bucket != current:
                    family, current = IndexFamily(), bucket
                waiting.append(np.frombuffer(unpack(part.as_py()), SUFFIX))
        if waiting:
            found += family.add(np.concatenate(waiting))
        if found:
            yield _by_block(found, blocks)

    known = shared_anchors(texts, buckets).groupBy("block")
    slices = texts.groupBy("block").cogroup(known).applyInArrow(cut, f"bucket long, suffixes binary, {_FOUND}")
    dealt = slices.repartition(buckets, F.coalesce("bucket", F.pmod("block", F.lit(buckets)))).sortWithinPartitions("bucket")
    return dealt.mapInArrow(scan, _FOUND)


def cut_out(table: pa.Table, found: pa.Table) -> pa.Table:
    """A block's texts without the repeated strings found in it."""
    rows, at, count = (pc.list_flatten(found[column]).to_numpy() for column in ("row", "at", "count"))
    order = np.argsort(rows, kind="stable")
    rows, at, count = rows[order], at[order], count[order]
    begins, ends = (np.searchsorted(rows, table["row"].to_numpy(), side) for side in ("left", "right"))
    columns: list[list] = [[] for _ in range(5)]
    for text, begin, end in zip(table["text"], begins, ends):
        raw = np.frombuffer(text.as_py().encode(), np.uint8)
        edge = np.zeros(len(raw) + 1, np.int64)
        np.add.at(edge, at[begin:end], 1)
        np.add.at(edge, at[begin:end] + count[begin:end] + MATCH - 1, -1)
        gone = edge.cumsum()[:-1] > 0
        kept = raw[~gone].tobytes()
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]).sum())
        for column, value in zip(columns, (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)):
            column.append(value)
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return pa.Table.from_arrays(
        [table["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types)]],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each whole text without passages of MATCH bytes that a smaller doc_id has too.

    Every byte of a string of MATCH bytes that also starts in a document with a smaller doc_id goes;
    strings are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 and kept, the remaining bytes. Null texts count as empty. A null doc_id is
    larger than any other, and rows that repeat a doc_id don't remove each other's text.
    """
    texts, blocks, buckets = _text_blocks(docs)
    found = repeated_strings(texts, blocks, buckets)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut_out, schema)
