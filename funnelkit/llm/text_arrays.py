"""Whole batches of texts as numpy arrays: bytes, words and hashes of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[2]
    values = (values ^ (values >> np.uint64(29))) * _ODD[3]
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD[0])


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text, a longer text alone; nulls become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, batch[column].fill_null(""))
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of texts without nulls, end to end, and the offset of each text plus the end."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes that aren't ASCII white space) and each text's word offsets.

    lower treats A-Z as a-z.
    """
    word = ~_SPACE[raw]
    opens = np.zeros(len(raw) + 1, bool)
    opens[offsets] = True
    first = word & (np.concatenate([[True], ~word[:-1]])[: len(raw)] | opens[:-1])
    starts = np.flatnonzero(first)
    counts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    inside = np.arange(len(raw)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    weights = np.multiply.accumulate(np.full(int(inside.max()) + 1, _ODD[1]))
    values = codes[raw] * weights[inside]
    values[~word] = 0
    return mixed(np.add.reduceat(values, starts)), counts


def shingle_hashes(texts: pa.Array, words: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `words` words, and the offsets of each text's hashes.

    A shorter text with a word has one shingle, its whole sequence; one without words has none.
    """
    hashes, counts = word_hashes(*text_bytes(texts), lower)
    per_text = np.diff(counts)
    shingles = np.where(per_text > 0, np.maximum(per_text - words + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    owner = np.repeat(np.arange(len(texts)), shingles)
    at = np.arange(offsets[-1]) - offsets[owner] + counts[owner]
    last = counts[owner + 1] - 1
    out = hashes[at]
    for i in range(1, words):
        joined = mixed(out * _ODD[0] + hashes[np.minimum(at + i, last)])
        out = np.where(at + i <= last, joined, out)
    return out, offsets
