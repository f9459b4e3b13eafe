"""Packing token sequences into fixed-length rows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from funnelkit.llm.bpe import codec_of, share_vocabulary
from funnelkit.llm.text_arrays import small_batches

ROW_TOKENS = 2048
ROUND_TOKENS = 4 << 20
PAD_ID = -1

PACK_COLUMNS = {
    "pack_id": pa.int64(),
    "n_tokens": pa.int32(),
    "input_ids": pa.binary(),
    "position_ids": pa.binary(),
    "cu_seqlens": pa.list_(pa.int32()),
    "doc_ids": pa.list_(pa.int64()),
    "doc_starts": pa.list_(pa.int64()),
}


class _OpenRows:
    """Rows by remaining capacity, with a segment tree over capacities to find the best fit.

    A leaf counts the rows that have exactly that much room; an inner node sums its leaves.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        if room:
            self.rows[room].append(row)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the row with the least room of at least length, and its room."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: its parent holds nothing further right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Packs pieces of at most capacity into rows: longest first, each where it leaves least room."""
    free, rows = _OpenRows(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, room = free.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(row, room - length)
    return rows


def _packed(pieces: list[tuple[int | None, int, np.ndarray]], row_tokens: int, first_id: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in PACK_COLUMNS]
    lengths = np.array([len(ids) for _, _, ids in pieces])
    for number, row in enumerate(best_fit_decreasing(lengths, row_tokens)):
        ends = np.cumsum(lengths[row])
        ids = np.full(row_tokens, PAD_ID, "<i4")
        ids[: ends[-1]] = np.concatenate([pieces[p][2] for p in row])
        positions = np.zeros(row_tokens, "<i4")
        positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends - lengths[row], lengths[row])
        docs, starts = zip(*(pieces[p][:2] for p in row))
        values = (first_id + number, ends[-1], ids.tobytes(), positions.tobytes(), [0, *ends], docs, starts)
        for column, value in zip(columns, values):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACK_COLUMNS.values())], [*PACK_COLUMNS])


def pack_documents(docs: DataFrame, vocabulary_path: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Token ids of all documents in rows of row_tokens, ready to be read as a matrix.

    Documents longer than a row are split into full rows and a rest, so joining a document's pieces
    by their start gives back all its ids. Each task packs its documents in rounds of ROUND_TOKENS,
    which bounds memory and leaves at most a few unfilled rows per round; nothing is shuffled.

    Returns pack_id, n_tokens (without padding), input_ids and position_ids (row_tokens little-endian
    32-bit integers each; padding has id -1, and positions restart at 0 with every piece), cu_seqlens
    (0 and the end of each piece), doc_ids and doc_starts (where a piece starts in its document). Null
    and empty texts have no tokens and no pieces; repeated rows are packed as often as they occur.
    """
    name = share_vocabulary(docs, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, pieces, held = codec_of(name), [], 0
        next_id = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), codec.encode_arrays(batch["text"])):
                pieces.extend((doc_id, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens))
                held += len(ids)
            if held >= ROUND_TOKENS:
                yield (packed := _packed(pieces, row_tokens, next_id))
                next_id, pieces, held = next_id + packed.num_rows, [], 0
        if pieces:
            yield _packed(pieces, row_tokens, next_id)

    schema = (
        "pack_id long, n_tokens int, input_ids binary, position_ids binary, "
        "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)
