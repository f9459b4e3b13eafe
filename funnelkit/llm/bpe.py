"""Byte-level BPE encoding and decoding with a contiguous array of part boundaries and ranks."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from funnelkit.llm.text_arrays import small_batches, text_bytes

BLANK, LETTER, NUMBER, OTHER = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
NO_RANK = (1 << 31) - 1
SHORT_WORD = 128
CACHED_WORDS = 1 << 18
MERGED_AT_ONCE = 1 << 12  # words; the arrays made of them take over a kilobyte a word


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take letters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {chr(b if b in printable else next(hidden)): b for b in range(256)}


def _kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(len(kinds))))
    for kind, name in ((BLANK, "White_Space"), (LETTER, "L"), (NUMBER, "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[run.start() : run.end()] = kind
    return kinds


def word_starts(raw: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Marks where words start in the UTF-8 bytes of texts that begin and end at bounds.

    Byte-level vocabularies cut texts into contractions and runs of letters, numbers or other characters,
    each with one space before it, and the white space left between them.
    """
    kind = kinds[:256][raw]
    for size, least in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):  # longer characters are set again in their turn
        at = np.flatnonzero(raw >= least)
        code = raw[at].astype(np.int32) & (0x7F >> size)
        for i in range(1, size):
            code = code << 6 | raw[at + i] & 0x3F
        for i in range(size):
            kind[at + i] = kinds[code]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    starts = edge.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    # The last white space before a run is cut off from the rest; a plain space belongs to the run.
    last = np.flatnonzero((kind[:-1] == BLANK) & starts[1:-1] & ~edge[1:-1])
    starts[last[raw[last] == ord(" ")] + 1] = False
    while (inside := raw[last] & 0xC0 == 0x80).any():
        last = last - inside
    starts[last] = True
    quotes = np.flatnonzero((raw == ord("'")) & starts[:-1])
    for word in CONTRACTIONS:
        at = quotes[quotes + len(word) <= len(raw)]
        for i in range(1, len(word)):
            at = at[(raw[at + i] == word[i]) & ~edge[at + i]]
        starts[at + 1] = False
        starts[at + len(word)] = True
    return starts[:-1]


class Codec(dict):
    """Encodes words by merge rank and decodes ids; as a dict it maps words to their ids.

    The dict starts again with the next batch once it holds more than CACHED_WORDS words.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        ids = spec["model"]["vocab"]
        self.token_bytes = {i: raw[token] for token, i in ids.items()}
        self.ids = {raw[token]: i for token, i in ids.items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        pairs = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.ranks.items())
        self.pair_keys, self.pair_ranks = np.array(pairs, np.int64).T.copy()
        self.merged_ids = np.array([merged for _, merged in self.ranks.values()], np.int32)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        self.byte_ranks = self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).astype(np.int32)
        self.kinds = _kinds()
        longest_first = sorted((content.encode() for content in self.special), key=len, reverse=True)
        self.specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.clear()

    def clear(self) -> None:
        """Forgets all words but the special tokens."""
        super().clear()
        self.update((content, _packed([i])) for content, i in self.special.items())

    def __missing__(self, word: str) -> bytes:
        self.learn([word])
        return self[word]

    def learn(self, words: Iterable[str]) -> None:
        """Merges words and keeps their ids, words of like length together."""
        words = np.array([*words], object)
        if not len(words):
            return
        raw, offsets = text_bytes(pa.array(words, pa.string()))
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        start = 0
        for stop in np.searchsorted(sizes[order], [8, 16, 32, 64, SHORT_WORD], "right").tolist():
            for at in range(start, stop, MERGED_AT_ONCE):
                some = order[at : min(at + MERGED_AT_ONCE, stop)]
                self.update(zip(words[some].tolist(), self._merge_short(raw, offsets[some], sizes[some])))
            start = stop
        self.update((word, _packed(self._merge_long(word.encode()))) for word in words[order[start:]].tolist())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids, NO_RANK where they don't merge or a part is missing (-1)."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == pairs) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def _merge_short(self, raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Merges many words at once: a row each of parts and of the ranks between neighbours.

        Each pass finds every word's lowest rank (leftmost first), deletes the boundary there and
        refreshes the ranks beside it, until no word has a pair left. Rows end with at least one missing
        part, and get shorter by one with each pass.
        """
        columns = np.arange(sizes.max() + 1)
        letters = raw[np.minimum(starts[:, None] + columns, len(raw) - 1)].astype(np.int32)
        parts = np.where(columns < sizes[:, None], self.byte_ids[letters], -1).astype(np.int32)
        ranks = self.byte_ranks[letters[:, :-1] << 8 | letters[:, 1:]]
        ranks[columns[1:] >= sizes[:, None]] = NO_RANK
        done, rows = np.full_like(parts, -1), np.arange(len(sizes))
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            if (over := best == NO_RANK).any():
                done[rows[over], : parts.shape[1]] = parts[over]
                rows, parts, ranks, at, best = (x[~over] for x in (rows, parts, ranks, at, best))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            parts[each, at] = self.merged_ids[best]
            kept = columns[: ranks.shape[1]] != at[:, None]
            ranks = ranks[kept].reshape(len(rows), -1)
            parts = np.hstack([parts[:, :1], parts[:, 1:][kept].reshape(len(rows), -1)])
            ranks[each, at] = self._rank(parts[each, at], parts[each, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[each, before] = self._rank(parts[each, before], parts[each, before + 1])
        ends = (np.arange(len(sizes)) * done.shape[1] + (done >= 0).sum(1)) * done.itemsize
        ids, size = done.tobytes(), done.shape[1] * done.itemsize
        return [ids[start:end] for start, end in zip(range(0, len(ids), size), ends.tolist())]

    def _merge_long(self, raw: bytes) -> tuple[int, ...]:
        """The same merges for words too long to scan each time: a heap of pairs over linked parts."""
        n = len(raw)
        parts = [self.ids[raw[i : i + 1]] for i in range(n)]
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [
            (found[0], i, found[1], parts[i], parts[i + 1])
            for i in range(n - 1)
            if (found := self.ranks.get((parts[i], parts[i + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            _, i, merged, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], right[i] = merged, -1, right[j]
            if right[i] < n:
                left[right[i]] = i
            for at, after in ((left[i], i), (i, right[i])):
                if at >= 0 and after < n and (found := self.ranks.get((parts[at], parts[after]))):
                    heapq.heappush(heap, (found[0], at, found[1], parts[at], parts[after]))
        return tuple(part for part in parts if part >= 0)

    def encode_arrays(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; the strings of special tokens become those tokens. Texts must not be null.

        All texts are cut into words at once, and each different word is looked up once.
        """
        raw, bounds = text_bytes(texts)
        starts = np.flatnonzero(self._word_starts(raw, bounds))
        offsets = np.append(starts, len(raw)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
        cut = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
        words, which = cut.dictionary.to_numpy(zero_copy_only=False).tolist(), cut.indices.to_numpy()
        if len(self) > CACHED_WORDS:
            self.clear()
        self.learn(word for word in words if word not in self)
        packed = [*map(self.__getitem__, words)]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(np.int32).itemsize
        counts = sizes[which]
        ends = np.append(0, np.cumsum(counts))
        at = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(packed), np.int32)[at]
        cuts = ends[np.searchsorted(starts, bounds)].tolist()
        return (ids[start:end] for start, end in zip(cuts, cuts[1:]))

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """The same ids as lists."""
        return (ids.tolist() for ids in self.encode_arrays(pa.array(texts, pa.string())))

    def _word_starts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start, special tokens as one word each."""
        if not self.specials.search(raw):
            return word_starts(raw, bounds, self.kinds)
        spans = [
            (start + found.start(), start + found.end())
            for start, end in zip(bounds.tolist(), bounds[1:].tolist())
            for found in self.specials.finditer(raw[start:end])
        ]
        starts = word_starts(raw, np.append(bounds, np.array(spans, np.int64).ravel()), self.kinds)
        for start, end in spans:
            starts[start + 1 : end] = False
        return starts

    def decode(self, ids: list[int]) -> str:
        """Text of ids; byte sequences that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")


def _packed(ids: Sequence[int]) -> bytes:
    """Ids as 32-bit integers, so that those of a text's words only need joining."""
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def codec_of(file_name: str) -> Codec:
    """The codec of a vocabulary file sent with `share_vocabulary`, built once per Python worker."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return Codec(file.read())


def share_vocabulary(docs: DataFrame, vocabulary_path: str) -> str:
    """Sends a vocabulary file to all executors; returns the name by which tasks open it."""
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    return vocabulary_path.rstrip("/").rpartition("/")[2]


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encodes each whole text and decodes the ids again, as a check that nothing was lost.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the
    decoded text in UTF-8) and the ids themselves. Null texts count as empty and have no tokens. Each
    row is encoded by itself, so repeated rows give equal results and an empty table gives none;
    other columns are ignored.
    """
    name = share_vocabulary(docs, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(name)
        digits = {i: str(i) for i in codec.token_bytes}
        for batch in small_batches(batches):
            ids, encoded, decoded = [], [], []
            # Only one text's ids are Python integers at a time: a worker keeps the memory it once took.
            for found in codec.encode_arrays(batch["text"]):
                listed = found.tolist()
                ids.append(found)
                encoded.append(hashlib.sha256(",".join(map(digits.__getitem__, listed)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(listed).encode()).hexdigest())
            sizes = np.array([len(i) for i in ids])
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            columns = [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(encoded, pa.string()),
                pa.array(decoded, pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
