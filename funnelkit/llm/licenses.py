"""Fuzzy search for short license notices in texts of any length.

A notice that stands in a text with at most k edits has one of any k + 1 pieces of it unchanged.
These pieces are looked up exactly; only where one stands does the slower search with errors run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from funnelkit.llm.text_arrays import small_batches, text_bytes

# Wording of notices in lower case without punctuation, and what they are labelled.
NOTICES = {
    "mit license": "mit",
    "the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "licensed under the apache license": "apache",
    "general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
}
EXACT = ("mit license", "apache license", "general public license")
CHARS_PER_EDIT = 12
# Letters and digits stay, A-Z in lower case, as do bytes above 127; all else parts words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A notice's wording, with what is needed to find it with errors."""

    words: str
    label: str

    @property
    def edits(self) -> int:
        return len(self.words) // CHARS_PER_EDIT

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """Offset and bytes of the edits + 1 pieces."""
        cuts = [len(self.words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(start, self.words[start:end].encode()) for start, end in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<!\S)(?:{self.words}){{e<={self.edits}}}(?!\S)")


def _find(text: bytes, notice: Notice) -> dict[tuple[int, int], int]:
    """Edits by span for every place of notice in text, whose words are parted by single spaces."""
    whole, found, last = notice.words.encode(), {}, len(text)
    for offset, piece in notice.pieces:
        at = text.find(piece)
        while at >= 0:
            start = at - offset
            end = start + len(whole)
            if start >= 0 and text[start:end] == whole and text[start - 1 : start] in b" " and text[end : end + 1] in b" ":
                found[start, end] = 0
            elif notice.edits:
                # An edit moves the notice's ends by one character, of up to four bytes; words stay whole.
                low = text.rfind(b" ", 0, max(start - 4 * notice.edits, 0)) + 1
                high = text.find(b" ", min(end + 4 * notice.edits, last))
                window = text[low : high if high >= 0 else last].decode()
                if match := notice.pattern.search(window):
                    start = low + len(window[: match.start()].encode())
                    found.setdefault((start, start + len(match[0].encode())), sum(match.fuzzy_counts))
            at = text.find(piece, at + 1)
    return found


def _best(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Places (start, end, edits, label) without those that overlap one with the same label and fewer edits."""
    kept: dict[str, tuple[int, int, int, str]] = {}
    out = []
    for place in sorted(found):
        before = kept.get(place[3])
        if before and place[0] < before[1]:
            if (place[2], before[0] - before[1]) >= (before[2], place[0] - place[1]):
                continue
            out.remove(before)
        kept[place[3]] = place
        out.append(place)
    return out


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Places of license notices in each row of docs: doc_id, n_words, exact and places.

    Words are runs of letters and digits, A-Z in lower case; other characters below 128 only part
    them. exact lists every place where a notice of EXACT stands word for word, places the best of all
    places with at most one edit per CHARS_PER_EDIT characters. Each has label, first_word (from 0),
    start and end (in code points of the text, the end exclusive) and edits. Null and empty texts have
    no words; repeated rows have equal results; other columns are left out.
    """
    wanted = [Notice(words, label) for words, label in (NOTICES if notices is None else notices).items()]

    def scan(raw: bytes) -> tuple[int, list, list]:
        split = raw.translate(_WORD_BYTES)
        words = split.split()
        text = b" ".join(words)
        found = [(*span, edits, n) for n in wanted for span, edits in _find(text, n).items()]
        if not found:
            return len(words), [], []

        def place(start: int, end: int, edits: int, label: str) -> dict[str, object]:
            first, last = text.count(b" ", 0, start), text.count(b" ", 0, end)
            return {"label": label, "first_word": first, "start": ends[first][0], "end": ends[last][1], "edits": edits}

        ends = _word_ends(raw, split)
        exact = sorted({(start, end, 0, n.label) for start, end, edits, n in found if n.words in EXACT and not edits})
        best = _best([(start, end, edits, n.label) for start, end, edits, n in found])
        return len(words), [place(*p) for p in exact], [place(*p) for p in best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = pa.list_(pa.struct([("label", pa.string()), *((c, pa.int64()) for c in ("first_word", "start", "end", "edits"))]))
        for batch in small_batches(batches):
            raw, offsets = text_bytes(batch["text"])
            rows = [scan(raw[start:end].tobytes()) for start, end in zip(offsets, offsets[1:])]
            counts, exact, best = ([row[i] for row in rows] for i in range(3))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(exact, places), pa.array(best, places)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "exact", "places"])

    place = "array<struct<label string, first_word long, start long, end long, edits long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, exact {place}, places {place}")


def _word_ends(raw: bytes, split: bytes) -> list[tuple[int, int]]:
    """Start and end of each word of split, in code points of raw."""
    ends, at, chars = [], 0, 0
    for match in regex.finditer(rb"[^ ]+", split):
        start = chars + len(raw[at : match.start()].decode())
        chars = start + len(raw[match.start() : match.end()].decode())
        at = match.end()
        ends.append((start, chars))
    return ends
