"""Corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from funnelkit.llm import bpe, fingerprints, jobs, mixing, near_dedup, packing, privacy, quality, sharding, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(1, None, None, "x"), (2, "", "a", "x"), (3, " \n\t", "a", "x"), (4, "Ä b\x00c 😀", "é", None), (5, "same", "a", "x"), (6, "same", "b", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts over few words, with copies, edited copies and shared passages."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(120)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    for i in range(0, 40, 2):
        texts[i] = texts[i] + "\n" + passage + "\n" + passage[: draw.randint(10, 80)]
    family = " ".join(draw.choices(vocabulary, k=150)).split()
    for _ in range(60):  # each edits a random earlier member, so the group is linked in chains
        edited = draw.choice([t.split() for t in texts[120:]] or [family])[:]
        for _ in range(draw.randint(1, 5)):
            edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += texts[:15]
    rows = ODD + [(100 + 7 * i, text, f"s{i % 5}", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


@pytest.mark.parametrize("block_bytes", [3000, suffix_dedup.BLOCK_BYTES])
def test_removes_exactly_the_repeated_strings(docs, texts, none, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    first = {}
    for doc_id, text in sorted(texts.items()):
        raw = text.encode()
        for i in range(len(raw) - 49):
            first.setdefault(raw[i : i + 50], doc_id)
    found = by_id(suffix_dedup.remove_repeats(docs))
    for doc_id, text in texts.items():
        raw = text.encode()
        gone = {j for i in range(len(raw) - 49) if first[raw[i : i + 50]] < doc_id for j in range(i, i + 50)}
        row = found[doc_id]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(raw), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_cuts_strings_in_a_fresh_process(tmp_path):
    """A new worker process may begin with this step, before anything else has loaded parts of Arrow."""
    texts = pa.table({"doc_id": [1, 2], "row": [10, 20], "text": ["a" * 60, "b" * 60]})
    found = pa.table({"row": [[20]], "at": [[0]], "count": [[1]]})
    for name, table in (("texts", texts), ("found", found)):
        with pa.ipc.new_stream(str(tmp_path / name), table.schema) as out:
            out.write_table(table)
    code = """
import sys
import pyarrow as pa
from funnelkit.llm.suffix_dedup import cut_out
texts, found = (pa.ipc.open_stream(pa.memory_map(path)).read_all() for path in sys.argv[1:])
print(cut_out(texts, found)["n_removed"].to_pylist())
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(suffix_dedup.__file__)))
    given = [str(tmp_path / "texts"), str(tmp_path / "found")]
    ran = subprocess.run([sys.executable, "-c", code, *given], cwd=root, capture_output=True, text=True)
    assert ran.stdout.strip() == "[0, 50]", ran.stderr


def test_pieces_do_not_change_anchors(monkeypatch):
    draw = random.Random(8)
    texts = pa.array(["".join(draw.choices("ab ", k=k)) for k in (0, 49, 50, 700, 3000)] + ["=" * 400, ""])

    def anchor_of_each_string():
        found = suffix_dedup.Anchors(texts)
        spans = zip(found.first, found.last, found.anchor, found.hashes)
        return sorted((start, at, key) for first, last, at, key in spans for start in range(first, last + 1))

    whole = anchor_of_each_string()
    assert len(whole) == sum(max(len(text) - 49, 0) for text in texts.to_pylist())
    monkeypatch.setattr(suffix_dedup, "PIECE", 101)
    assert anchor_of_each_string() == whole


def test_packed_rows_hold_all_tokens(docs, none):
    path, pieces = jobs.vocabulary_path(), defaultdict(list)
    for row in packing.pack_documents(docs, path, row_tokens=64).collect():
        ids, positions = (np.frombuffer(column, "<i4") for column in (row.input_ids, row.position_ids))
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens and (ids[row.n_tokens :] == packing.PAD_ID).all()
        for start, end, doc_id, at in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_starts):
            pieces[doc_id].append((at, ids[start:end].tolist()))
            assert positions[start:end].tolist() == list(range(end - start))
    for row in bpe.encode_and_decode(docs, path).collect():
        assert sum((ids for _, ids in sorted(pieces[row.doc_id])), []) == row.ids
    assert packing.pack_documents(none, path).count() == 0


def test_best_fit_matches_a_plain_search():
    draw = np.random.default_rng(1)
    lengths, rooms = draw.integers(1, 50, 400), []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        best = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        rooms[best:] = rooms[best:] or [50]
        rooms[best] -= length
    rows = packing.best_fit_decreasing(lengths, 50)
    assert sorted(sum(rows, [])) == list(range(400))
    assert sorted(50 - lengths[row].sum() for row in rows) == sorted(rooms)


def test_mix_meets_targets(docs, texts, none):
    rows = mixing.mix(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        assert row.size == len(WORD.findall(texts[row.doc_id])) and 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    want, left, level = {}, sum(sizes.values()), None
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    while weights:
        level = left / sum(weights.values())
        over = [s for s, weight in weights.items() if weight * level > 3 * sizes[s]]
        want |= {s: 3 * sizes[s] for s in over} or {s: weight * level for s, weight in weights.items()}
        left -= sum(3 * sizes[s] for s in over)
        weights = {s: weight for s, weight in weights.items() if s not in over} if over else {}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 32 for s in sizes)
    assert sorted(map(str, mixing.mix(docs.repartition(3)).collect())) == sorted(map(str, rows))
    assert mixing.mix(none).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_each_shard_takes_its_own_quota(spark, docs):
    rows = mixing.mix(docs, shards=4).collect()
    sizes = spark.createDataFrame([(row.source, row.size) for row in rows], "source string, size long")
    got = defaultdict(Counter)
    for row in rows:
        assert len(row.by_shard) == 4 and min(row.by_shard) >= 0 and sum(row.by_shard) == row.taken
        got[row.source].update(dict(enumerate(row.by_shard)))
    for row in mixing.block_quotas(mixing.source_targets(sizes), 16, 4).collect():
        # The last block of a source may be shorter, and a shard can pass it three times.
        assert 0 <= 16 * row.blocks - got[row.source][row.shard] <= 48


def test_quotas_follow_highest_quotients(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 9.0, None: 221.0}
    frame = spark.createDataFrame(list(targets.items()), "source string, target double")
    got = Counter()
    for row in mixing.block_quotas(frame, 10, shards=4).collect():
        assert row.blocks >= 0
        got[row.source] += row.blocks
    want = Counter()
    for _ in range(100):
        want[max(targets, key=lambda s: targets[s] / (2 * want[s] + 1))] += 1
    assert got == want


def test_shards_are_contiguous_and_even(docs, texts, none):
    rows = sorted(sharding.assign_shards(docs, 8).collect(), key=lambda row: row.doc_id)
    assert [row.size for row in rows] == [len(texts[row.doc_id].encode()) + 1 for row in rows]
    assert [(row.shard, row.slot) for row in rows] == sorted((row.shard, row.slot) for row in rows)
    sizes, counts = Counter(), Counter()
    for row in rows:
        assert row.slot == counts[row.shard]
        sizes[row.shard] += row.size
        counts[row.shard] += 1
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row.size for row in rows)
    assert sharding.assign_shards(none).count() == 0


def test_shards_are_cut_exactly_at_any_total(spark):
    draw, rows = random.Random(12), []
    for total in (7, 10**10 + 3, 10**14 + 1, 2**62 - 1):
        ends = sorted({draw.randrange(1, total) for _ in range(50)} | {total * i // 8 for i in range(9)} | {total * i // 8 + 1 for i in range(8)})
        rows += [(low, high - low, total) for low, high in zip(ends, ends[1:])]
    frame = spark.createDataFrame(rows, "before long, size long, total long")
    for row in frame.withColumn("shard", sharding.shard_of("before", "size", "total", 8)).collect():
        assert row.shard == min(8 * (2 * row.before + row.size) // (2 * row.total), 7)


def test_toxicity_learns_from_labels(spark):
    draw = random.Random(8)
    clean, rude = [f"w{i}" for i in range(200)], ["gr8bad", "nastyx"]  # made-up words
    texts, labels = [], []
    for i in range(400):
        words = draw.choices(clean, k=draw.randint(5, 200))
        if i % 4 == 0:
            words[draw.randrange(len(words))] = draw.choice(rude)
            words[draw.randrange(len(words))] = draw.choice(rude)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    scorer = toxicity.train(texts[:300], labels[:300])
    rows = [(i, text) for i, text in enumerate(texts[300:])] + [(-1, None), (-2, "")]
    got = by_id(toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), scorer))
    assert sum(got[i].predicted == label for i, label in enumerate(labels[300:])) >= 95
    assert got[-1].score == got[-2].score == 0
    assert toxicity.train(["a b"], [0]).score(__import__("pyarrow").array(["a", ""]))[1] == 0


def test_toxicity_scores_keep_the_class_ratio_of_all_labels(spark):
    draw = random.Random(9)
    # Labels of made-up words that say nothing about them: only the share of toxic documents can be learned.
    rows = [(i, " ".join(draw.choices([f"w{j}" for j in range(50)], k=20)), int(i % 10 == 0)) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), most_toxic=200, most_clean=200)
    scores = [row.score for row in toxicity.score_documents(frame, scorer).collect()]
    assert 0.05 < sum(scores) / len(scores) < 0.2


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_identifiers_match_plain_patterns(spark, none):
    draw, parts = random.Random(6), ["a@b.c", "_x@", "1.2.3.4", ".5", "300", "4111 1111 1111 1111", "+1 (858) 555-0100", " ", "é", "-7", "@d.e-f."]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(0, 12)))) for i in range(400)] + [(-1, None), (-2, "7" * 50000), (-3, "a@b.c é 1.2.3.4\n" * 700)]
    got = by_id(privacy.report_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    for doc_id, text in rows:
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if _valid(kind, m[0]))
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(), text
        assert {s[2] for s in spans} <= {*got[doc_id].spans.split(","), ""}
    assert privacy.report_personal_data(none).count() == 0


def test_terms_that_give_an_entity_away_are_redacted(spark):
    draw = random.Random(2)
    words = [f"plain{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]
    rows = [(i, " ".join(draw.choices(words, k=30)) + f" user{i}@example.com " + " ".join(draw.choices(words, k=30))) for i in range(40)]
    rows += [(100 + i, f"{draw.choice(words)} falconer boss@example.com {draw.choice(words)} {draw.choice(words)}") for i in range(6)]
    clean = by_id(privacy.redact(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all("[TERM] [EMAIL]" in clean[100 + i].text and "plain" in clean[100 + i].text for i in range(6))
    assert all("[TERM]" not in clean[i].text and "@" not in clean[i].text for i in range(40))


def test_telling_terms_are_redacted_wherever_they_stand(spark):
    draw = random.Random(3)
    words = [f"plain{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]
    far = " ".join(draw.choices(words, k=3000))
    # Made-up names and addresses.
    rows = [(i, " ".join(draw.choices(words, k=60))) for i in range(60)]
    rows += [(100 + i, f"Falconer boss@example.com {far} é😀 {i} falconer.") for i in range(4)]
    rows += [(200, f"{words[0]} FALCONER {words[1]}"), (201, f"{words[2]} falconer@example.org"), (202, f"{words[3]} falconers")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = by_id(privacy.redact(frame))
    assert all(clean[100 + i].text == f"[TERM] [EMAIL] {far} é😀 {i} [TERM]." for i in range(4))
    assert clean[200].text == f"{words[0]} [TERM] {words[1]}"
    assert clean[201].text == f"{words[2]} [EMAIL]" and clean[202].text == f"{words[3]} falconers"
    assert all(clean[i].text == text for i, text in rows[:60])


def test_terms_beside_identifiers_seen_once_are_judged(spark):
    draw = random.Random(5)
    words = ["of", "to", *(f"plain{c}" for c in "abcdefgh")]
    rows = [(i, " ".join(draw.choices(words, k=40))) for i in range(1000)]
    # Made-up names and addresses.
    rows += [(2000, "plaina of Ng once@example.com to plainb"), (2001, "plainc Ng plaind"), (2002, "to Oduya +1 (858) 555-0100 of")]
    clean = by_id(privacy.redact(spark.createDataFrame(rows, "doc_id long, text string")))
    assert clean[2000].text == "plaina of [TERM] [EMAIL] to plainb" and clean[2001].text == "plainc [TERM] plaind"
    assert clean[2002].text == "to [TERM] [PHONE] of" and all(clean[i].text == text for i, text in rows[:1000])


def test_redaction_keeps_rows_and_columns_and_common_words(spark):
    # Made-up addresses; the columns are named as those that the search adds.
    rows = [(1, "write to a@b.org now", 20, "k", "s", "r"), (1, None, None, None, None, None), (1, "write to a@b.org now", 20, "k", "s", "r")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, key string, spans string, row string")
    clean = privacy.redact(frame)
    assert clean.schema == frame.schema
    want = [(1, None, None, None, None, None)] + 2 * [(1, "write to [EMAIL] now", 20, "k", "s", "r")]
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(want, key=str)
    # A word that many documents use doesn't tell who is meant, however large the corpus.
    rows = [(i, "harbour " * (i % 20 == 0) + "plain words") for i in range(1000)] + [(5000, "harbour one@example.com plain")]
    for count in (1, 8):
        many = spark.createDataFrame(rows + [(10_000 + i, "plain words") for i in range(1000 * count)], "doc_id long, text string")
        assert privacy.redact(many).where("text like '%TERM%'").count() == 0


def test_codec_equals_the_tokenizers_library(docs, texts, none):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(jobs.vocabulary_path())
    got = by_id(bpe.encode_and_decode(docs, jobs.vocabulary_path()))
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert got[doc_id].ids == ids and got[doc_id].n_tokens == len(ids)
        assert got[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    draw = random.Random(3)
    odd = ["".join(draw.choices(" \t\n\x1c\x85\u3000aB9'é½語😀.,\x00", k=40)) for _ in range(500)] + ["ab" * 900, "<|endoftext|> x"]
    assert [*codec.encode_batch(odd)] == [e.ids for e in reference.encode_batch(odd, add_special_tokens=False)]
    assert bpe.encode_and_decode(none, jobs.vocabulary_path()).count() == 0


def test_words_end_with_their_text():
    from tokenizers import Tokenizer

    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    reference, draw = Tokenizer.from_file(jobs.vocabulary_path()), random.Random(6)
    parts = [" ", "'", "s", "'re", "ve", "\n", "\u3000", "9", "é", "😀", "<|endoftext|>", "<|endo", "ftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(5000)] + ["<|endo", "ftext|>", "'", "s", "'r", "e", ""]
    assert [*codec.encode_batch(texts)] == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert [*codec.encode_batch([""])] == [[]] and [*codec.encode_batch([])] == []


def test_looks_up_each_different_word_once():
    class Counting(bpe.Codec):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        codec = Counting(file.read())
    assert [len(ids) for ids in codec.encode_batch([" one two" * 1000, " two one" * 500])] == [2000, 1000]
    assert codec.looked_up == 2


def test_merging_many_new_words_takes_little_memory():
    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=14)) for _ in range(40_000)]
    tracemalloc.start()
    codec.learn(words)
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most - kept < 10e6


def test_fingerprints_estimate_similarity(docs, texts, none):
    def shingles(text):
        words = WORD.findall(text)
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}

    got, order = by_id(fingerprints.fingerprint_with_edits(docs)), sorted(texts, reverse=True)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        if min(len(a), len(b)) > 60:
            assert abs(got[doc_id].near_edited - len(a & b) / len(a | b)) < 0.2
    prints = defaultdict(set)
    for doc_id, text in texts.items():
        prints[text].add(got[doc_id].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert fingerprints.fingerprint_with_edits(none).count() == 0


def test_quality_measures_match_plain_counts(docs, texts, none):
    got = by_id(quality.judge(docs))
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len({*lines}), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.judge(none).count() == 0
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    assert {row.doc_id for row in good.collect()} == {doc_id for doc_id, row in got.items() if row.kept}


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text.lower())
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}
    part = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if part[a] != part[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {doc_id: low if p == high else p for doc_id, p in part.items()}
    got = by_id(near_dedup.find_near_duplicates(docs, 3, 0.85))
    assert {doc_id: (row.n_shingles, row.component_id) for doc_id, row in got.items()} == {d: (len(sets[d]), part[d]) for d in ids}
    kept = near_dedup.keep_one_of_each(docs, 3, 0.85)
    assert kept.count() == len({*part.values()}) and kept.columns == docs.columns
    assert near_dedup.find_near_duplicates(none).count() == 0


def test_sketches_are_compared_in_one_python_step(spark, capsys):
    """Each further step on Python would hold one more worker process for each task."""
    draw = np.random.default_rng(2)
    sketch = draw.integers(0, 9000, (2, near_dedup.REGISTERS)).astype(np.uint16)
    rows = [(b"p", sketch[0].tobytes(), 500), (b"q", sketch[0].tobytes(), 500), (b"r", sketch[1].tobytes(), 500)]
    sets = spark.createDataFrame(rows, "set_key binary, sketch binary, n_shingles long")
    pairs = spark.createDataFrame([(b"p", b"q"), (b"p", b"r")], "a binary, b binary")
    likely = near_dedup._likely(pairs, sets, 0.85)
    assert [(bytes(row.a), bytes(row.b), round(row.likeness, 6)) for row in likely.collect()] == [(b"p", b"q", 1.0)]
    likely.explain()
    steps = re.findall(r"ArrowEvalPython|MapInArrow", capsys.readouterr().out.split("== Initial Plan ==")[0])
    assert len(steps) == 1


def test_near_duplicates_are_dropped_by_row(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "a", 0), (2, text + " x", "a", 0), (2, "another text", "a", 0), (3, "third", "a", 0), (3, "third", "a", 0)]
    rows += [(None, text, "a", 0), (None, None, "a", 0), (4, None, "a", 0), (5, "", "a", 0), (6, "", None, 0)]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, set_key string, kept int"))
    want = [rows[i] for i in (0, 2, 3, 6, 7, 8, 9)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_pipeline_runs_every_stage(spark, tmp_path):
    import corpus_pipeline

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, source)
    assert result.count() > 0 and result.where("n_tokens <> size(ids)").count() == 0
