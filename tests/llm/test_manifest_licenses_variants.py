"""The hash-tree manifest, the search for license notices and spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from funnelkit.llm import licenses, manifest, variants

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves):
    """The root of leaves and, for each of them, its siblings from the lowest level up."""
    nodes, under, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                if max(a, b) < len(nodes):
                    for leaf in under[a]:
                        siblings[leaf].append(nodes[b])
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], siblings


def test_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "en": 1, "de": 300, "fr": 129, "é": 64}  # over several families, and a lone leaf
    rows = []
    for lang, count in sizes.items():
        rows += [(7 * i, f"s{i}" if i % 5 else None, lang, i if i % 3 else None, "é\n" * (i % 4) if i % 11 else None) for i in range(count)]
    rows.append(rows[20])  # a repeated row
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(6)
    frame = frame.withColumn("tree", F.lit("other")).withColumn("low", F.lit(1))  # columns with clashing names
    changed = manifest.record_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in FIELDS))
    got = manifest.prove(frame, F.when(F.col("doc_id") % 2 == 0, changed)).collect()

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        leaves = sorted((row[0], _leaf(row)) for row in rows if row[2] == lang)
        trees[lang] = leaves, *_tree([leaf for _, leaf in leaves])
    root, tops = _tree([trees[lang][1] for lang in langs])
    want = Counter()
    for lang, top in zip(langs, tops):
        leaves, subroot, siblings = trees[lang]
        want.update((doc_id, leaf, subroot, root, H(*below, *top)) for (doc_id, leaf), below in zip(leaves, siblings))
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == want
    untouched = {_leaf(row) for row in rows if row[3] is None}
    assert all(r.verified == (r.leaf in untouched) == (r.folded_root == root) for r in got if r.doc_id % 2 == 0)
    assert all(r.verified for r in manifest.prove(frame).collect())
    assert manifest.prove(frame.limit(0)).count() == 0


def test_one_row_is_its_own_root(spark):
    row = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    [got] = manifest.prove(row).collect()
    assert got.leaf == got.subroot == got.root == _leaf((1, None, None, None, None)) and got.verified and got.proof_sha256 == H()


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_notices_are_all_found_and_edited_ones_too(spark):
    draw = random.Random(5)
    parts = ["MIT", "License", "license", "Apache", "general", "PUBLIC", "é", "mit-license", ". ", "of", "licenses", "generals", "x1"]
    rows = [(i, draw.choice([" ", "\n", ", "]).join(draw.choices(parts, k=draw.randint(0, 60)))) for i in range(600)]
    rows += [(-1, None), (-2, ""), (-3, "MIT License " * 3000), (-4, "é" * 10000 + " General, Public  License"), (-5, "mit license")]
    got = {row.doc_id: row for row in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        words = _words(text)
        want = sorted((i, licenses.NOTICES[phrase]) for phrase in licenses.EXACT for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        row = got[doc_id]
        assert row.n_words == len(words) and sorted((p.first_word, p.label) for p in row.exact) == want, text
        assert {label for _, label in want} <= {p.label for p in row.places}
        for p in row.places:
            assert _words(text[p.start : p.end]) == words[p.first_word : p.first_word + len(_words(text[p.start : p.end]))]

    # Notices with spelling mistakes made up for this test, and sentences that only sound like one.
    edited = {
        1: ("Relased under the Apache Licence.", {"apache"}),
        2: ("GNU Genral Public License 3", {"gpl"}),
        3: ("é Permission is herby granted, free of charge, to any persn obtainng a copy", {"mit"}),
        4: ("The public license was general. They permit licenses.", set()),
        5: ("to any person obtaining a copy", set()),
    }
    frame = spark.createDataFrame([(i, text) for i, (text, _) in edited.items()], "doc_id long, text string")
    for row in licenses.find_notices(frame).collect():
        text, labels = edited[row.doc_id]
        assert {p.label for p in row.places} == labels and not row.exact and all(p.edits for p in row.places)
    assert licenses.find_notices(frame.limit(0)).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_those_of_all_pairs(spark):
    draw = random.Random(7)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 8))) for _ in range(500)}
    words |= {"aaaaaaaa" + "b" * k + end for k in range(8) for end in ("", "a", "ab", "Éa")}  # long nodes in both tries
    words = sorted(words)
    texts = [" ".join(sum(([w.upper() if w.isascii() and draw.random() < 0.2 else w] * draw.choice([1, 5, 6, 30, 200]) for w in draw.sample(words, 90)), [])) for _ in range(12)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(90, None), (91, ""), (92, "1 2, 3"), (93, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("x"))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for _, text in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if _near(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    got = {row.word: row for row in variants.group_variants(frame).collect()}
    assert got.keys() == counts.keys() and any(form.values())
    for w, row in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    assert variants.group_variants(frame.limit(0)).count() == 0
