"""Groups of spelling variants: words one character apart, led by the much more frequent one.

Each start of a word is a node of a trie, each end a node of the trie of reversed words, and every node
has a number. A word that skips one character is a pair of numbers, and so is a word cut in two. Words
that share a pair are one replaced, inserted or deleted character apart, and all such words share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.plans.context import ensure_checkpoint_dir

WORD = r"[A-Za-zÀ-ÿ]+"
PACKED = 7  # characters of one byte that fit into a node's number


def count_words(docs: DataFrame) -> DataFrame:
    """word and n for all words of docs: runs of Latin letters, with only A-Z in lower case.

    Null and empty texts have none; repeated rows count again.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    # Case is folded after counting, on far fewer rows.
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return counts.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _packed(node: Column) -> Column:
    """A short node's number: its characters as the bytes of an integer."""
    return F.conv(F.hex(F.encode(node, "ISO-8859-1")), 16, 10).cast("long")


def _with_nodes(words: DataFrame) -> DataFrame:
    """words with heads and tails: the numbers of the nodes for the first and the last 0, 1, ... characters.

    Nodes of up to PACKED characters are numbered by what they hold, longer ones by a dictionary with
    numbers below 0. Short nodes, which many words share, therefore never meet in a join.
    """
    length = F.length("word")
    heads = F.transform(F.sequence(F.lit(0), F.least(length, F.lit(PACKED))), lambda k: _packed(F.left("word", k)))
    tails = F.transform(F.sequence(F.lit(0), F.least(length, F.lit(PACKED))), lambda k: _packed(F.right("word", k)))
    long = words.where(length > PACKED).select("word", F.explode(F.sequence(F.lit(PACKED + 1), length)).alias("k"))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.left("word", "k").alias("node")), F.struct(F.lit(1).alias("side"), F.right("word", "k").alias("node"))))
    nodes = long.select("word", "k", sides.alias("s")).select("word", "k", "s.*")
    numbers = nodes.select("side", "node").distinct()
    numbers = numbers.withColumn("id", -1 - F.monotonically_increasing_id()).checkpoint()
    named = nodes.join(numbers, ["side", "node"]).groupBy("word").agg(F.array_sort(F.collect_list(F.struct("side", "k", "id"))).alias("deep"))
    named = words.join(named, "word", "left")

    def deeper(side: int) -> Column:
        ids = F.transform(F.filter("deep", lambda d: d["side"] == side), lambda d: d["id"])
        return F.coalesce(ids, F.array().cast("array<bigint>"))

    return named.select("word", "n", F.concat(heads, deeper(0)).alias("heads"), F.concat(tails, deeper(1)).alias("tails"))


def _near(words: DataFrame) -> DataFrame:
    """word, n_near and best (the most frequent near word, as less and form) for words with a near one."""
    length = F.length("word")

    def tail(characters: Column) -> Column:
        return F.get("tails", characters)

    # A character that equals the one before it gives the same word when skipped, so only the first counts then.
    def skip(i: Column) -> Column:
        first = (i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))
        return F.struct(F.get("heads", i).alias("head"), tail(length - i - 1).alias("tail"), F.when(first, 1).otherwise(2).alias("kind"))

    def cut(i: Column) -> Column:
        return F.struct(F.get("heads", i).alias("head"), tail(length - i).alias("tail"), F.lit(0).alias("kind"))

    pairs = F.concat(F.transform(F.sequence(F.lit(0), length - 1), skip), F.transform(F.sequence(F.lit(0), length), cut))
    pairs = _with_nodes(words).select("word", "n", F.explode(pairs).alias("p")).select("word", "n", "p.*")
    # Members of a pair differ in the skipped character alone, or skip none: at most one more than there are letters.
    member = F.struct("word", "n", "kind")
    sharing = pairs.groupBy("head", "tail").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def others(me: Column) -> Column:
        # Kinds 1 and 2 skip a character, 0 none: both skip, or one skips a first character and the other none.
        near = F.filter("members", lambda m: (m["word"] != me["word"]) & ((m["kind"] * me["kind"] > 0) | (m["kind"] + me["kind"] == 1)))
        return F.transform(near, lambda m: F.struct((-m["n"]).alias("less"), m["word"].alias("form")))

    found = F.transform("members", lambda me: F.struct(me["word"].alias("word"), others(me).alias("near")))
    found = sharing.select(F.explode(found).alias("f")).where(F.size("f.near") > 0)
    found = found.select("f.word", F.size("f.near").cast("long").alias("n_near"), F.array_min("f.near").alias("best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following forms from word to form ends. Each round doubles the steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        after = roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next").checkpoint()
        roots = after.select("word", "root")
        if after.where("_next is not null").isEmpty():
            return roots


def group_variants(docs: DataFrame, least_chars: int = 6, least_uses: int = 5, times: int = 5) -> DataFrame:
    """Words of docs with the form that each is a variant of: word, n, n_near, form, form_n and root.

    Only words of at least least_chars characters and least_uses occurrences take part. Two are near if
    one inserted, deleted or replaced character turns one into the other. A word's form is its most
    frequent near word, the first in code-point order among equals, if that has at least times (two or
    more) as many occurrences; else it is null. root follows forms to the last, and is the word itself
    without any. See `count_words` for odd texts; no words give an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs).where((F.length("word") >= least_chars) & (F.col("n") >= least_uses)).checkpoint()
    judged = words.join(_near(words), "word", "left")
    leads = -F.col("best.less") >= times * F.col("n")
    judged = judged.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
