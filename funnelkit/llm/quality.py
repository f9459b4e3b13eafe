"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Every measure is a column expression over the whole text, so judging a document needs no shuffle,
no Python and no second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]+"
WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = sorted(
    form
    for word in (
        "the of and to in is that it for on with as are be this by an was from at or "
        "der die das und von mit den zu ist im ein eine auf nicht sich für des als "
        "de la le et les des un une du en que pour dans est au par sur qui avec ne pas "
        "el los las y del se por con una para su al lo como más"
    ).split()
    for form in (word, word.capitalize())
)


@dataclass(frozen=True)
class Rule:
    """Keeps documents whose measure lies in [low, high]; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Production thresholds. Ratios are shares of words, of word characters or of worded lines.
RULES = (
    Rule("length", "n_words", low=20),
    Rule("repeats", "repeat_ratio", high=0.3),
    Rule("word_length", "mean_word_length", low=2.0, high=15.0),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.02),
    Rule("lines", "dup_line_ratio", high=0.4),
)


def _ratio(part: Column, whole: Column) -> Column:
    """part / whole, 0 where whole is 0."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _joined_hashes(words: int) -> Column:
    """Hashes of twice as many words: each with the one that starts `words` later."""
    later = F.slice("_hashes", words + 1, F.greatest(F.size("_hashes"), F.lit(1)))
    return F.zip_with("_hashes", later, lambda a, b: F.xxhash64(a, b))


def _repeated(key: Column, i: Column) -> Column:
    """Whether a window's hash equals that of a neighbour in hash order."""
    after = F.get("_keyed", i + 1)["h"]
    before = F.when(i > 0, F.get("_keyed", i - 1)["h"])
    return key["h"].eqNullSafe(after) | key["h"].eqNullSafe(before)


def _covered_words() -> Column:
    """Number of words that the windows starting at `_starts` (ascending) cover together."""
    whole = F.lit(WINDOW_WORDS)
    later = F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1)))
    added = F.zip_with("_starts", later, lambda here, after: F.least(F.coalesce(after - here, whole), whole))
    return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)


def measures(docs: DataFrame) -> DataFrame:
    """docs with the measures of each whole text in place of `text`; null texts count as empty.

    Adds n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (those equal to
    an earlier one), n_repeat_words (words inside windows of eight words that occur twice or more),
    n_stop_words and the ratios that the rules read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    empty_keys = F.array().cast("array<struct<h:bigint,i:int>>")
    # Each step keeps only what later steps read; a column read several times stays materialised.
    steps = [
        {
            "_words": F.array_remove(F.split(text, f"{WHITE_SPACE}+"), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE)),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        },
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda word: word.isin(STOP_WORDS))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
            "_words": None,
            "_lines": None,
            "text": None,
        },
        # Hashes of 2, 4 and then 8 consecutive words, each from two shorter ones.
        {"_hashes": _joined_hashes(1)},
        {"_hashes": _joined_hashes(2)},
        {"_hashes": _joined_hashes(4)},
        {"_hashes": F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW_WORDS - 1), F.lit(0)))},
        {
            "_keyed": F.when(
                F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
                F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ).otherwise(empty_keys),
            "_hashes": None,
        },
        {"_starts": F.array_sort(F.transform(F.filter("_keyed", _repeated), lambda k: k["i"])), "_keyed": None},
        {"n_repeat_words": _covered_words(), "_starts": None},
    ]
    for step in steps:
        docs = docs.withColumns({name: value for name, value in step.items() if value is not None})
        docs = docs.drop(*[name for name, value in step.items() if value is None])
    ratios = {
        "mean_word_length": _ratio(F.col("word_chars"), F.col("n_words")),
        "symbol_ratio": _ratio(F.col("n_symbols"), F.col("word_chars")),
        "stop_word_ratio": _ratio(F.col("n_stop_words"), F.col("n_words")),
        "dup_line_ratio": _ratio(F.col("n_dup_lines"), F.col("n_lines")),
        "repeat_ratio": _ratio(F.col("n_repeat_words"), F.col("n_words")),
    }
    return docs.withColumns(ratios)


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a row of `measures` breaks, in the order of the table."""
    broken = []
    for rule in rules:
        low = F.col(rule.measure) < rule.low if rule.low is not None else F.lit(False)
        high = F.col(rule.measure) > rule.high if rule.high is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed, kept and failed_rules.

    base_failed marks texts of under 20 words, or with more than 30% of their words in repeated
    windows. Null and empty texts have no words and fail. Equal rows are judged alike; other
    columns of docs are ignored.
    """
    judged = measures(docs.select("doc_id", "text"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumns({"base_failed": base, "failed_rules": failed_rules(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows of docs that pass every rule, with the columns of docs unchanged."""
    packed = docs.select(F.col("text"), F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    # A filter on plain columns would be pushed below the measures, and copy their expressions at each
    # step on the way. One that reads a row number stays above them.
    judged = measures(packed).withColumns(
        {"_broken": F.size(failed_rules(rules)), "_place": F.monotonically_increasing_id()}
    )
    return judged.where((F.col("_broken") == 0) & (F.col("_place") >= 0)).select("_row.*")
