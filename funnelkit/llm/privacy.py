"""Personal data: patterns for direct identifiers, and corpus statistics for terms that give them away."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.plans.context import ensure_checkpoint_dir

# Look-behinds let a search enter each run of characters once, so long runs stay linear; \G allows a
# match to begin inside a run where the last one ended. Possessive loops never back up.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
IP = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
TERM = r"\p{L}++"
ADDRESS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*+@[A-Za-z0-9.-]*+"  # also parts of one
COMMON = 20_000
SLOTS = 1 << 14
CONTEXT_CHARS = 40
CANDIDATES = 3
LEAST_BITS = 2.0
RUN = 256
SPAN = "array<struct<start:int,order:int,end:int,value:string>>"


def _matches(text: Column, pattern: Column, order: int) -> Column:
    """Spans of a pattern's matches in text order; positions in code points, the end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    # Each step is the gap before a match and the match; the running sum ends at the match's end.
    steps = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    steps = F.filter(steps, lambda s: s["value"].isNotNull())

    def extend(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def run(done: Column, part: Column) -> Column:
        none = F.struct(done["at"].alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(part, none, extend, lambda end: F.struct(end["at"].alias("at"), F.concat(done["runs"], F.array(end["spans"])).alias("runs")))

    # Spans grow in runs, so that a match copies those of its run and not all earlier ones.
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / RUN).cast("int")), lambda i: F.slice(steps, i * RUN + 1, RUN))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("runs"))
    return F.aggregate(parts, begin, run, lambda done: F.flatten(done["runs"]))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits fits."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def identifiers(text: Column) -> Column:
    """Spans of emails, IP addresses, card and phone numbers in text, by start and then kind."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    valid = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(IP),
        "card": lambda span: F.length(digits(span)).between(12, 19) & _luhn(digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }
    every = [
        F.when(text.rlike(HINTS[kind]), F.filter(_matches(text, F.lit(pattern), order), valid[kind])).otherwise(
            F.array().cast(SPAN)
        )
        for order, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*every))


def _replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """text with each span replaced by what by makes of it; overlapping spans become one, made from the first."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["done"], before, by(span))
        done = F.when(span["start"] >= state["at"], fresh).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.aggregate(spans, begin, replace, finish)


def _contexts(text: Column, spans: Column) -> Column:
    """The different pairs of an entity and a term that stands near it, for the identifiers in a text."""

    def near(span: Column) -> Column:
        # A character more on either side tells whether the outermost word is whole.
        low = F.greatest(span["start"] - CONTEXT_CHARS - 1, F.lit(0))
        left = F.substring(text, low + 1, span["start"] - low)
        right = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS + 1))
        left = F.when(F.length(left) > CONTEXT_CHARS, F.regexp_replace(left, r"^\p{L}+", "")).otherwise(left)
        right = F.when(F.length(right) > CONTEXT_CHARS, F.regexp_replace(right, r"\p{L}++$", "")).otherwise(right)
        entity = F.lower(span["value"])
        terms = F.transform(_words(F.concat_ws(" ", left, right)), F.lower)
        return F.transform(terms, lambda term: F.struct(entity.alias("entity"), term.alias("term")))

    return F.array_distinct(F.flatten(F.transform(spans, near)))


def _words(text: Column) -> Column:
    """The different words of text as written, without those in emails, whose parts are no words of it."""
    bare = F.when(text.contains("@"), F.regexp_replace(text, ADDRESS, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(TERM), F.lit(0)))


def _telling_terms(pairs: DataFrame, entities: DataFrame, frequency: DataFrame, rows: int) -> DataFrame:
    """Terms that give away an entity.

    Counted are the documents that have the entity, the term, and the term beside the entity. A term
    tells too much once it leaves no more than CANDIDATES to choose from, which is at least LEAST_BITS
    of information about the entity. Neither depends on the size of the corpus. This judges entities
    seen once as well: a rare word beside them tells much, one that many documents use tells little.
    """
    pairs = pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"))
    known = pairs.join(entities, "entity").join(frequency, "term")
    # One more document, which has the entity as often as any other does, tempers terms seen once.
    chance = F.col("seen") / rows
    certainty = (F.col("both") + chance) / (F.col("uses") + 1)
    tells = (certainty * CANDIDATES >= 1) & (F.log2(certainty / chance) >= LEAST_BITS)
    return known.where(tells).select("term").distinct()


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(64 * SLOTS))


def _may_tell(telling: DataFrame, frequency: DataFrame) -> Callable[[Column], Column]:
    """A test that every telling word passes, and few others do.

    It is a table of SLOTS integers with a bit set for each telling term, whatever their number. Of
    the COMMON commonest words, those that share a bit with a telling term are told apart by name.
    """
    slots = telling.select(_slot(F.col("term")).alias("s"))
    slots = slots.groupBy(F.expr("int(s div 64)").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(s % 64))")).alias("bits"))
    filled = {row["at"]: row["bits"] for row in slots.collect()}  # SLOTS rows at most
    table = F.from_json(F.lit(json.dumps([filled.get(i, 0) for i in range(SLOTS)])), "array<bigint>")

    def has_bit(term: Column) -> Column:
        slot = _slot(term)
        return F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1

    common = frequency.orderBy(F.desc("uses"), "term").limit(COMMON).select("term")
    alike = [row["term"] for row in common.where(has_bit(F.col("term"))).join(telling, "term", "left_anti").collect()]
    named = F.array(*map(F.lit, alike)).cast("array<string>")
    return lambda word: has_bit(F.lower(word)) & ~F.array_contains(named, F.lower(word))


def _occurrences(rows: DataFrame, telling: DataFrame, frequency: DataFrame) -> DataFrame:
    """key and terms: the spans of all telling terms in the texts of rows, wherever they stand.

    Texts stay where they are read: only words that may be telling go to the join with those that are.
    """
    text, may_tell = F.col("text"), _may_tell(telling, frequency)

    def places(words: Column) -> Column:
        any_word = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
        return F.when(F.size(words) > 0, _matches(text, any_word, len(PATTERNS)))

    # As a lambda's argument the list of words is made once for each text, and not wherever it is used.
    spans = F.transform(F.array(F.filter(_words(text), may_tell)), places)
    found = rows.select("key", F.explode(F.get(spans, F.lit(0))).alias("s")).withColumn("term", F.lower("s.value"))
    return found.join(telling, "term").groupBy("key").agg(F.collect_list("s").alias("terms"))


def _row_key() -> Column:
    """Tells rows apart by doc_id and text; equal rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data for each row of docs: key, doc_id, base and spans.

    base holds direct identifiers, spans also every occurrence of terms that disclose one, in texts
    without the identifier too. Null texts have none; repeated rows have equal spans. key identifies
    the row's doc_id and text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(_row_key(), "doc_id", "text")
    found = rows.select("key", "doc_id", "text", identifiers(F.col("text")).alias("base"))
    near = F.when(F.size("base") > 0, _contexts(F.col("text"), F.col("base")))
    slim = found.select("key", "doc_id", "base", near.alias("near")).checkpoint()
    values = F.array_distinct(F.transform("base", lambda span: F.lower(span["value"])))
    entities = slim.select(F.explode(values).alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("seen"))
    terms = F.array_distinct(F.transform(_words(F.col("text")), F.lower))
    frequency = rows.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    pairs = slim.select(F.explode("near").alias("p")).select("p.*")
    telling = _telling_terms(pairs, entities, frequency, slim.count()).checkpoint()
    slim = slim.select("key", "doc_id", "base")
    if telling.isEmpty():
        return slim.withColumn("spans", F.col("base"))
    joined = slim.join(_occurrences(rows, telling, frequency), "key", "left")
    emails = F.filter("base", lambda span: span["order"] == KINDS.index("email"))
    apart = F.filter("terms", lambda t: ~F.exists(emails, lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    spans = F.array_sort(F.concat("base", F.array_distinct(F.coalesce(apart, F.array().cast(SPAN)))))
    return joined.select("key", "doc_id", "base", spans.alias("spans"))


def _written(spans: str) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ",")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts of each kind of identifier, base_sha256 and spans as text.

    Spans read kind:start:end, by start and then kind. See `find_personal_data` for odd rows.
    """
    found = find_personal_data(docs)
    orders = F.transform("base", lambda span: span["order"])
    counts = [
        (F.size(orders) - F.size(F.array_remove(orders, order))).cast("long").alias(f"n_{kind}")
        for order, kind in enumerate(PATTERNS)
    ]
    digest = F.sha2(_written("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _written("spans").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """docs with identifiers replaced by their kind in brackets and disclosing terms by [TERM].

    Overlapping spans become one, named after the first. n_chars, if docs has it, follows the text.
    All rows and columns stay, whatever their names; repeated rows are redacted alike, and null texts
    stay null.
    """
    spans = find_personal_data(docs).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    # Each row travels in a struct, so its columns can't clash with those added here.
    packed = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = packed.select("row", _row_key()).join(spans, "key", "left")
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    text = _replaced(F.col("row.text"), F.col("spans"), lambda span: F.get(names, span["order"]))
    clean = joined.select("row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(text).alias("clean"))
    fresh = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType if "n_chars" in docs.columns else "long")}
    return clean.select(*[fresh.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
