"""Corpus jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import bpe, fingerprints, licenses, mixing, near_dedup, packing, privacy, quality, sharding, suffix_dedup, toxicity


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long passages that an earlier one has too."""
    return suffix_dedup.remove_repeats(_documents(spark, root)).drop("kept")


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids, packed into rows of equal length for training."""
    return packing.pack_documents(_documents(spark, root), vocabulary_path())


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources by target weights takes, in all and for each shard."""
    mixed = mixing.mix(_documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "by_shard")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes; shards move when their number changes."""
    placed = sharding.assign_shards(_documents(spark, root), 8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that aren't held out."""
    docs = _documents(spark, root)
    return toxicity.score_documents(docs, toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    return privacy.report_personal_data(_documents(spark, root))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    return bpe.encode_and_decode(_documents(spark, root), vocabulary_path()).drop("ids")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """A fingerprint of each document, and how it tells an edited version and an unrelated text apart."""
    return fingerprints.fingerprint_with_edits(_documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it passes the rules."""
    return quality.judge(_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, directly or over others."""
    return near_dedup.find_near_duplicates(_documents(spark, root), words=3, similarity=0.85)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in each document: exact places of the best known ones, and labels of all that come close."""
    found = licenses.find_notices(_documents(spark, root))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    firsts = F.transform("exact", lambda p: p["first_word"])
    likeness = F.transform("places", lambda p: 1 - p["edits"] / (p["end"] - p["start"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.greatest(F.array_max(likeness), F.lit(0.0)), F.lit(0.0)).alias("score"),
        "places",
    )
