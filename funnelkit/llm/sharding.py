"""Contiguous shards of equal bytes, cut from global prefix sums of document sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.running import with_global_totals


def shard_of(before: str, size: str, total: str, shards: int) -> Column:
    """The shard in which the middle of a row's bytes falls when total bytes are cut at equal targets.

    Decimals keep the products exact for totals of any size that a long can hold.
    """
    middle, whole = f"2 * cast({before} as decimal(20,0)) + {size}", f"2 * cast({total} as decimal(20,0))"
    shard = F.expr(f"({middle}) * {shards} div ({whole})")
    return F.least(shard, F.lit(shards - 1)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row of docs, in doc_id order.

    A document's size is the UTF-8 length of its text plus one, for a separator; null texts have
    size 1. Document i goes to the shard in which the middle of its byte range falls when the whole
    corpus is cut at equal targets, so shards are contiguous in doc_id and their sizes differ from
    the target by at most one document at each end. Slots count from 0 within a shard. Repeated
    doc_ids are told apart by checksum and size; fully equal rows take neighbouring slots. An empty
    table gives an empty result.

    Returns doc_id, size, text_crc32 (unsigned, of the UTF-8 text), shard, slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit(1).alias("_one"),
    )
    placed = with_global_totals(rows, ["doc_id", "text_crc32", "size"], {"_before": "size", "_rank": "_one"})
    placed = placed.withColumn("shard", shard_of("_before", "size", "_before_all", shards))
    firsts = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    placed = placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_rank") - F.col("_first"))
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
