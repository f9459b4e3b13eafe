"""Mixing sources to target weights by Sainte-Laguë apportionment of equal word blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.running import with_global_totals

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: its weight's share of all words, at most repeats times its size.

    Sources in code-point order, null last, take the weights in turn. What a capped source can't give
    is shared by weight among the others until none is above its cap. sizes has source and size; the
    result has source, source_size, weight and target. One row per source passes through one task.
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), place % len(weights)))
    cap = repeats * F.col("source_size")
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    # Words per unit of weight if exactly the sources before this one were capped; the largest is right.
    sources = sources.withColumn("_level", (F.sum("source_size").over(everyone) - capped) / open_weight)
    level = F.max("_level").over(everyone)
    sources = sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))
    return sources.drop("_level")


def block_quotas(targets: DataFrame, block_words: int, shards: int = 1) -> DataFrame:
    """Blocks each source gives to each shard, by highest quotients target / (2 * blocks so far + 1).

    The blocks of all targets are dealt in quotient order, and shards take equal runs of that order;
    a shard's quotas are the differences between apportionments of growing totals. Rounding
    target shares finds all blocks but a few around each source's share, and only those are ranked.
    Returns source, shard, blocks.
    """
    everyone = Window.partitionBy()
    total = F.sum("target").over(everyone)
    houses = targets.withColumns({"_all": total, "_sources": F.count(F.lit(1)).over(everyone)})
    houses = houses.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    house = F.round(F.col("_all") / block_words * (F.col("shard") + 1) / shards).cast("long")
    share = F.when(F.col("_all") > 0, F.col("target") / F.col("_all")).otherwise(F.lit(0.0))
    houses = houses.withColumns({"_house": house, "_share": share})
    near = F.floor(F.col("_share") * F.col("_house") + 0.5)
    slack = F.ceil(F.col("_share") * F.col("_sources") / 2) + 2
    houses = houses.withColumns({"_sure": F.greatest(near - slack, F.lit(0)), "_most": near + slack})
    seats = houses.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
    by_quotient = Window.partitionBy("shard").orderBy(
        (F.col("target") / (2 * F.col("_seat") + 1)).desc(), F.col("source").asc_nulls_last(), "_seat"
    )
    sure = houses.groupBy("shard").agg(F.sum("_sure").alias("_given"))
    seats = seats.withColumn("_rank", F.row_number().over(by_quotient)).join(sure, "shard")
    won = (F.col("_rank") <= F.col("_house") - F.col("_given")) & (F.col("target") > 0)
    upto = seats.groupBy("source", "shard").agg((F.first("_sure") + F.count_if(won)).alias("_upto"))
    before = F.lag("_upto", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return upto.select("source", "shard", (F.col("_upto") - before).cast("long").alias("blocks"))


def _overlap(start: Column, size: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(start + size, high) - F.greatest(start, low), F.lit(0))


def mix(docs: DataFrame, block_words: int = 16, shards: int = 8, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    The result has doc_id, source, size, source_size, target, taken and by_shard, which splits taken
    among the shards in their order.

    Sizes are counted in words; null texts have none. Within a source, documents are laid end to end
    in an order drawn from the seed and cut into equal blocks. From a start drawn from the seed, each
    shard takes its own quota of blocks where the one before it ended, round and round, so no document
    is taken more than three times over and reruns agree. Null sources form one source. Repeated rows
    are separate documents; an empty table gives an empty result.
    """
    # The order key covers the text as well, so that rows repeating a doc_id spread out too.
    key = F.xxhash64(F.lit(seed), "doc_id", F.length("text"))
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("_key"))
    rows = with_global_totals(rows, ["source", "_key", "doc_id", "size"], {"_before": "size"}).drop("_before_all")
    targets = source_targets(rows)
    quotas = block_quotas(targets, block_words, shards)
    upto = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    run = F.struct("shard", (upto - F.col("blocks")).alias("before"), upto.alias("upto")).alias("_run")
    quotas = quotas.select("source", run).groupBy("source").agg(F.array_sort(F.collect_list("_run")).alias("_runs"))
    starts = rows.groupBy("source").agg(F.min("_before").alias("_source_start"))
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    sources = (
        targets.withColumnRenamed("source", "_source")
        .join(quotas, F.col("_source").eqNullSafe(F.col("source")))
        .drop("source")
        .join(starts, F.col("_source").eqNullSafe(F.col("source")))
        .drop("source")
        .withColumn("_blocks", blocks)
        .withColumn("_low", F.pmod(F.xxhash64(F.lit(seed), "_source"), F.col("_blocks")) * block_words)
    )
    start, size, circle = F.col("_before") - F.col("_source_start"), F.col("size"), F.col("_blocks") * block_words

    def words(quota: Column) -> Column:
        """Words of the document in so many blocks from the start."""
        quota = F.least(quota, MOST_REPEATS * F.col("_blocks"))
        low, high = F.col("_low"), F.col("_low") + F.pmod(quota, F.col("_blocks")) * block_words
        passes = F.floor(quota / F.col("_blocks"))
        return (passes * size + _overlap(start, size, low, high) + _overlap(start, size, low - circle, high - circle)).cast("long")

    taken = words(F.element_at("_runs", -1)["upto"])
    by_shard = F.transform("_runs", lambda run: words(run["upto"]) - words(run["before"]))
    mixed = rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), by_shard.alias("by_shard"))


def mixed_documents(docs: DataFrame, block_words: int = 16, seed: int = 7) -> DataFrame:
    """docs as the mix takes them: each row as often as its share of taken words, rounded.

    Documents without words are in no block and are left out. Columns are those of docs.
    """
    packed = docs.select("doc_id", "source", "text", F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    # Rows that repeat a doc_id with equal sizes share the mean of their copies.
    wanted = mix(docs, block_words, seed=seed).groupBy("doc_id").agg(F.max(copies).alias("_copies"))
    joined = packed.join(wanted, packed["doc_id"].eqNullSafe(wanted["doc_id"])).where("_copies > 0")
    return joined.select(F.explode(F.array_repeat("_row", F.col("_copies"))).alias("_row")).select("_row.*")
