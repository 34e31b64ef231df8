"""Mixing sources to target weights by Sainte-Lague apportionment, in DataFrame operations only.

The mix is counted in blocks of equal numbers of words. Each source gets whole blocks by highest
quotients (target / 1, / 3, / 5, ...), and each of its shards gets whole blocks in the same way by
its words. A shard's documents stand in a seeded order, and its quota is taken from the front of
that order, going round again when the quota is larger than the shard. So at most one document of
a shard is cut, and none is taken more often than the limit allows.

Null texts hold no words. A null source is a source of its own. Sources, shards and repeated rows
are ordered by their values alone, so reruns agree; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.work import put_back, set_aside
from murmur.session import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(items: DataFrame, group: Sequence[str], item: str, votes: str, seats: str) -> DataFrame:
    """Give each group's `seats` to its items by highest quotients of `votes`; adds column quota.

    Most seats follow from one division: with a divisor a little too large, rounding never gives
    out too many, and fewer seats than items are left. Only those are ranked by their quotients.
    """
    whole = Window.partitionBy(*group)
    v, s, n, total = F.col(votes), F.col(seats), F.count("*").over(whole), F.sum(votes).over(whole)
    share = F.coalesce(v / F.nullif(total, F.lit(0)), F.lit(0.0))
    sure = items.withColumns({
        "_sure": F.greatest(F.floor(share * (s - n / 2) + 0.5), F.lit(0)).cast("long"),
        "_most": F.greatest(F.floor(share * (s + n / 2) + 0.5), F.lit(0)).cast("long"),
    }).withColumn("_left", s - F.sum("_sure").over(whole))
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.col(item).asc_nulls_last())
    more = (sure.withColumn("_next", F.explode(F.sequence("_sure", F.greatest(F.col("_most"), F.col("_sure")))))
            .withColumn("_quotient", v / (2 * F.col("_next") + 1))
            .withColumn("_rank", F.row_number().over(ranked)))
    won = F.sum(((F.col("_rank") <= F.col("_left")) & (v > 0)).cast("long"))
    kept = [c for c in items.columns]
    return more.groupBy(*kept, "_sure").agg(won.alias("_won")).select(*kept, (F.col("_sure") + F.col("_won")).alias("quota"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Add column target to a table of source and source_size.

    Sources in code point order, null last, weigh `weights` in turn. Together they get `share` of
    all words; none gets more than `limit` times its own, and what it would get goes to the others.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumns({"_cap": F.col("source_size") * float(limit),
                                   "_weight": F.get(cycle, F.pmod(place, F.lit(len(weights))))})
    by_need = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    wanted = F.sum("source_size").over(everything) * float(share)
    before = F.coalesce(F.sum("_cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("_weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = weighed.withColumns({"_wanted": wanted, "_level": (wanted - before) / after}).withColumn(
        "_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    capped = F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise((F.col("_wanted") - capped) / open_weight * F.col("_weight"))
    return full.select("source", "source_size", target.alias("target"))


def mixed(docs: DataFrame, sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
          limit: float = 2.0, block_words: int = 16, shard_words: int = 1_000_000, seed: int = 17) -> DataFrame:
    """`docs` with columns source_size, target and taken, the words that the mix takes of each row.

    `docs` has columns doc_id, source and size (its words); `sizes` has the same rows, and may leave
    out other columns. Columns of `docs` with the names of new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, limit).withColumn(
        "_shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    seats = F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long")
    blocks = written(apportion(targets.withColumn("all", F.lit(0)).withColumn("seats", seats),
                               ["all"], "source", "target", "seats").drop("all", "seats"))
    blocks = blocks.select(F.col("source").alias("_of"), "source_size", "target", "_shards", F.col("quota").alias("seats"))
    of_shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_shards")).alias("shard")
    joined = F.col("source").eqNullSafe(F.col("_of"))
    shards = (sizes.join(blocks, joined).groupBy("source", of_shard, "seats").agg(F.sum("size").alias("shard_size")))
    quotas = written(apportion(shards, ["source"], "shard", "shard_size", "seats").select(
        F.col("source").alias("_from"), F.col("shard").alias("_shard"), F.col("shard_size").alias("_shard_size"),
        F.least(F.col("quota") * block_words, F.floor(F.col("shard_size") * limit)).alias("_words")))
    order = (Window.partitionBy("source", "_place").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum("size").over(order), F.lit(0))
    placed = docs.join(blocks.drop("seats"), joined).withColumn("_place", of_shard).withColumn("_start", start)
    whole = F.floor(F.col("_words") / F.nullif(F.col("_shard_size"), F.lit(0)))
    rest = F.col("_words") - whole * F.col("_shard_size") - F.col("_start")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (placed.join(quotas, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_place") == F.col("_shard")))
            .select(*docs.columns, "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of `docs` as often as it is taken, the last time perhaps cut after a word.

    Adds columns words (in this copy) and copy (counted from 0); those of `docs` with these names are replaced.
    """
    needed = ("doc_id", "source", "text")
    sized = set_aside(docs, *needed).withColumn("size", word_count(F.col("text")))
    sizes = written(sized.select("doc_id", "source", "size"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = (mixed(sized, sizes, **settings).where("taken > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
            .withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))))
    pieces = F.regexp_extract_all(F.col("text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(cut)
    return each.withColumn("text", text).select(*put_back(docs.drop("words", "copy").columns, *needed), "words", "copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed(sizes, sizes).select("doc_id", "size", "source_size", "target", "taken")
