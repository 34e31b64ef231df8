"""Sketch-based reports and review sampling.

Each uses a bounded-memory built-in: HyperLogLog++ for distinct authors, the
Greenwald-Khanna sketch behind ``percentile_approx`` for quantiles, and a
per-window group limit for sampling. None gathers a window's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.mart import timed


def approx_distinct_authors(staging: DataFrame, scores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per window: exact detail rows and an HLL++ estimate of distinct non-null authors.

    Scores are reduced to a row count per post before the join, so the join is
    many-to-one and the detail rows are counted, not built.
    """
    per_post = scores.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("_n"))
    d = timed(staging.select("tweet_id", "created_at", "user_id")).join(per_post, "tweet_id", "inner")
    return d.groupBy("window_time").agg(
        F.sum("_n").alias("count_tweets"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_est"))


def approx_score_quantiles(staging: DataFrame, scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per window: detail rows and approximate median and 90th percentile of the positive score.

    ``percentile_approx`` returns values present in the data, with rank error at most
    ``n / accuracy``.
    """
    d = timed(staging.select("tweet_id", "created_at")).join(
        scores.select("tweet_id", "positive"), "tweet_id", "inner")
    g = d.groupBy("window_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("positive", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("window_time", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_referenced(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Referenced posts making up at least ``share`` of the referencing staged rows.

    Counts are exact partial aggregates (a hot reference is pre-summed in every task before
    the exchange); only the total row count comes back to the driver, as one number.
    """
    refs = staging.where(F.col("referenced_tweets").isNotNull()).select("referenced_tweets")
    counts = refs.groupBy("referenced_tweets").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "referenced_tweets", F.col("rows").cast("double").alias("rows_est"))


def review_sample(staging: DataFrame, scores: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``k`` detail rows per window, drawn uniformly without replacement.

    Rows are ranked by a seeded random key within their window and the first ``k`` kept;
    Spark applies the rank limit per partition before the exchange, so a crowded window
    ships at most ``k`` candidates from each task.
    """
    d = timed(staging.select("tweet_id", "created_at", "text")).join(
        scores.select("tweet_id", "label"), "tweet_id", "inner")
    d = d.withColumn("_key", F.rand(seed))
    w = Window.partitionBy("window_time").orderBy("_key")
    picked = d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return picked.select("window_time", "tweet_id", "label", "text")
