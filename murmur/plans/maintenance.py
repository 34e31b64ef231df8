"""Corrections of stored posts: purges of removed posts and repairs of the staging table.

Both work on catalog tables of the warehouse. A table is written anew beside the old one and then
replaced in one step, so readers see the rows of before or of after, never a mix, and a run that
stops halfway can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import mart as M
from murmur.operators.quality import repaired_staging
from murmur.schemas import STAGED_POSTS
from murmur.session import written
from murmur.sources import warehouse


def purge_posts(spark: SparkSession, removed: DataFrame, staging: str, scores: str, detail: str, mart: str, root: str) -> None:
    """Delete the posts ``removed`` (column tweet_id) from the staging, score and detail tables, and
    work out the mart windows anew in which they counted.

    The windows come last: they are found from the staged rows, so these stay until the new windows are known.
    """
    removed = written(removed.select("tweet_id").distinct())
    staged, scored = spark.table(staging), spark.table(scores)
    timed = M.timed(staged.select("tweet_id", "created_at"))
    windows = written(timed.join(removed, "tweet_id", "left_semi").select("window_time").distinct())
    left = timed.join(windows, "window_time", "left_semi").join(removed, "tweet_id", "left_anti").select("tweet_id", "created_at")
    fresh = written(M.sentiment_mart(left, scored))
    warehouse.replace_windows(spark, mart, fresh, windows, root)
    for name in (detail, scores, staging):
        warehouse.replace_table(spark, name, spark.table(name).join(removed, "tweet_id", "left_anti").select(spark.table(name).columns), root)


def repair_staging(spark: SparkSession, staging: str, responses: DataFrame, root: str) -> DataFrame:
    """Replace the staging table by one clean row per post; returns the repaired rows with their source.

    Posts whose text was restored are added to ``root/rescore`` (tweet_id, text), from where the scorer
    takes them, and posts without any text leave the table for ``root/without_text``. Both are written
    before the table changes.
    """
    repaired = repaired_staging(spark.table(staging), responses)
    repaired.where("text_source = 'restored'").select("tweet_id", "text").write.mode("append").parquet(f"{root}/rescore")
    repaired.where("text_source = 'missing'").select(*STAGED_POSTS.names).write.mode("append").parquet(f"{root}/without_text")
    warehouse.replace_table(spark, staging, repaired.where("text_source <> 'missing'").select(*STAGED_POSTS.names), root)
    return repaired
