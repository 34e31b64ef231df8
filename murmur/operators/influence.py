"""Who the conversation amplifies: a ranking of accounts over the graph of retweets.

An account is influential when it is retweeted by accounts that are influential themselves. A reader
follows retweets from account to account and starts anew at any of the n accounts with chance 0.15,
and always at one that retweets nobody; influence is the share of time spent with each account:

    x(v) = 0.15 / n + 0.85 * (sum of x(u) / retweets(u) over u that retweet v + d / n)

with d the influence of all accounts that retweet nobody. The part with n is the same for all v, so x
is proportional to y with y(v) = 1 + 0.85 * sum of y(u) / retweets(u), which needs no d. Its total only
grows from step to step, each time by at most 0.85 of the last growth, which bounds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.responses import kept_attempts
from murmur.session import written

DAMPING = 0.85
#: Steps between two written results.
STRIDE = 5
_RETWEET = r"^RT @([^:\s]+):"


def retweet_edges(responses: DataFrame) -> DataFrame:
    """Distinct pairs (source, target) of lower-cased names where source retweeted target, another account.

    The source is the author's username from the same response, the target the name after ``RT @``.
    """
    author = F.get(F.filter("includes.users", lambda u: u["id"] == F.col("p.author_id")), 0)["username"]
    posts = kept_attempts(responses).select("includes", F.explode("data").alias("p"))
    pairs = posts.where(F.col("p.text").rlike(_RETWEET)).select(
        F.lower(author).alias("source"), F.lower(F.regexp_extract("p.text", _RETWEET, 1)).alias("target"))
    return pairs.where("source <> target").distinct()


def influence(edges: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Influence of every account of ``edges`` (distinct rows source, target), with its numbers of edges in and out."""
    edges = written(edges)
    ends = edges.select(F.col("source").alias("name"), F.lit(0).alias("into"), F.lit(1).alias("out")).union(
        edges.select("target", F.lit(1), F.lit(0)))
    accounts = written(ends.groupBy("name").agg(F.sum("into").alias("retweeted_by"), F.sum("out").alias("retweets")))
    shares = written(edges.join(accounts.where("retweets > 0").select(F.col("name").alias("source"), (DAMPING / F.col("retweets")).alias("share")), "source"))
    start = accounts.select("name", F.lit(1.0).alias("y"))
    now, total, before = start, 0.0, -1.0
    while total - before > tolerance * total:
        for _ in range(STRIDE):
            passed = shares.join(now, shares.source == now.name).select("target", F.col("share") * F.col("y"))
            now = passed.union(start).groupBy(F.col("target").alias("name")).agg(F.sum(passed.columns[1]).alias("y"))
        now = written(now)
        total, before = now.agg(F.coalesce(F.sum("y"), F.lit(0.0))).first()[0], total
    return now.join(accounts, "name").select("name", (F.col("y") / F.lit(total or 1.0)).alias("influence"), "retweeted_by", "retweets")


def author_influence(responses: DataFrame) -> DataFrame:
    """Accounts of the collected posts ranked by who retweets them; influence sums to 1."""
    return influence(retweet_edges(responses)).withColumnRenamed("name", "username")
