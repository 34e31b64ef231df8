"""What hangs together in the collected posts: conversations, and accounts that act in concert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.rounding import hundredths, mean_from_hundredths
from murmur.functions.time import parse_iso_time, parse_staging_time
from murmur.operators.graph import components
from murmur.operators.responses import (INGEST_RESPONSES_SQL, ISO_TS_SQL, KEPT_ATTEMPTS_SQL, ingest_responses, kept_attempts,
                                        only_fields)
from murmur.operators.scoring import HITS_SQL, LEXICON_SQL, SCORES_SQL, WEIGHTS_SQL, LexiconScorer
from murmur.session import written


def conversation_threads(responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts joined by chains of retweets, quotes and replies, whatever slice or topic they were found under.

    A thread is named by its smallest id, which may be that of a post only referred to. Its scores are the
    means over the staging rows of its posts.
    """
    kept = kept_attempts(responses.withColumn("data", only_fields("id", "author_id", "created_at", "referenced_tweets")))
    posts = written(kept.select(F.inline("data")).where("id is not null").select(
        "id", "author_id", parse_iso_time("created_at").alias("ts"), F.col("referenced_tweets.id").alias("refs")))
    links = written(posts.select(F.col("id").alias("a"), F.explode("refs").alias("b")).where("b is not null").distinct())
    alone = links.where("a = b").select(F.col("a").alias("id"))  # a post that only refers to itself
    threads = components(links)
    threads = written(threads.union(alone.join(threads, "id", "left_anti").select("id", F.col("id").alias("component"))))
    found = posts.join(threads, "id").groupBy("component").agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("author_id").alias("authors"), F.min("ts").alias("started_at"), F.max("ts").alias("last_at"))
    scored = LexiconScorer(lexicon).score(ingest_responses(responses).select("tweet_id", "text")).join(threads, F.col("tweet_id") == F.col("id"))
    moods = scored.groupBy("component").agg(*(f(c).alias(f"{kind}_{c}") for c in ("positive", "negative")
                                              for kind, f in (("s", lambda c: F.sum(hundredths(c))), ("n", F.count))))
    return found.join(moods, "component", "left").select(
        F.col("component").alias("thread_id"), "posts", "authors", "started_at", "last_at",
        *(mean_from_hundredths(f"s_{c}", f"n_{c}").alias(f"avg_{c}") for c in ("positive", "negative")))


def coordinated_accounts(staging: DataFrame, within: int = 900) -> DataFrame:
    """Accounts that share at least two of the same posts within ``within`` seconds of each other, and their networks.

    Two accounts with two such posts have one in common that is for neither the most shared of all it
    shared. So each account looks for partners without its most shared post, and what everybody passes on
    brings nobody together by itself; the pairs found are then compared in full, from the side of the
    account that shared fewer posts.
    """
    ts = F.unix_seconds(parse_staging_time("created_at"))
    shares = written(staging.select("user_id", F.col("referenced_tweets").alias("ref"), ts.alias("t")).dropna().distinct())
    pairs = shares.select("user_id", "ref").distinct()
    spread = pairs.groupBy("ref").agg(F.count("*").alias("n"))
    most = written(pairs.join(spread, "ref").groupBy("user_id").agg(F.max(F.struct("n", "ref")).alias("most"), F.count("*").alias("refs")))
    several = written(shares.join(most.where("refs > 1"), "user_id"))
    slot = F.floor(F.col("t") / within)

    def near(first: DataFrame, second: DataFrame, *keys: str) -> DataFrame:
        """Rows of both with equal keys and times at most ``within`` apart (columns of the second: other, u)."""
        second = second.withColumn("slot", F.explode(F.array(*(F.floor(F.col("u") / within) + i for i in (-1, 0, 1)))))
        return first.withColumn("slot", slot).join(second, [*keys, "slot"]).where(F.abs(F.col("t") - F.col("u")) <= within)

    rare = several.where("ref <> most.ref")
    other = rare.select("ref", F.col("user_id").alias("other"), F.col("refs").alias("other_refs"), F.col("t").alias("u"))
    fewer = (F.col("refs") < F.col("other_refs")) | ((F.col("refs") == F.col("other_refs")) & (F.col("user_id") < F.col("other")))
    candidates = written(near(rare, other, "ref").where(fewer).select("user_id", "other").distinct())
    theirs = several.select("ref", F.col("user_id").alias("other"), F.col("t").alias("u"))
    joint = written(near(candidates.join(several, "user_id"), theirs, "other", "ref").select("user_id", "other", "ref").distinct())
    links = written(joint.groupBy("user_id", "other").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = joint.join(links, ["user_id", "other"])
    both = linked.union(linked.select("other", "user_id", "ref"))
    accounts = both.groupBy("user_id").agg(F.count_distinct("other").alias("partners"), F.count_distinct("ref").alias("joint_posts"))
    networks = written(components(links.toDF("a", "b")))
    sizes = networks.groupBy("component").agg(F.count("*").alias("network_accounts"))
    posts = staging.join(networks.select(F.col("id").alias("user_id")), "user_id", "left_semi").groupBy("user_id").agg(
        F.count_distinct("tweet_id").alias("posts"))
    return (accounts.join(networks.withColumnRenamed("id", "user_id"), "user_id").join(sizes, "component").join(posts, "user_id")
            .select("user_id", F.col("component").alias("network_id"), "network_accounts", "partners", "joint_posts", "posts"))


# DuckDB reference SQL over views named like the input tables.
CONVERSATION_THREADS_SQL = ("WITH RECURSIVE" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT p.id, p.author_id, """ + ISO_TS_SQL.format(c="p.created_at") + """ AS ts, p.referenced_tweets AS refs FROM kept, unnest(data) AS u(p) WHERE p.id IS NOT NULL),
links AS (SELECT DISTINCT id AS a, r.id AS b FROM posts, unnest(refs) AS u(r) WHERE r.id IS NOT NULL),
pairs AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT a, a FROM links UNION SELECT b, b FROM links),
reach AS (SELECT a, b FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a),
threads AS (SELECT a AS id, min(b) AS thread_id FROM reach GROUP BY a),""" + LEXICON_SQL + """,
h AS (SELECT tweet_id, """ + HITS_SQL.format(t="text") + """ FROM (""" + INGEST_RESPONSES_SQL + """), sets), w AS (SELECT *, """ + WEIGHTS_SQL + """ FROM h),
scored AS (SELECT tweet_id, """ + SCORES_SQL + """ FROM w),
moods AS (SELECT thread_id, """ + ", ".join(f"""CAST((200 * sum(CAST(round({c} * 100) AS BIGINT)) + count({c})) // (2 * count({c})) AS DOUBLE) / 10000 AS avg_{c}"""
                                         for c in ("positive", "negative")) + """ FROM scored JOIN threads ON tweet_id = id GROUP BY thread_id)
SELECT thread_id, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors, min(ts) AS started_at, max(ts) AS last_at,
       any_value(avg_positive) AS avg_positive, any_value(avg_negative) AS avg_negative
FROM posts JOIN threads USING (id) LEFT JOIN moods USING (thread_id) GROUP BY thread_id""")

COORDINATED_ACCOUNTS_SQL = """
WITH RECURSIVE shares AS (SELECT DISTINCT user_id, referenced_tweets AS ref, epoch(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S')) AS t FROM staged_posts
  WHERE user_id IS NOT NULL AND referenced_tweets IS NOT NULL AND strftime(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S') = created_at),
joint AS (SELECT DISTINCT a.user_id, b.user_id AS other, a.ref FROM shares a JOIN shares b ON a.ref = b.ref AND a.user_id <> b.user_id AND abs(a.t - b.t) <= 900),
links AS (SELECT user_id, other FROM joint GROUP BY ALL HAVING count(*) > 1),
reach AS (SELECT user_id, other FROM links UNION SELECT reach.user_id, links.other FROM reach JOIN links ON reach.other = links.user_id),
networks AS (SELECT user_id, min(other) AS network_id FROM reach GROUP BY user_id)
SELECT user_id, network_id, (SELECT count(*) FROM networks m WHERE m.network_id = n.network_id) AS network_accounts,
       count(DISTINCT other) AS partners, count(DISTINCT ref) AS joint_posts,
       (SELECT count(DISTINCT tweet_id) FROM staged_posts s WHERE s.user_id = n.user_id) AS posts
FROM networks n JOIN links USING (user_id) JOIN joint USING (user_id, other) GROUP BY user_id, network_id"""
