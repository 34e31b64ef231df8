"""Sketch reports and sampling, checked against exact brute-force answers within their bounds."""

import math

from murmur.operators.mart import TIMED_DETAIL_SQL
from murmur.plans import jobs
from tests.oracle import duck_connection

TIMED = "WITH" + TIMED_DETAIL_SQL.format(seconds=900)


def test_distinct_authors_within_bounds(spark, sf001):
    got = {r.window_time: r for r in jobs.approx_distinct_authors(spark, sf001).collect()}
    con = duck_connection(sf001)
    exact = con.sql(TIMED + """
        SELECT window_time, count(*) AS n, count(DISTINCT user_id) AS authors FROM timed
        GROUP BY window_time""").fetchall()
    assert len(got) == len(exact) > 0
    for w, n, authors in exact:
        row = got[w]
        assert row.count_tweets == n
        assert abs(row.authors_est - authors) <= max(0.05 * authors, 1.0)


def test_score_quantiles_within_rank_bounds(spark, sf001):
    got = {r.window_time: r for r in jobs.approx_score_quantiles(spark, sf001).collect()}
    con = duck_connection(sf001)
    values = con.sql(TIMED + """
        SELECT window_time, list(positive ORDER BY positive) FROM timed GROUP BY window_time""").fetchall()
    assert len(got) == len(values) > 0
    for w, xs in values:
        n = len(xs)
        row = got[w]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, f"{v} is not a value of window {w}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_complete_and_close(spark, sf001):
    got = {r.referenced_tweets: r.rows_est for r in jobs.approx_top_referenced(spark, sf001).collect()}
    con = duck_connection(sf001)
    counts = dict(con.sql("""SELECT referenced_tweets, count(*) FROM staged_posts
                             WHERE referenced_tweets IS NOT NULL GROUP BY ALL""").fetchall())
    total = sum(counts.values())
    for ref, c in counts.items():
        if c >= 0.01 * total:
            assert ref in got
        if c < 0.005 * total:
            assert ref not in got
    for ref, est in got.items():
        assert abs(est - counts[ref]) <= 0.005 * total


def test_review_sample_sizes(spark, sf001):
    sample = jobs.review_sample(spark, sf001)
    got = {}
    for r in sample.collect():
        got[r.window_time] = got.get(r.window_time, 0) + 1
    con = duck_connection(sf001)
    sizes = dict(con.sql(TIMED + "SELECT window_time, count(*) FROM timed GROUP BY ALL").fetchall())
    assert got == {w: min(5, n) for w, n in sizes.items()}


def test_author_reach_on_odd_rows(spark):
    from datetime import datetime

    from murmur.operators.reports import author_reach
    staged = spark.createDataFrame([
        ("1", "2024/01/01-00:01:00", "a"),
        ("1", "2024/01/01-00:01:00", "a"),    # repeated staged row
        ("2", "2024/01/01-00:05:00", "a"),
        ("3", "2024/01/01-00:14:59", None),   # no author
        ("4", "2024/01/01-00:15:00", "b"),
        ("5", "2024/01/01-00:30:00", None),   # window with no author at all
        ("6", "not a time", "c"),             # time does not parse: dropped
        ("7", "2024/01/01-00:02:00", "d"),    # no score: dropped
    ], "tweet_id string, created_at string, user_id string")
    scores = spark.createDataFrame([
        ("1", 0.1, 0.2, 0.3, 0.4, "POSITIVE"),
        ("2", 0.1, 0.2, 0.3, 0.4, "POSITIVE"),
        ("2", 0.4, 0.3, 0.2, 0.1, "MIXED"),   # second score row for one post
        ("3", 0.1, 0.2, 0.3, 0.4, "NEUTRAL"),
        ("4", 0.1, 0.2, 0.3, 0.4, "NEGATIVE"),
        ("5", None, None, None, None, None),
        ("6", 0.1, 0.2, 0.3, 0.4, "POSITIVE"),
    ], "tweet_id string, mixed double, negative double, neutral double, positive double, label string")
    got = {r.window_time: (r.count_tweets, r.authors, r.posts_per_author)
           for r in author_reach(staged, scores).collect()}
    assert got == {
        datetime(2024, 1, 1, 0, 0): (5, 1, 4.0),
        datetime(2024, 1, 1, 0, 15): (1, 1, 1.0),
        datetime(2024, 1, 1, 0, 30): (1, 0, None),
    }
