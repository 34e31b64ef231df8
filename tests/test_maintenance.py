"""Purges, repairs, audits and the influence ranking, with made-up posts."""

import random

import pytest
from pyspark.sql import functions as F

from murmur.operators import influence, quality
from murmur.operators import mart as M
from murmur.plans import jobs, maintenance
from murmur.schemas import POST_SCORES, STAGED_POSTS
from murmur.session import setting, written
from murmur.sources import files
from tests.made_up import attempt, responses
from tests.oracle import check_against_sql

CASES = [(jobs.flow_audit, quality.FLOW_AUDIT_SQL), (jobs.removal_purge, quality.REMOVED_POSTS_SQL), (jobs.staging_repair, quality.REPAIRED_STAGING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert check_against_sql(job(spark, sf001), sql, sf001) > 0


def _staged(spark, *rows):
    """Rows (tweet_id, minute, text, reference, slice)."""
    return written(spark.createDataFrame([(i, f"2026/05/04-00:{m:02d}:00", t, ref, None, None, None, None, None, key) for i, m, t, ref, key in rows], STAGED_POSTS))


def test_a_purge_leaves_nothing_and_corrects_the_mart(spark, scratch_dir):
    landed = responses(spark, attempt("a", 0, [("1", "x"), ("2", "y"), ("3", "z")]), attempt("b", 0, [("1", "x")], fetched=9),
                       attempt("c", 1, [("3", "z")]), attempt("d", 2, [("4", "w")]), attempt("e", 2, [], fetched=9), attempt("f", 1, [], fetched=9, status=500))
    staging = _staged(spark, ("1", 1, "x", None, "k"), ("2", 2, "y", None, "k"), ("2", 2, "y", None, "k"), ("3", 20, "z", None, "k"), ("4", 40, "w", None, "k"))
    scores = written(spark.createDataFrame([(i, 0.0, n, 1 - n, 0.0, lab, None, "p") for i, n, lab in (
        ("1", 0.0, "NEUTRAL"), ("2", 1.0, "NEGATIVE"), ("3", 0.0, "NEUTRAL"), ("4", 0.0, "NEUTRAL"))], POST_SCORES))
    removed = written(quality.removed_posts(landed, staging, scores))
    assert sorted((r.tweet_id, r.last_seen_at.minute, r.staged_rows, r.score_rows) for r in removed.collect()) == [("2", 0, 2, 1), ("4", 0, 1, 1)]
    names = {}
    for kind, rows in (("staging", staging), ("scores", scores), ("detail", files.detail_table_rows(M.detail_join(staging, scores))),
                       ("mart", quality.as_table_types(M.sentiment_mart(staging, scores)))):
        names[kind] = jobs._as_table(spark, rows, f"purged_{kind}", f"{scratch_dir}/t-1")
    assert spark.table(names["mart"]).count() == 3
    for _ in range(2):
        maintenance.purge_posts(spark, removed, **names, root=scratch_dir)
        assert {kind: spark.table(name).count() for kind, name in names.items()} == {"staging": 2, "scores": 2, "detail": 2, "mart": 2}
        first = spark.table(names["mart"]).orderBy("window_time").first()
        assert (first.count_tweets, first.perc_tweet_negative, first.perc_tweet_neutral) == (1, None, 1)
    again = quality.removed_posts(landed, spark.table(names["staging"]), spark.table(names["scores"])).collect()
    assert {(r.staged_rows, r.score_rows) for r in again} == {(0, 0)}


def test_a_repair_restores_texts_and_hands_them_over(spark, scratch_dir):
    landed = responses(spark, attempt("a", 0, [], refs=[("r1", "old")]), attempt("b", 0, [], fetched=9, refs=[("r1", 'fu"ll é'), ("r1", "second")]),
                       attempt("c", 1, [], fetched=20, status=500))
    staging = _staged(spark, ("1", 1, "nan", "r1", "k1"), ("2", 1, "nan", "r9", "k1"), ("3", 1, "nan", None, "k1"), ("4", 1, "nan", "r1", "k1"),
                      ("4", 2, "kept", "r1", "k2"), ("5", 1, "b", None, "k2"), ("5", 1, "a\n", None, "k2"))
    table = jobs._as_table(spark, staging, "repaired", f"{scratch_dir}/t-2")
    found = maintenance.repair_staging(spark, table, landed, scratch_dir)
    assert sorted((r.tweet_id, r.text, r.text_source, r.n_rows) for r in found.collect()) == [
        ("1", "fu ll  ", "restored", 1), ("2", None, "missing", 1), ("3", "nan", "own", 1), ("4", "kept", "own", 2), ("5", "a ", "own", 2)]
    assert sorted(r.tweet_id for r in spark.table(table).collect()) == ["1", "3", "4", "5"]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/rescore").collect()] == [("1", "fu ll  ")]
    assert [r.tweet_id for r in spark.read.parquet(f"{scratch_dir}/without_text").collect()] == ["2"]


def test_a_repair_spreads_posts_without_a_reference(spark):
    staging = _staged(spark, ("0", 1, "nan", "r1", "k"), *((str(i), 1, "own", None, "k") for i in range(1, 2000)))
    landed = responses(spark, attempt("a", 0, [], refs=[("r1", "old")]))
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        tasks = quality.repaired_staging(staging, landed).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 2000 and max(t["count"] for t in tasks) < 1000


def test_a_repair_finds_restored_posts_without_a_look_at_the_others(spark):
    staging = _staged(spark, ("1", 1, "nan", "r1", "k"), ("2", 1, "nan", "r2", "k"), ("3", 1, None, "r1", "k"), (None, 1, "no\tid", None, "k"), (None, 1, "nan", "r1", None))
    landed = responses(spark, attempt("a", 0, [], refs=[("r1", "full"), ("r2", None), (None, "x")]))
    found = quality.repaired_staging(staging, landed)
    assert {(r.tweet_id, r.text, r.text_source, r.n_rows) for r in found.collect()} == {
        ("1", "full", "restored", 1), ("2", None, "missing", 1), ("3", None, "own", 1), (None, "no id", "own", 2)}
    for source in ("restored", "missing"):
        plan = found.where(F.col("text_source") == source)._jdf.queryExecution().optimizedPlan().toString()
        assert "Union" not in plan and plan.count("Relation") == 1


def _plain_influence(edges):
    names = {v for e in edges for v in e}
    x, out = dict.fromkeys(names, 1 / len(names)), {v: sum(a == v for a, _ in edges) for v in names}
    for _ in range(300):
        lost = sum(x[v] for v in names if not out[v])
        x = {v: 0.15 / len(names) + 0.85 * (sum(x[a] / out[a] for a, b in edges if b == v) + lost / len(names)) for v in names}
    return x


def test_influence_matches_a_plain_iteration(spark):
    rng = random.Random(6)
    edges = {(a, b) for a, b in ((rng.choice("abcdefgh"), rng.choice("aaabcdefghxyz")) for _ in range(40)) if a != b} | {("p", "q"), ("q", "p")}
    rows = influence.influence(spark.createDataFrame(sorted(edges), "source string, target string")).collect()
    assert {r.name: r.influence for r in rows} == pytest.approx(_plain_influence(edges), rel=1e-9)
    assert sum(r.influence for r in rows) == pytest.approx(1) and sum(r.retweets for r in rows) == len(edges)


def test_who_retweets_whom(spark):
    users = [("1", "Ann"), ("1", "other"), ("2", "bob"), ("3", None)]
    landed = responses(spark, attempt("a", 0, [("5", "RT @Bob: hi", "1"), ("6", "RT @BOB: ho", "1"), ("7", "RT @bob: me", "2"), ("8", "RT @ann: x", "3"),
                                              ("9", "RT @a b: x", "1"), ("10", " RT @x: y", "1"), ("11", "RT @ann: y", "2"), ("12", "RT @: y", "2"), ("13", None, "1")], users=users))
    assert sorted(map(tuple, influence.retweet_edges(landed).collect())) == [("ann", "bob"), ("bob", "ann")]
    assert influence.author_influence(landed.where(F.lit(False))).count() == 0
