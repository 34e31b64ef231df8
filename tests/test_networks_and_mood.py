"""Conversations, accounts in concert, and reports on the mood, against reference SQL and on made-up posts."""

import datetime as dt

import pytest

from murmur.operators import mood, networks
from murmur.plans import jobs
from murmur.schemas import LEXICON_TERMS, STAGED_POSTS
from murmur.streaming import live
from tests.made_up import attempt, responses
from tests.oracle import check_against_sql

CASES = [(jobs.conversation_threads, networks.CONVERSATION_THREADS_SQL), (jobs.coordinated_accounts, networks.COORDINATED_ACCOUNTS_SQL),
         (jobs.mood_drivers, mood.MOOD_DRIVERS_SQL), (jobs.cap_corrected_mood, mood.CAP_CORRECTED_MOOD_SQL), (jobs.mood_alerts, live.MOOD_ALERTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert check_against_sql(job(spark, sf001), sql, sf001) > 0


def test_threads_join_over_slices_and_all_references(spark):
    landed = responses(spark, attempt("a", 0, [("5", "good", "u", ["9", "7"]), ("6", "alone", "u")]),
                       attempt("b", 3, [("7", "bad", "v", ["7"]), ("8", "good", None, ["9"])], topic="other"), attempt("c", 4, [("3", "x", "w", ["3"])]))
    lexicon = spark.createDataFrame([("good", "positive"), ("bad", "negative")], LEXICON_TERMS)
    found = sorted(tuple(r) for r in networks.conversation_threads(landed, lexicon).collect())
    start = dt.datetime(2026, 5, 4)
    assert found == [("3", 1, 1, start + dt.timedelta(hours=1), start + dt.timedelta(hours=1), 0.0, 0.0),
                     ("5", 3, 2, start, start + dt.timedelta(minutes=45), 0.4467, 0.2233)]


def test_accounts_need_two_posts_in_common_and_near_in_time(spark):
    """Everybody shares the post `viral`; only a and b, and b and c, share another one in time."""
    def share(user, ref, minute, tweet):
        return tweet, f"2026/05/04-10:{minute:02d}:00", "t", ref, None, user, None, None, None, "k"

    rows = [share(u, "viral", 5, f"v{u}") for u in "abcdefgh"] + [share("a", "r1", 1, "1"), share("b", "r1", 16, "2"), share("d", "r1", 32, "3"),
            share("b", "r2", 1, "4"), share("c", "r2", 1, "5"), share("c", "r2", 1, "5"), share("e", "r3", 1, "6"), share("e", "r1", 59, "7")]
    found = networks.coordinated_accounts(spark.createDataFrame(rows, STAGED_POSTS)).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 3, 1, 2, 2), ("b", "a", 3, 2, 3, 3), ("c", "a", 3, 1, 2, 2)]


def test_the_mood_takes_referenced_texts_and_is_ingested_once(spark):
    """One good attempt came without authors and references, and one post without a text."""
    bare = attempt("b", 1, [("3", "good"), ("4", None)])
    landed = responses(spark, attempt("a", 0, [("1", "cut off", "u", ["r"]), ("2", "bad", "u")], refs=[("r", "good")], users=[("u", "name")]),
                       (*bare[:9], None, *bare[10:]))
    lexicon = spark.createDataFrame([("good", "positive"), ("bad", "negative")], LEXICON_TERMS)
    found = mood.cap_corrected_mood(landed, lexicon)
    assert [tuple(r) for r in found.collect()] == [("rail", dt.date(2026, 5, 4), 4, 4.0, 0.5, None, 0.25, None)]
    assert "array_contains(" not in found._jdf.queryExecution().optimizedPlan().toString()  # by which the ingest picks posts


def test_unusual_windows_look_a_day_back(spark):
    start = dt.datetime(2026, 5, 4, 12)
    quiet = [(start + dt.timedelta(hours=h), 100, 10) for h in range(0, 30)]
    windows = [*quiet[:25], (quiet[25][0], 100, 90), *quiet[26:], (start + dt.timedelta(days=9), 100, 100)]
    found = mood.unusual_windows(spark.createDataFrame(windows, "window_time timestamp, n bigint, k bigint")).collect()
    assert [tuple(r) for r in found] == [(quiet[25][0], 100, 0.9, 0.1)]
