"""Scoring, reports and checks against reference SQL on the sf0.01 tables."""

import pytest

from murmur.operators import quality as Q
from murmur.operators import reports as RP
from murmur.operators import scoring as SC
from murmur.plans import jobs
from murmur.sources import tables as T
from tests.oracle import check_against_sql


def lexicon_plugged_in(spark, data_dir):
    """Texts scored through the interface for any scorer, with the lexicon scorer."""
    posts = T.staged_posts(spark, data_dir).select("tweet_id", "text")
    return SC.score_text(posts, SC.LexiconScorer(T.lexicon_terms(spark, data_dir))).select(
        "tweet_id", "mixed", "negative", "neutral", "positive", "label")

CASES = [
    (jobs.lexicon_scores, SC.LEXICON_SCORES_SQL, False),
    (jobs.constant_scores, SC.CONSTANT_SCORES_SQL, False),
    (jobs.argmax_label, SC.ARGMAX_LABEL_SQL, False),
    (jobs.scorer_agreement, SC.SCORER_AGREEMENT_SQL, False),
    (lexicon_plugged_in, SC.LEXICON_SCORES_SQL.replace(", a AS pos_hits, b AS neg_hits", ""), False),
    (jobs.range_label_share, RP.RANGE_LABEL_SHARE_SQL, False),
    (jobs.range_avg_scores, RP.RANGE_AVG_SCORES_SQL, False),
    (jobs.range_total, RP.RANGE_TOTAL_SQL, False),
    (jobs.volume_timeline, RP.VOLUME_TIMELINE_SQL, True),
    (jobs.score_timeline, RP.SCORE_TIMELINE_SQL, True),
    (jobs.sentiment_shift, RP.SENTIMENT_SHIFT_SQL, True),
    (jobs.rolling_sentiment, RP.ROLLING_SENTIMENT_SQL, False),
    (jobs.empty_windows, RP.EMPTY_WINDOWS_SQL, False),
    (jobs.verified_sentiment, RP.VERIFIED_SENTIMENT_SQL, False),
    (jobs.location_sentiment, RP.LOCATION_SENTIMENT_SQL, False),
    (jobs.top_authors, RP.TOP_AUTHORS_SQL, True),
    (jobs.top_referenced_posts, RP.TOP_REFERENCED_POSTS_SQL, True),
    (jobs.hashtag_sentiment, RP.HASHTAG_SENTIMENT_SQL, False),
    (jobs.top_mentions, RP.TOP_MENTIONS_SQL, True),
    (jobs.author_reach, RP.AUTHOR_REACH_SQL, False),
    (jobs.score_conflicts, Q.SCORE_CONFLICTS_SQL, False),
    (jobs.unscored_posts, Q.UNSCORED_POSTS_SQL, False),
    (jobs.orphan_scores, Q.ORPHAN_SCORES_SQL, False),
    (jobs.mart_key_check, Q.MART_KEY_CHECK_SQL, False),
    (jobs.mart_history_repair, Q.MART_HISTORY_REPAIR_SQL, False),
    (jobs.mart_reconcile, Q.MART_RECONCILE_SQL, False),
    (jobs.mart_table_upsert, Q.MART_TABLE_UPSERT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    n = check_against_sql(job(spark, sf001), sql, sf001, ordered=ordered)
    assert n > 0


def test_marked_words_on_odd_texts(spark):
    from murmur.functions import HASHTAG_PATTERN, MENTION_PATTERN, marked_words
    rows = spark.createDataFrame(
        [("#Rail and #rail, #rail_2 a#b #", ), (None, ), ("no marks", ), ("@Ann @ann@bob", )], "text string")
    got = rows.select(marked_words("text", HASHTAG_PATTERN).alias("h"),
                      marked_words("text", MENTION_PATTERN).alias("m")).collect()
    assert [(r.h, r.m) for r in got] == [
        (["rail", "rail_2", "b"], []), (None, None), ([], []), ([], ["ann", "bob"])]
