"""The learned scorer: example counts and unscored ids against SQL, accuracy above the baseline."""

from murmur.operators import learned as L
from murmur.plans import jobs
from tests.oracle import duck_connection

EXAMPLES_SQL = """
WITH u AS (SELECT tweet_id, min({"l": label, "m": mixed, "ng": negative, "nu": neutral, "p": positive, "r": request_id}).l AS label
           FROM post_scores GROUP BY tweet_id),
t AS (SELECT tweet_id, min(text) AS text FROM staged_posts GROUP BY tweet_id)
SELECT t.tweet_id, u.label, t.tweet_id LIKE '%0' AS is_test
FROM t JOIN u USING (tweet_id) WHERE u.label IN ('MIXED', 'NEGATIVE', 'NEUTRAL', 'POSITIVE')"""

UNSCORED_SQL = """
SELECT DISTINCT tweet_id FROM staged_posts
WHERE tweet_id NOT IN (SELECT tweet_id FROM post_scores)"""


def test_train_reports_counts_and_beats_the_baseline(spark, sf001):
    report = jobs.learned_scorer_train(spark, sf001).collect()
    assert len(report) == 1
    r = report[0]
    con = duck_connection(sf001)
    rows = con.sql(EXAMPLES_SQL).fetchall()
    test = [label for _, label, is_test in rows if is_test]
    train = [label for _, label, is_test in rows if not is_test]
    assert (r.n_train, r.n_test) == (len(train), len(test))
    major = min(set(train), key=lambda lab: (-train.count(lab), lab))
    assert abs(r.baseline_accuracy - test.count(major) / len(test)) < 1e-12
    assert r.accuracy >= r.baseline_accuracy + 0.05


def test_apply_labels_every_unscored_post(spark, sf001):
    out = jobs.learned_scorer_apply(spark, sf001)
    assert out.columns == ["tweet_id", "label", "confidence"]
    rows = out.collect()
    want = {t for (t,) in duck_connection(sf001).sql(UNSCORED_SQL).fetchall()}
    assert sorted(r.tweet_id for r in rows) == sorted(want)
    assert all(r.label in L.SERVICE_LABELS and 0.0 <= r.confidence <= 1.0 for r in rows)


def test_equal_texts_get_equal_labels_and_scores(spark, sf0001):
    from murmur.sources import tables as T
    staging, scores = T.staged_posts(spark, sf0001), T.post_scores(spark, sf0001)
    model = L.train(L.labelled_examples(staging, scores))
    # Made-up texts for the test: repeats, empty, null, and non-ASCII only.
    texts = [("1", "great trip, love it"), ("2", "great trip, love it"), ("3", ""), ("4", None),
             ("5", "éè 中文"), ("6", "awful awful delay")]
    df = spark.createDataFrame(texts, "tweet_id string, text string")
    got = {r.tweet_id: r for r in L.LearnedScorer(model).score(df).collect()}
    assert len(got) == 6
    assert got["1"].label == got["2"].label and got["1"].positive == got["2"].positive
    for r in got.values():
        assert r.label in L.SERVICE_LABELS
        assert abs(r.mixed + r.negative + r.neutral + r.positive - 1.0) <= 0.03


def test_scored_posts_agree_with_the_service_more_often_than_its_usual_label(spark, sf001):
    scored = {r.tweet_id: r for r in jobs.score_text(spark, sf001).collect()}
    con = duck_connection(sf001)
    assert len(scored) == con.sql("SELECT count(DISTINCT tweet_id) FROM staged_posts").fetchall()[0][0]
    tested = [(t, label) for t, label, is_test in con.sql(EXAMPLES_SQL).fetchall() if is_test]
    labels = [label for _, label in tested]
    right = sum(scored[t].label == label for t, label in tested)
    assert right / len(tested) >= max(labels.count(label) for label in set(labels)) / len(tested) + 0.05
