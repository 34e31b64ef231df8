"""Sentiment scorers.

A scorer adds five columns to a DataFrame of texts: ``mixed``, ``negative``,
``neutral``, ``positive`` (each in [0, 1], two decimals) and ``label``. Batch
jobs and streaming queries use the same scorers.

* ``ConstantScorer``: the dry run, 0.25 four times and label ``DEBUG``.
* ``LexiconScorer``: the offline baseline. Tokens are the runs of ``a-z`` in the
  lower-cased text; with ``a`` positive and ``b`` negative hits and
  ``k = min(a, b)`` the weights are mixed ``4k``, negative ``2(b-k)``,
  neutral ``1`` and positive ``2(a-k)``; each score is its weight over their
  sum, half-up to two places, and the label is the heaviest category (ties to
  NEUTRAL, MIXED, NEGATIVE, POSITIVE). Tokens are joined with the lexicon,
  whatever its size; Spark broadcasts a small one. Streams score by micro-batch.
* ``PandasModelScorer``: any user model that maps a pandas Series of texts to
  the five values, run as an iterator ``pandas_udf`` (Arrow batches) with the
  model loaded once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.labels import argmax_label
from murmur.functions.rounding import half_up_2dp
from murmur.functions.text import tokens
from murmur.schemas import DEBUG_LABEL, SCORE_COLUMNS

RESULT = T.StructType([T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
                      + [T.StructField("label", T.StringType())])


class ConstantScorer:
    """Dry-run scorer: fixed placeholder scores whatever the text."""

    name = "constant"

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return df.withColumns({**{c: F.lit(0.25) for c in SCORE_COLUMNS},
                               "label": F.lit(DEBUG_LABEL)})


def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (term, polarity) pairs, both trimmed and lower-cased; other polarities dropped."""
    return (lexicon.select(F.lower(F.trim("term")).alias("term"),
                           F.lower(F.trim("polarity")).alias("polarity"))
            .where(F.col("polarity").isin("positive", "negative") & F.col("term").isNotNull())
            .distinct())


def _weights_to_scores(a: Column, b: Column, present: Column) -> dict[str, Column]:
    k = F.least(a, b)
    w = {"mixed": k * 4, "negative": (b - k) * 2, "neutral": F.lit(1), "positive": (a - k) * 2}
    total = a * 2 + b * 2 + 1
    out = {c: F.when(present, half_up_2dp(w[c], total)) for c in SCORE_COLUMNS}
    out["label"] = F.when(present, argmax_label(w["mixed"], w["negative"], w["neutral"], w["positive"]))
    return out


class LexiconScorer:
    """Word-list scorer; see the module docstring for the formula."""

    name = "lexicon"

    def __init__(self, lexicon: DataFrame):
        self.lexicon = normalized_lexicon(lexicon).groupBy(F.col("term").alias("_token")).agg(
            F.count_if(F.col("polarity") == "positive").alias("_pos"),
            F.count_if(F.col("polarity") == "negative").alias("_neg"))

    def hits(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``pos_hits`` and ``neg_hits``: tokens equal to a positive / negative term.

        Only tokens of the lexicon are counted, by a digest of their text and their place in it,
        so equal texts are counted once and no text is shuffled unless the caller keeps it.
        """
        digest = F.unhex(F.sha2(F.col(text_col), 256)).alias("_text")
        found = (df.select(digest, F.col(text_col).alias("_words"))  # the digest first, so that it is taken by text and not by token
                 .select("_text", F.posexplode(tokens("_words")).alias("_place", "_token"))
                 .join(self.lexicon, "_token").select("_text", "_place", "_pos", "_neg").distinct()
                 .groupBy("_text").agg(F.sum("_pos").cast("int").alias("_pos"), F.sum("_neg").cast("int").alias("_neg")))
        counted = df.select("*", digest, F.col(text_col).isNotNull().alias("_present")).join(found, "_text", "left")
        return counted.select(*df.columns, *[F.when(F.col("_present"), F.coalesce(n, F.lit(0))).alias(name)
                                             for n, name in (("_pos", "pos_hits"), ("_neg", "neg_hits"))])

    def score(self, df: DataFrame, text_col: str = "text", keep_hits: bool = False) -> DataFrame:
        scored = self.hits(df, text_col)
        cols = _weights_to_scores(F.col("pos_hits"), F.col("neg_hits"), F.col("pos_hits").isNotNull())
        scored = scored.withColumns(cols)
        return scored if keep_hits else scored.drop("pos_hits", "neg_hits")


class PandasModelScorer:
    """Wrap a Python model as a vectorized scorer.

    ``load_model`` is called once per task (inside the executor) and must return a
    function from a pandas Series of texts to a DataFrame with the columns ``mixed``,
    ``negative``, ``neutral``, ``positive`` (rounded to two places here) and ``label``. Calls may be retried with the
    task, so the model must be safe to call twice on the same text.
    """

    name = "model"

    def __init__(self, load_model: Callable[[], Callable[[pd.Series], pd.DataFrame]],
                 name: str = "model"):
        self.name = name
        loader = load_model

        @F.pandas_udf(RESULT)
        def _score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = loader()
            for texts in batches:
                out = model(texts)
                yield out[list(SCORE_COLUMNS) + ["label"]]

        self._udf = _score

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return df.withColumn("_result", self._udf(F.col(text_col))).select(
            "*", *[F.round(F.col(f"_result.{c}"), 2).alias(c) for c in SCORE_COLUMNS], "_result.label"
        ).drop("_result")


def score_text(df: DataFrame, scorer, text_col: str = "text") -> DataFrame:
    """Add the five score columns to ``df`` with any scorer."""
    return scorer.score(df, text_col)


def lexicon_scores(staging: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every staged row scored with the lexicon, with its hit counts."""
    scored = LexiconScorer(lexicon).score(staging.select("tweet_id", "text"), keep_hits=True)
    return scored.select("tweet_id", *SCORE_COLUMNS, "label", "pos_hits", "neg_hits")


def constant_scores(staging: DataFrame) -> DataFrame:
    return ConstantScorer().score(staging.select("tweet_id")).select("tweet_id", *SCORE_COLUMNS, "label")


def label_check(scores: DataFrame) -> DataFrame:
    """The label each score row's four scores imply, and whether the row's label agrees."""
    implied = argmax_label(*[F.col(c) for c in SCORE_COLUMNS])
    return scores.select("tweet_id", "request_id", "label", implied.alias("argmax_label")).withColumn(
        "agrees", F.coalesce(F.col("argmax_label") == F.col("label"), F.lit(False)))


def scorer_agreement(staging: DataFrame, scores: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Confusion table of the service's label against the lexicon label over detail rows.

    Both sides are counted by post and label first, so a post's repeats are multiplied, not paired.
    """
    lex = LexiconScorer(lexicon).score(staging.select("tweet_id", "text")).groupBy("tweet_id", F.col("label").alias("lexicon_label")).agg(
        F.count(F.lit(1)).alias("staged"))
    service = scores.groupBy("tweet_id", F.col("label").alias("service_label")).agg(F.count(F.lit(1)).alias("scored"))
    return lex.join(service, "tweet_id").groupBy("service_label", "lexicon_label").agg(F.sum(F.col("staged") * F.col("scored")).alias("rows"))


# DuckDB reference SQL over views named like the input tables.
LEXICON_SQL = """
lex AS (SELECT DISTINCT lower(trim(term)) AS term, lower(trim(polarity)) AS pol FROM lexicon_terms),
sets AS (SELECT list(term) FILTER (WHERE pol = 'positive') AS P,
                list(term) FILTER (WHERE pol = 'negative') AS N FROM lex)"""

HITS_SQL = """
  CASE WHEN {t} IS NOT NULL THEN CAST(len(list_filter(regexp_extract_all(lower({t}), '[a-z]+'),
                                     lambda x: list_contains(sets.P, x))) AS INTEGER) END AS a,
  CASE WHEN {t} IS NOT NULL THEN CAST(len(list_filter(regexp_extract_all(lower({t}), '[a-z]+'),
                                     lambda x: list_contains(sets.N, x))) AS INTEGER) END AS b"""

WEIGHTS_SQL = """
  4 * least(a, b) AS wm, 2 * (b - least(a, b)) AS wn, 1 AS wu, 2 * (a - least(a, b)) AS wp,
  2 * a + 2 * b + 1 AS tot"""

SCORES_SQL = """
  CAST((200 * wm + tot) // (2 * tot) AS DOUBLE) / 100 AS mixed,
  CAST((200 * wn + tot) // (2 * tot) AS DOUBLE) / 100 AS negative,
  CAST((200 * wu + tot) // (2 * tot) AS DOUBLE) / 100 AS neutral,
  CAST((200 * wp + tot) // (2 * tot) AS DOUBLE) / 100 AS positive,
  CASE WHEN a IS NULL THEN NULL
       WHEN greatest(wm, wn, wu, wp) = wu THEN 'NEUTRAL' WHEN greatest(wm, wn, wu, wp) = wm THEN 'MIXED'
       WHEN greatest(wm, wn, wu, wp) = wn THEN 'NEGATIVE' ELSE 'POSITIVE' END AS label"""

LEXICON_SCORES_SQL = ("WITH" + LEXICON_SQL + """,
h AS (SELECT tweet_id, """ + HITS_SQL.format(t="text") + """ FROM staged_posts, sets),
w AS (SELECT *, """ + WEIGHTS_SQL + """ FROM h)
SELECT tweet_id, """ + SCORES_SQL + """, a AS pos_hits, b AS neg_hits FROM w""")

CONSTANT_SCORES_SQL = """
SELECT tweet_id, 0.25 AS mixed, 0.25 AS negative, 0.25 AS neutral, 0.25 AS positive, 'DEBUG' AS label
FROM staged_posts"""

ARGMAX_LABEL_SQL = """
SELECT tweet_id, request_id, label,
       CASE WHEN greatest(mixed, negative, neutral, positive) = neutral THEN 'NEUTRAL'
            WHEN greatest(mixed, negative, neutral, positive) = mixed THEN 'MIXED'
            WHEN greatest(mixed, negative, neutral, positive) = negative THEN 'NEGATIVE'
            ELSE 'POSITIVE' END AS argmax_label,
       coalesce(label = CASE WHEN greatest(mixed, negative, neutral, positive) = neutral THEN 'NEUTRAL'
            WHEN greatest(mixed, negative, neutral, positive) = mixed THEN 'MIXED'
            WHEN greatest(mixed, negative, neutral, positive) = negative THEN 'NEGATIVE'
            ELSE 'POSITIVE' END, false) AS agrees
FROM post_scores"""

SCORER_AGREEMENT_SQL = ("WITH" + LEXICON_SQL + """,
h AS (SELECT tweet_id, """ + HITS_SQL.format(t="text") + """ FROM staged_posts, sets),
w AS (SELECT *, """ + WEIGHTS_SQL + """ FROM h),
l AS (SELECT tweet_id, """ + SCORES_SQL + """ FROM w)
SELECT p.label AS service_label, l.label AS lexicon_label, count(*) AS rows
FROM l JOIN post_scores p ON l.tweet_id = p.tweet_id GROUP BY ALL""")
