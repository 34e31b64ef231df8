"""Declared schemas, column orders, labels and time layouts.

Every read in the library passes one of these schemas, so no job pays for
schema inference and a malformed file cannot silently change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sentiment labels of the scoring service, in the order the mart lists shares.
LABELS = ("MIXED", "POSITIVE", "NEGATIVE", "NEUTRAL")
# Placeholder label written by the dry-run scorer.
DEBUG_LABEL = "DEBUG"
# The four score columns, in the order the service returns them.
SCORE_COLUMNS = ("mixed", "negative", "neutral", "positive")

# Time layouts (Spark datetime patterns).
STAGING_TIME_FORMAT = "yyyy/MM/dd-HH:mm:ss"
MART_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SLICE_KEY_FORMAT = "yyyyMMddHHmm"
ISO_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Default roll-up window and ingest slice length, in seconds.
WINDOW_SECONDS = 900
SLICE_SECONDS = 900

REFERENCE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
])

RAW_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("referenced_tweets", T.ArrayType(REFERENCE)),
    T.StructField("withheld", T.StructType([
        T.StructField("copyright", T.BooleanType()),
        T.StructField("country_codes", T.ArrayType(T.StringType())),
    ])),
])

RAW_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("location", T.StringType()),
])

RAW_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("slice_key", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(RAW_POST)),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(RAW_USER)),
        T.StructField("tweets", T.ArrayType(RAW_REF)),
    ])),
    T.StructField("meta", T.StructType([
        T.StructField("result_count", T.IntegerType()),
        T.StructField("newest_id", T.StringType()),
        T.StructField("oldest_id", T.StringType()),
        T.StructField("next_token", T.StringType()),
    ])),
    T.StructField("error", T.StringType()),
])

# Staging rows: nine post columns plus the slice they were fetched under.
STAGING_COLUMNS = ("tweet_id", "created_at", "text", "referenced_tweets", "name",
                   "user_id", "username", "verified", "location")
STAGED_POSTS = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("referenced_tweets", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("location", T.StringType()),
    T.StructField("slice_key", T.StringType()),
])

POST_SCORES = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("mixed", T.DoubleType()),
    T.StructField("negative", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()),
    T.StructField("positive", T.DoubleType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("request_id", T.StringType()),
])

STREAM_RECORDS = T.StructType([
    T.StructField("sequence_number", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

# One decoded stream payload: the posts of one or more slices.
PAYLOAD = T.ArrayType(T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("text", T.StringType()),
]))

LEXICON_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("polarity", T.StringType()),
])

_DEC = T.DecimalType(5, 4)

# The warehouse mart in table order; window_time is its primary key.
MART_TABLE_COLUMNS = ("window_time", "count_tweets", "avg_positive", "avg_neutral", "avg_mixed",
                      "avg_negative", "perc_tweet_positive", "perc_tweet_neutral",
                      "perc_tweet_negative", "perc_tweet_mixed")
MART_TABLE = T.StructType(
    [T.StructField("window_time", T.TimestampType()), T.StructField("count_tweets", T.IntegerType())]
    + [T.StructField(c, _DEC) for c in MART_TABLE_COLUMNS[2:]]
)
MART_HISTORY = MART_TABLE

# The mart as the roll-up job produces and exports it.
MART_COLUMNS = ("window_time", "avg_positive", "avg_negative", "avg_neutral", "avg_mixed",
                "count_tweets", "perc_tweet_mixed", "perc_tweet_positive",
                "perc_tweet_negative", "perc_tweet_neutral")
MART = T.StructType(
    [T.StructField("window_time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in MART_COLUMNS[1:5]]
    + [T.StructField("count_tweets", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in MART_COLUMNS[6:]]
)

# Detail rows (staging joined to scores) in export order.
DETAIL_COLUMNS = ("tweet_id", "created_at", "location", "name", "referenced_tweets", "text",
                  "user_id", "username", "verified", "label", "mixed", "negative", "neutral",
                  "positive")
DETAIL = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("referenced_tweets", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("label", T.StringType()),
    T.StructField("mixed", T.DoubleType()),
    T.StructField("negative", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()),
    T.StructField("positive", T.DoubleType()),
])
DETAIL_TABLE = T.StructType([
    T.StructField(f.name, T.TimestampType() if f.name == "created_at" else f.dataType)
    for f in DETAIL.fields
])

# Scores as the scorers emit them, without text.
SCORES = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("mixed", T.DoubleType()),
    T.StructField("negative", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()),
    T.StructField("positive", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

# Staging files written by the ingest job (JSON), partitioned by topic and slice.
STAGING_FILE = T.StructType([f for f in STAGED_POSTS.fields if f.name != "slice_key"]
                            + [T.StructField("topic", T.StringType()),
                               T.StructField("slice_key", T.StringType())])
# Score files, partitioned in the same way.
SCORE_FILE = T.StructType(SCORES.fields + STAGING_FILE.fields[-2:])

TABLE_SCHEMAS = {
    "search_responses": SEARCH_RESPONSES,
    "staged_posts": STAGED_POSTS,
    "post_scores": POST_SCORES,
    "stream_records": STREAM_RECORDS,
    "mart_history": MART_HISTORY,
    "lexicon_terms": LEXICON_TERMS,
}
