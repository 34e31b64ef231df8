"""Stream payloads: a JSON array of ``{tweet_id, text}`` objects per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.schemas import PAYLOAD


def parsed_payload(data: Column | str = "data") -> Column:
    """The payload as ``ARRAY<STRUCT<tweet_id, text>>``; NULL unless it is a JSON array of objects.

    ``from_json`` alone would read a lone object as a one-element array, so the text must
    also be a JSON array, and no element may be a non-object (such elements parse as NULL).
    Parsing is the costly part, so the parsed value is checked inside ``filter``, which computes it once.
    """
    d = F.col(data) if isinstance(data, str) else data
    parsed = F.from_json(d, PAYLOAD, {"allowSingleQuotes": "false"})
    # inside brackets the text must be exactly one element, so nothing may follow the array
    alone = F.json_array_length(F.concat(F.lit("["), d, F.lit("]"))) == 1
    is_array = F.json_array_length(d).isNotNull() & F.coalesce(alone, F.lit(False))
    return F.when(is_array, F.get(F.filter(F.array(parsed), lambda p: p.isNotNull() & ~F.exists(p, lambda e: e.isNull())), F.lit(0)))


def decode_payload(records: DataFrame, *more: Column) -> DataFrame:
    """One row per element of every decodable record, with its position and, first, any ``more``
    columns of the record; others yield nothing."""
    p = records.select(*more, "sequence_number", F.posexplode(parsed_payload("data")).alias("pos", "_e"))
    return p.select(*p.columns[:-1], F.col("_e.tweet_id").alias("tweet_id"), F.col("_e.text").alias("text"))


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Records that cannot be scored, with the first reason that applies.

    ``invalid``: not a JSON array of objects; ``empty``: no element; ``bad_entry``: an element
    without a non-null tweet_id or text.
    """
    # exploded from an array of one, so that the filter below reads the parsed payload and does not parse anew
    p = records.select("sequence_number", F.explode(F.array(parsed_payload("data"))).alias("_p"))
    bad = F.exists("_p", lambda e: e["tweet_id"].isNull() | e["text"].isNull())
    reason = (F.when(F.col("_p").isNull(), "invalid").when(F.size("_p") == 0, "empty")
               .when(bad, "bad_entry"))
    return p.select("sequence_number", reason.alias("reason"),
                    F.when(F.col("_p").isNotNull(), F.size("_p")).alias("n_entries")).where(
        F.col("reason").isNotNull())


def encode_payload(entries: Column) -> Column:
    """An array of ``{tweet_id, text}`` structs as the JSON payload, nulls written explicitly."""
    return F.to_json(entries, {"ignoreNullFields": "false"})


# DuckDB reference SQL over views named like the input tables.
VALID_PAYLOAD_SQL = """(CASE WHEN NOT json_valid(data) THEN false
  WHEN json_type(data) <> 'ARRAY' THEN false
  ELSE coalesce(list_bool_and(list_transform(CAST(json_extract(data, '$[*]') AS JSON[]),
                                             lambda e: json_type(e) = 'OBJECT')), true) END)"""

DECODE_PAYLOAD_SQL = """
WITH v AS (SELECT sequence_number, CAST(json_extract(data, '$[*]') AS JSON[]) AS elems
           FROM stream_records WHERE """ + VALID_PAYLOAD_SQL + """)
SELECT sequence_number, CAST(u.pos - 1 AS INTEGER) AS pos,
       json_extract_string(u.e, '$.tweet_id') AS tweet_id, json_extract_string(u.e, '$.text') AS text
FROM v, unnest(v.elems) WITH ORDINALITY AS u(e, pos)"""

STREAM_RECORD_QUARANTINE_SQL = """
WITH v AS (SELECT sequence_number, data, """ + VALID_PAYLOAD_SQL + """ AS ok FROM stream_records),
c AS (SELECT sequence_number, ok,
             CASE WHEN ok THEN CAST(json_array_length(data) AS INTEGER) END AS n_entries,
             CASE WHEN ok THEN list_bool_or(list_transform(CAST(json_extract(data, '$[*]') AS JSON[]),
               lambda e: json_extract_string(e, '$.tweet_id') IS NULL
                         OR json_extract_string(e, '$.text') IS NULL)) END AS bad
      FROM v)
SELECT sequence_number,
       CASE WHEN NOT ok THEN 'invalid' WHEN n_entries = 0 THEN 'empty' ELSE 'bad_entry' END AS reason,
       n_entries
FROM c WHERE NOT ok OR n_entries = 0 OR bad"""
