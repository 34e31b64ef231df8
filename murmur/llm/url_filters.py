"""URL filters by a cascade of Bloom filters.

A rule is a host and the start of a path, with a verdict. It fits its host and all subdomains where
the url's path starts with the rule's; the longest rule that fits a url decides, and of a rule that
is listed with both verdicts the blocking one. Urls without a rule are allowed.

Every key a rule could have for some url of the corpus (host suffix and path prefix, in the shapes
that rules have) forms the universe. Level 1 of a cascade encodes the listed keys, level 2 those
keys of the universe that level 1 takes for listed, level 3 the listed keys that level 2 takes for
unlisted, and so on until nothing is left over. A key's first level that does not hold it then tells
exactly whether it is listed, so urls are judged without a join. The filters are broadcast; a list
of over `MAX_RULES` rules is refused, which bounds their size to about 200 MB.

Null urls and urls without `://` have an empty host and path and fit no rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.work import bit_array, has_bits
from murmur.llm.words import mix
from murmur.session import written

MAX_RULES = 100_000_000
BITS_PER_KEY = 16
HASHES = 4
VERDICTS = ("allow", "block")

#: Host, start of the path, verdict.
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _small(text: Column) -> Column:
    """A-Z lower-cased, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return _small(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _positions(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    salts = [mix(np.array([level * HASHES + i + 1], dtype=np.uint64)) for i in range(HASHES)]
    return [(mix(first + mix(second + salt)) % np.uint64(bits)).astype(np.int64) for salt in salts]


def _as_unsigned(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).view(np.uint64)


class Cascade:
    """Filters whose levels alternate between listed keys and false positives."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []

    def holds(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        filled, bits = self.levels[level]
        found = np.ones(len(first), dtype=bool)
        for at in _positions(first, second, level, bits):
            found &= has_bits(filled, at)
        return found

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the number of levels in a row that hold it is odd."""
        passed = np.zeros(len(first), dtype=np.int64)
        inside = np.arange(len(first))
        for level in range(len(self.levels)):
            inside = inside[self.holds(level, first[inside], second[inside])]
            passed[inside] += 1
        return passed % 2 == 1

    def add_level(self, keys: DataFrame, n: int) -> None:
        level, bits = len(self.levels), max(64, -(-n * BITS_PER_KEY // 64) * 64)

        @F.arrow_udf("array<bigint>")
        def places(a: pa.Array, b: pa.Array) -> pa.Array:
            columns = _positions(_as_unsigned(a), _as_unsigned(b), level, bits)
            offsets = np.arange(len(a) + 1, dtype=np.int32) * HASHES
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.stack(columns, axis=1).reshape(-1)))

        self.levels.append((bit_array(keys.select(F.explode(places("a", "b")).alias("at")), bits), bits))

    def passing(self, keys: DataFrame) -> DataFrame:
        """The keys that the last level holds."""
        last = len(self.levels) - 1

        @F.arrow_udf("boolean")
        def holds(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(self.holds(last, _as_unsigned(a), _as_unsigned(b)))

        return keys.where(holds("a", "b"))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every key of `universe`. Both have columns a and b, two hashes of a key."""
    cascade, n = Cascade(), listed.count()
    if n > MAX_RULES:
        raise ValueError(f"{n} rules; a cascade takes {MAX_RULES} at most")
    if not n:
        return cascade
    cascade.add_level(listed, n)
    suspects = written(cascade.passing(universe))
    inside = written(suspects.join(listed, ["a", "b"], "left_semi"))
    outside = written(suspects.join(listed, ["a", "b"], "left_anti"))
    while n := outside.count():
        cascade.add_level(outside, n)
        inside, outside = outside, written(cascade.passing(inside))
    return cascade


def _key(host: Column, path: Column) -> Column:
    text = F.concat(host, path)
    return F.struct(F.length(text).alias("n"), F.length(host).alias("n_host"), text.alias("text"),
                    F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def judged_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """`pages` with columns host, path, rule and verdict. `rules` has columns host, path and verdict.

    Columns of `pages` with the names of the new ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rules = written(rules.select(_small(F.col("host")).alias("host"), "path", "verdict").dropna().distinct())
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("n")).distinct().collect()
    keys = rules.select("verdict", _key(F.col("host"), F.col("path")).alias("key")).select("verdict", "key.a", "key.b")
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    split = pages.select("*", host.alias("_host"), path.alias("_path"))
    candidates = F.array(*(_key(F.substring_index("_host", ".", -s["labels"]), F.substring("_path", 1, s["n"]))
                           for s in shapes or [{"labels": 1, "n": 0}]))
    universe = written(split.select(F.explode(candidates).alias("key")).select("key.a", "key.b").distinct())
    cascades = [build_cascade(keys.where(F.col("verdict") == v).select("a", "b"), universe) for v in VERDICTS]

    @F.arrow_udf("array<int>")
    def look_up(a: pa.Array, b: pa.Array) -> pa.Array:
        first, second = _as_unsigned(a.flatten()), _as_unsigned(b.flatten())
        found = np.zeros(len(first), dtype=np.int32)
        for number, cascade in enumerate(cascades, start=1):
            found[cascade.listed(first, second)] = number
        offsets = np.concatenate([[0], np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found))

    looked = split.withColumn("_keys", candidates).withColumn("_found", look_up(F.col("_keys.a"), F.col("_keys.b")))
    ranked = F.zip_with("_keys", "_found", lambda key, found: F.struct(
        key["n"].alias("n"), key["n_host"].alias("n_host"), found.alias("verdict"), key["text"].alias("text")))
    best = F.array_max(F.filter(ranked, lambda x: x["verdict"] > 0))
    verdict = F.when(best["verdict"] == 2, "block").otherwise("allow")
    return looked.select(*pages.columns, F.col("_host").alias("host"), F.col("_path").alias("path"),
                         best["text"].alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(list(DEFAULT_RULES), "host string, path string, verdict string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judged_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
