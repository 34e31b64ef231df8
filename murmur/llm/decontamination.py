"""Benchmark decontamination with spaced seeds.

A seed is a mask over a few neighbouring words: positions marked 0 are ignored, so a passage is
still found when some of its words were replaced. The hashes of every masked window of the
benchmark items form an index; the windows of every document are looked up in it. Around each hit
the document and the item are laid side by side, and the hit counts only where enough words agree
within a stretch of `span` words (or the whole item, if that is shorter). Items shorter than that have
masks of their own length, so that none of the replacements which the rule allows is missed.

The benchmark is indexed in blocks of a bounded number of words, one pass over the documents for
each, so a task never holds more than one block. Letter case and white space do not matter. Null
and empty texts overlap with nothing; repeated items and repeated rows each give their own result. Of
the hits that follow each other on one alignment only the first is looked at, so texts that repeat
themselves cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.words import mix, slices, word_hashes
from murmur.llm.work import text_batches

#: Words at 0 may differ. Whichever 3 of 13 neighbouring words were replaced, one of these masks still fits.
SEEDS = ("1101100111", "1110010111", "1101011011", "11111011", "1110111", "1110001011", "110100111", "1010110101")
_OVERLAPS = "array<struct<item: bigint, first_word: int, n_words: int, n_equal: int>>"
_FILTER_BITS = 20
#: Stand for the window before the first one of an item, and of a document.
_ITEM_START, _ROW_START = np.uint64(1), np.uint64(2)


@lru_cache(64)
def short_seeds(length: int, replaced: int) -> tuple[str, ...]:
    """Masks over a whole item of `length` words: whichever `replaced` of them differ, one mask ignores them all."""
    ignored = min(length - 1, max(replaced, length // 2)) if replaced else 0
    open_, seeds = set(combinations(range(length), replaced)), []
    while open_:
        best = max(combinations(range(length), ignored), key=lambda places: sum(1 for _ in open_.intersection(combinations(places, replaced))))
        open_.difference_update(combinations(best, replaced))
        seeds.append("".join("0" if i in best else "1" for i in range(length)))
    return tuple(seeds)


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    n = len(words) - len(seed) + 1
    total = np.full(max(n, 0), hash(int(seed, 2)), dtype=np.uint64)
    for i, used in enumerate(seed if n > 0 else ""):
        if used == "1":
            total = (total + words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(total)


class SeedIndex:
    """The words of some benchmark items and the places of their seed hashes."""

    def __init__(self, texts: pa.Array, span: int, min_equal: float):
        self.span, self.min_equal = span, min_equal
        parts, firsts, base = [], [np.zeros(1, dtype=np.int64)], 0
        for _, data, offsets in slices(texts):
            words, first = word_hashes(data, offsets)
            parts.append(words)
            firsts.append(first[1:] + base)
            base += len(words)
        self.words = np.concatenate([np.zeros(0, dtype=np.uint64), *parts])
        self.first = np.concatenate(firsts)
        length = np.diff(self.first)
        self.tables = [self._table(seed, np.flatnonzero(length >= span), anywhere=True) for seed in SEEDS]
        for n in np.unique(length[(length > 0) & (length < span)]).tolist():
            for seed in short_seeds(n, n - int(np.ceil(min_equal * n))):
                self.tables.append(self._table(seed, np.flatnonzero(length == n), anywhere=False))

    def _table(self, seed: str, items: np.ndarray, anywhere: bool) -> tuple[str, np.ndarray, np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
        """Windows of some items by hash, and where those stand that also share the window before them."""
        hashes = _seed_hashes(self.words, seed)
        windows = np.diff(self.first)[items] - len(seed) + 1 if anywhere else np.ones(len(items), dtype=np.int64)
        windows = np.maximum(windows, 0)
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        place = np.repeat(self.first[items], windows) + step
        before = np.where(step > 0, hashes[place - 1], _ITEM_START) if len(place) else place.astype(np.uint64)
        order = np.lexsort((before, hashes[place]))
        place, before, hashes = place[order], before[order], hashes[place[order]]
        known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        both = mix(hashes ^ mix(before))
        starts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, dtype=np.int64)
        ends = np.append(starts[1:], len(both))[:len(starts)]
        order = np.argsort(both[starts])
        return seed, hashes, place, (both[starts][order], starts[order], ends[order]), known

    def _hits(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in `words` and places in the index that share a seed hash, while the places before them do not."""
        for seed, hashes, place, (both, starts, ends), known in self.tables:
            own = _seed_hashes(words, seed)
            at = np.flatnonzero(known[own >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(hashes, own[at], side=side) for side in ("left", "right"))
            at, low, high = at[high > low], low[high > low], high[high > low]
            if not len(at):
                continue
            before = np.where(np.isin(at, first), _ROW_START, own[at - 1])
            wanted = mix(own[at] ^ mix(before))
            group = np.minimum(np.searchsorted(both, wanted), len(both) - 1)
            same = both[group] == wanted  # these windows continue an alignment, so only those around them are new
            same_low, same_high = np.where(same, starts[group], high), np.where(same, ends[group], high)
            for start, end in ((low, same_low), (same_high, high)):
                count = end - start
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield np.repeat(at, count), place[np.repeat(start, count) + step]

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int, int]]]:
        """By row: index of the item, first word in the row, number of words and of equal ones."""
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        pairs = [np.stack(x) for x in self._hits(words, first)]
        if not pairs:
            return found
        at, place = np.concatenate(pairs, axis=1)
        row = np.searchsorted(first, at, side="right") - 1
        item = np.searchsorted(self.first, place, side="right") - 1
        shift = at - place
        for r, k, d in np.unique(np.stack([row, item, shift], axis=1), axis=0):
            start = max(self.first[k], first[r] - d)
            end = min(self.first[k + 1], first[r + 1] - d)
            equal = self.words[start:end] == words[start + d:end + d]
            width = min(self.span, int(self.first[k + 1] - self.first[k]))
            if len(equal) < width:
                continue
            sums = np.concatenate([[0], np.cumsum(equal)])
            good = np.flatnonzero(sums[width:] - sums[:-width] >= self.min_equal * width)
            if len(good):
                a, b = int(good[0]), int(good[-1]) + width
                found.setdefault(int(r), []).append((int(k), int(start + d + a - first[r]), b - a, int(sums[b] - sums[a])))
        return found


def _overlap_column(index: SeedIndex, items: list, text: Column) -> Column:
    kind = pa.list_(pa.struct([("item", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())]))

    @F.arrow_udf(_OVERLAPS)
    def look_up(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, data, offsets in slices(texts):
            for r, found in index.overlaps(*word_hashes(data, offsets)).items():
                out[row + r] = [{"item": items[k], "first_word": a, "n_words": n, "n_equal": e} for k, a, n, e in found]
        return pa.array(out, type=kind)

    return look_up(text.cast("binary"))


def with_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", span: int = 13, min_equal: float = 0.75,
                  block_words: int = 2_000_000) -> DataFrame:
    """`docs` with column overlaps: the passages that each row shares with benchmark items."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (6 * block_words)  # about six characters a word
    found = []
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).orderBy("item", "text").toArrow()
        index = SeedIndex(block["text"].cast(pa.large_binary()).combine_chunks(), span, min_equal)
        found.append(_overlap_column(index, block["item"].to_pylist(), F.col(text_col)))
    return text_batches(docs).withColumn("overlaps", F.concat(*found))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with a benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("overlaps").alias("overlap")).select("doc_id", "overlap.*")
