"""Language-model scores of whole texts by a weighted backoff automaton over words.

A state of the automaton is a run of up to ORDER - 1 words that occurs in the training texts; the end
of a text stands before the first word of the next. Its arcs are the words that followed it there, and
its failure arc leads to the state without its first word, h', down to the one without a context:

    p(w | h) = (c(h w) + prior * p(w | h')) / (c(h) + prior),     p(w) = (c(w) + 1) / (N + V + 1)

so the weight of the failure arc is prior / (c(h) + prior). A text is read once from left to right,
word by word and then its end, always from the longest state that the words before allow. Where that
state has no arc for a word, the failure arcs are followed until one has. As a state follows from the
last words alone, all steps of a block of texts are taken together, from short states to long ones.

The automaton of a large corpus fits no task. Texts are therefore handled in blocks. Each block sends
the words and longer n-grams it holds, with its own training counts, to buckets by hash. There they are
added up, and a block gets back the counts that differ from its own: just the part of the automaton
that its texts can reach. Blocks follow the places of rows in files, so they are the same whenever a
task is run again.

A-Z are lower-cased. Null and empty texts have one token, their end. Each row is scored by itself,
whether or not its id or its text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from zstandard import ZstdCompressor, ZstdDecompressor

from murmur.llm.words import mix, slices, word_hashes
from murmur.llm.work import from_planes, planes, text_batches
from murmur.session import written

#: Words in the longest n-grams.
ORDER = 3
BLOCK_ROWS = 1_000
#: Keys that a bucket adds up at the same time.
RANGE_KEYS = 500_000
_END = np.uint64(0x5851F42D4C957F2D)
_COUNTS = "words binary, word_counts binary, grams binary, gram_counts binary"
_FIELDS = ("words", "word_counts", "grams", "gram_counts")
_SCORES = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Words of all texts, each text followed by its end; the longer n-grams; and where each text stops.

    For each n from 2 to ORDER there are the places of the words that close an n-gram, and the n-grams.
    """
    tokens, stops, base = [], [np.zeros(1, dtype=np.int64)], 0
    for _, data, offsets in slices(texts):
        words, first = word_hashes(data, offsets)
        tokens.append(np.insert(words, first[1:], _END))
        stops.append(base + first[1:] + np.arange(1, len(first)))
        base += len(tokens[-1])
    token = np.concatenate([np.zeros(0, dtype=np.uint64), *tokens])
    stop = np.concatenate(stops)
    place = np.arange(len(token)) - np.repeat(stop[:-1], np.diff(stop))
    grams, last = [], token
    for n in range(2, ORDER + 1):
        before = np.concatenate([[_END], last[:-1]])
        # 48 bits tell n-grams apart well enough for smoothed counts, and zeros take no room when sent
        last = mix(before * np.uint64(0x9E3779B97F4A7C15) + token) & ~np.uint64(0xFFFF)
        at = np.flatnonzero(place >= n - 2)  # the context reaches back to the end before the text, not beyond
        grams.append((at, last[at]))
    return token, grams, stop


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as their distances, compressed: about half of their size."""
    return ZstdCompressor(1).compress(planes(np.diff(keys, prepend=np.uint64(0))))


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(from_planes(pa.scalar(ZstdDecompressor().decompress(data.as_py())), np.uint64), dtype=np.uint64)


def _own_counts(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each key stands among them, and how often each occurs in training texts."""
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, which, np.bincount(which, weights=learned, minlength=len(distinct)).astype(np.int64)


def _joined(grams: list[tuple[np.ndarray, np.ndarray]], learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all lengths in one array, and whether each stands in a training text."""
    return np.concatenate([gram for _, gram in grams]), np.concatenate([learned[at] for at, _ in grams])


def _block_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """The words and longer n-grams of each block with its own counts, dealt to buckets."""
    edges = np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], dtype=np.uint64)

    def cut(keys: np.ndarray) -> list[tuple[int, int]]:
        ends = np.searchsorted(keys, edges).tolist()
        return list(zip([0, *ends], [*ends, len(keys)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pc.unique(batch["block"]):
                rows = batch.filter(pc.equal(batch["block"], block))
                token, grams, stops = _tokens(rows["text"])
                learned = np.repeat(rows["learn"].to_numpy(zero_copy_only=False), np.diff(stops))
                words, _, n_words = _own_counts(token, learned)
                longer, _, n_longer = _own_counts(*_joined(grams, learned))
                out = [(bucket, block.as_py(), _packed(words[a:b]), planes(n_words[a:b].astype(np.uint32)), _packed(longer[c:d]), planes(n_longer[c:d].astype(np.uint32)))
                       for bucket, ((a, b), (c, d)) in enumerate(zip(cut(words), cut(longer))) if a < b or c < d]
                types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["bucket", "block", *_FIELDS])

    return docs.mapInArrow(count, f"bucket int, block bigint, {_COUNTS}")


def _totals(table: pa.Table) -> pa.Table:
    """For each block the totals that differ from its own counts; and in a row without block, tokens and distinct words.

    The keys of all blocks are added up range by range, so that little more than the packed rows is held at once.
    """
    out: list[list] = [[*table["block"].to_pylist(), None]]
    train_tokens = train_words = 0
    for keys_name, counts_name in (_FIELDS[:2], _FIELDS[2:]):
        keys = [_unpacked(x) for x in table[keys_name]]
        own = [from_planes(x, np.uint32) for x in table[counts_name]]
        low, high = min((int(k[0]) for k in keys if len(k)), default=0), max((int(k[-1]) for k in keys if len(k)), default=0)
        ranges = 1 + sum(map(len, keys)) // RANGE_KEYS
        edges = np.array([low + (high - low) * i // ranges for i in range(1, ranges)], dtype=np.uint64)
        cuts = [[0, *np.searchsorted(k, edges).tolist(), len(k)] for k in keys]
        other_keys: list[list[np.ndarray]] = [[] for _ in keys]
        other_counts: list[list[np.ndarray]] = [[] for _ in keys]
        for i in range(ranges):
            parts = [slice(cut[i], cut[i + 1]) for cut in cuts]
            counts = np.concatenate([n[part] for n, part in zip(own, parts)])
            distinct, which = np.unique(np.concatenate([k[part] for k, part in zip(keys, parts)]), return_inverse=True)
            total = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
            if keys_name == "words":
                train_tokens, train_words = train_tokens + int(total.sum()), train_words + int((total > 0).sum())
            total, end = total[which], 0
            for block, part in enumerate(parts):
                start, end = end, end + part.stop - part.start
                other = total[start:end] != counts[start:end]
                other_keys[block].append(keys[block][part][other])
                other_counts[block].append(total[start:end][other])
        out.append([*(_packed(np.concatenate(k)) for k in other_keys), _packed(np.zeros(0, dtype=np.uint64))])
        out.append([*(planes(np.concatenate(n)) for n in other_counts), b""])
    empty = [0] * len(table)
    return pa.table([pa.array(c, t) for c, t in zip(
        [*out, [*empty, train_tokens], [*empty, train_words]], [pa.int64(), *[pa.binary()] * 4, pa.int64(), pa.int64()])],
        names=["block", *_FIELDS, "n", "v"])


def _with_totals(keys: np.ndarray, own: np.ndarray, table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    for some, counts in zip(table[names[0]], table[names[1]]):
        own[np.searchsorted(keys, _unpacked(some))] = from_planes(counts, np.int64)
    return own


@F.arrow_udf(BinaryType())
def _squeezed(texts: pa.Array) -> pa.Array:
    """Texts compressed for the way to their block; Spark's own compression hardly shortens them."""
    squeeze = ZstdCompressor().compress
    return pa.array([squeeze(text or b"") for text in texts.to_pylist()], pa.binary())


def _scores(docs: pa.Table, totals: pa.Table, n: int, v: int, prior: float) -> pa.Table:
    full = ZstdDecompressor().decompress
    token, grams, stops = _tokens(pa.array([full(text) for text in docs["text"].to_pylist()], pa.large_binary()))
    learned = np.repeat(docs["learn"].to_numpy(), np.diff(stops))
    words, which, count = _own_counts(token, learned)
    count = _with_totals(words, count, totals, _FIELDS[:2])[which]
    longer, which, seen = _own_counts(*_joined(grams, learned))
    seen = _with_totals(longer, seen, totals, _FIELDS[2:])[which]
    base = (count + 1) / (n + v + 1)
    context = np.concatenate([count[stops[1:2] - 1], count[:-1]])  # how often the words before were seen
    chance = base.copy()
    for at, gram in grams:
        own, seen = seen[:len(gram)], seen[len(gram):]
        chance[at] = (own + prior * chance[at]) / (context[at] + prior)
        context = np.zeros(len(token), dtype=np.int64)
        context[at[at + 1 < len(token)] + 1] = own[at + 1 < len(token)]
    steps = np.log10(chance)

    def added(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, stops[:-1])

    columns = [np.diff(stops), added((count > 0).astype(np.int64)), np.full(len(docs), n), added(np.log10(base)), added(steps)]
    return docs.drop_columns(["text", "learn", "block"]).append_column("n_tokens", pa.array(columns[0])).append_column(
        "n_known", pa.array(columns[1])).append_column("train_tokens", pa.array(columns[2])).append_column(
        "base_score", pa.array(columns[3])).append_column("score", pa.array(columns[4]))


def block_of_rows() -> Column:
    """A number for each run of `BLOCK_ROWS` rows of a file. It can only be used on a table right after reading it."""
    return F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))


def scored(docs: DataFrame, prior: float = 1_000.0) -> DataFrame:
    """Log-probabilities (base 10) of texts, learned from those marked with `learn`.

    `docs` has columns block (see `block_of_rows`), text, learn (true or false), and others that the
    result keeps. The result adds n_tokens, n_known (tokens that occur in training texts), train_tokens
    (all of those), base_score (without contexts) and score; columns of `docs` with these names are replaced.
    """
    docs = text_batches(docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")).withColumn("text", F.col("text").cast("binary"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _block_counts(docs.select("block", "text", "learn"), 4 * partitions)
    totals = written(counts.groupBy("bucket").applyInArrow(_totals, f"block bigint, {_COUNTS}, n bigint, v bigint"))
    n, v = totals.where("block is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    kept = docs.drop("text", "learn", "block").schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [_SCORES])
    return (docs.withColumn("text", _squeezed("text")).groupBy("block").cogroup(totals.where("block is not null").drop("n", "v").groupBy("block"))
            .applyInArrow(lambda rows, part: _scores(rows, part, n, v, prior), schema))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", held_out.alias("held_out"), (~held_out).alias("learn"), "text", block_of_rows().alias("block"))
    return scored(docs)
