"""Token counts under a unigram model, computed once for each shared beginning of words.

A text is cut at white space into pre-tokens, each with one space before it. White space beyond that,
such as line breaks, tabs and further spaces, makes pre-tokens of its own. A pre-token is split
into the vocabulary's pieces with the highest total score; its count is the number of those pieces.
Distinct pre-tokens are put into a trie. Going down the trie level by level, each node gets the best
score of the bytes on its path from the nodes above it, so pre-tokens with the same beginning share
that work. The nodes where pre-tokens end hold their counts, which are then added up by text.

A piece's score follows from its rank in the vocabulary (Zipf's law). Bytes that no piece covers
count as one token each, at a score below that of every piece. Null and empty texts have no tokens.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.words import mix, range_hashes, slices, word_bounds
from murmur.llm.work import text_batches

SLICE_BYTES = 2 << 20
#: Pre-tokens of more bytes are scored one by one, not in the trie.
LONG = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 17


def _piece_hash(piece: bytes) -> int:
    total = 0
    for byte in piece:
        total = (total * int(_BASE) + byte + 1) % 2**64
    return total


class Pieces:
    """A vocabulary by hash and by length. `ranked` lists the pieces by rank, as bytes."""

    def __init__(self, ranked: list[bytes]):
        scores = {piece: -float(np.log(rank + 2)) for rank, piece in reversed(list(enumerate(ranked))) if piece}
        self.unknown = -2.0 * float(np.log(len(ranked) + 2))
        self.scores = {bytes([b]): self.unknown for b in range(256)} | scores
        self.lengths = sorted({len(piece) for piece in self.scores})
        self.tables = {}
        for n in self.lengths:
            table = {_piece_hash(piece): score for piece, score in self.scores.items() if len(piece) == n}
            keys = np.array(sorted(table), dtype=np.uint64)
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[mix(keys) >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[n] = keys, np.array([table[int(k)] for k in keys]), known

    def look_up(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces of n bytes, and the scores of those."""
        keys, scores, known = self.tables[n]
        at = np.flatnonzero(known[mix(hashes) >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
        same = keys[place] == hashes[at]
        return at[same], scores[place[same]]

    def count(self, word: bytes) -> int:
        """Tokens of one pre-token."""
        best, tokens = [0.0], [0]
        for end in range(1, len(word) + 1):
            found = [(best[end - n] + self.scores[piece], -tokens[end - n] - 1) for n in self.lengths
                     if n <= end and (piece := word[end - n:end]) in self.scores]
            score, fewer = max(found)
            best.append(score)
            tokens.append(-fewer)
        return tokens[-1]

    def counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each pre-token; they are given by their places in `data`, without the space before them."""
        out = np.zeros(len(starts), dtype=np.int64)
        for i in np.flatnonzero(lengths >= LONG):
            out[i] = self.count(b" " + data[starts[i]:starts[i] + lengths[i]].tobytes())
        order = np.flatnonzero(lengths < LONG)
        order = order[np.argsort(-lengths[order], kind="stable")]  # those that go on stand first at every level
        starts, ends = starts[order], lengths[order] + 1
        prefix = [np.zeros(len(order), dtype=np.uint64)]  # by level: hash of each pre-token's path
        node = [np.zeros(len(order), dtype=np.int64)]  # and the node where it stands
        best, tokens = [np.zeros(1)], [np.zeros(1, dtype=np.int64)]
        for level in range(1, int(ends.max(initial=0)) + 1):
            active = int(np.searchsorted(-ends, -level, side="right"))
            letters = data[starts[:active] + level - 2] if level > 1 else np.full(active, 32, dtype=np.uint8)
            prefix.append(prefix[-1][:active] * _BASE + letters + np.uint64(1))
            _, one, which = np.unique(prefix[-1], return_index=True, return_inverse=True)
            node.append(which)
            score, number = np.full(len(one), -np.inf), np.zeros(len(one), dtype=np.int64)
            for n in self.lengths:
                if n > level:
                    break
                above = prefix[level - n][one] * np.uint64(pow(int(_BASE), n, 2**64))
                at, piece = self.look_up(n, prefix[-1][one] - above)
                parent = node[level - n][one[at]]
                total, more = best[level - n][parent] + piece, tokens[level - n][parent] + 1
                better = (total > score[at]) | ((total == score[at]) & (more < number[at]))
                score[at[better]], number[at[better]] = total[better], more[better]
            best.append(score)
            tokens.append(number)
            done = int(np.searchsorted(-ends, -level, side="left"))
            out[order[done:active]] = number[which[done:active]]
        return out


def read_pieces(model_file: str) -> list[bytes]:
    """Pieces of a sentencepiece model by rank, with spaces as such and without control pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i).replace("▁", " ").encode() for i in sorted(usual, key=lambda i: (-model.get_score(i), i))]


def spaces_between(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of white space, without the one space that belongs to the word after it."""
    filled = np.flatnonzero(first[1:] > first[:-1])  # rows with words
    before, after = np.concatenate([[0], ends[:-1]])[:len(starts)], offsets[:-1].copy()
    before[first[filled]] = offsets[filled]
    after[filled] = ends[first[filled + 1] - 1]
    until = starts - ((starts > before) & (data[starts - 1] == 32))
    inner, last = until > before, offsets[1:] > after
    return np.concatenate([before[inner], after[last]]), np.concatenate([until[inner], offsets[1:][last]])


def token_count(pieces: Pieces, text: Column) -> Column:
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), dtype=np.int64)
        for row, data, offsets in slices(texts, SLICE_BYTES):
            starts, ends, first = word_bounds(data, offsets)
            _, one, which = np.unique(range_hashes(data, starts, ends, any_case=False), return_index=True, return_inverse=True)
            sums = np.concatenate([[0], np.cumsum(pieces.counts(data, starts[one], (ends - starts)[one])[which])])
            out[row:row + len(first) - 1] = sums[first[1:]] - sums[first[:-1]]
            begin, end = spaces_between(data, offsets, starts, ends, first)
            _, one, which = np.unique(range_hashes(data, begin, end, any_case=False), return_index=True, return_inverse=True)
            tokens = np.array([pieces.count(data[begin[i]:end[i]].tobytes()) for i in one], dtype=np.int64)
            np.add.at(out, row + np.searchsorted(offsets, begin, side="right") - 1, tokens[which])
        return pa.array(out)

    return count(text.cast("binary"))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document. The vocabulary is `piece_bpe_32k.model` in TOKENIZER_DIR unless given."""
    pieces = Pieces(read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return text_batches(docs).select("doc_id", token_count(pieces, F.col("text")).alias("n_tokens"))
