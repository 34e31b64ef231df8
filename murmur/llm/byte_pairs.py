"""Byte-pair encoding and decoding of whole texts, cut at boundaries that no token can cross.

A pair of neighbouring bytes that occurs inside no token of the vocabulary always lies between two
tokens. Texts are cut at all such pairs: first at white space, which no token holds, then between the
words that the vocabulary's split pattern gives, then inside those words. Every fragment is encoded by
itself, those of many pieces of text at the same time, and the tokens are put side by side. Pieces seen
before are not encoded again. A text of any length, even one without a space, so costs about its length.

The result is that of the `tokenizers` library for the same file with ``add_special_tokens=False``:
special tokens written out in a text become those tokens. Decoding joins the tokens with spaces, as
that library does for a vocabulary without a decoder. Null and empty texts have no tokens, and no
tokens decode to an empty text. Each row is encoded by itself, whether or not its text repeats.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.words import slices
from murmur.llm.work import text_batches

#: Pieces of text of up to so many bytes are remembered, about so many of them.
SHORT, REMEMBERED = 64, 1_000_000
#: Fragments of more bytes are merged one by one.
LONG = 256
_NONE = np.iinfo(np.int64).max


class BytePairs:
    """A vocabulary file of the `tokenizers` library, given as its text: BPE over bytes with marked word ends."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        model, added = settings["model"], settings["added_tokens"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        if (model["type"] != "BPE" or not end or model["byte_fallback"] or model["ignore_merges"] or model["continuing_subword_prefix"]
                or settings["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only BPE vocabularies over bytes with marked word ends can be used")
        library = Tokenizer.from_str(definition)
        self._normal, self._words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._latin_words = regex.compile(split).findall if (split := self._split_pattern(settings)) else None

        merges = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.merges = {(a, b): (rank, made) for rank, (a, b, made) in enumerate(merges)}
        since = {made: rank for rank, (_, _, made) in enumerate(merges)}
        if any(max(since.get(a, -1), since.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(merges)):
            raise ValueError("a merge stands before those that make its parts")
        self._size = max(ids.values()) + 1
        keys = np.array([a * self._size + b for a, b, _ in merges])
        self._rank_of_key = np.argsort(keys)
        self._keys, self._made = keys[self._rank_of_key], np.array([made for _, _, made in merges])

        # words are strings with one letter for each byte; special tokens get letters of their own
        letters = [t for t in ids if len(t) == 1]
        top = max(map(ord, letters)) + 1
        self.special = {t["content"]: chr(top + i) for i, t in enumerate(added)}
        self._special = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")" if added else "(?!)")
        self._inner, self._last = np.zeros((2, top + len(added)), dtype=np.int64)
        for letter in letters:
            self._inner[ord(letter)], self._last[ord(letter)] = ids[letter], ids[letter + end]
        self._last[top:] = [t["id"] for t in added]
        self._inside = np.zeros((top + len(added),) * 2, dtype=bool)
        for a, b in {pair for token in ids for pair in pairwise(token.removesuffix(end))}:
            self._inside[ord(a), ord(b)] = True

        names = {i: token for token, i in ids.items()} | {t["id"]: t["content"] for t in added}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def _split_pattern(settings: dict) -> str | None:
        """The split pattern of a vocabulary that lower-cases and keeps what the pattern matches."""
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        lower = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        if lower and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and steps[0]["behavior"] == "Removed":
            return steps[0]["pattern"].get("Regex")
        return None

    def words(self, piece: bytes) -> list[str]:
        """The words of the split pattern in a piece of text, with one letter for each byte."""
        text = piece.decode(errors="replace")
        if self._special.search(text):
            parts = self._special.split(text)
            return [w for part in parts if part for w in ([self.special[part]] if part in self.special else self.words(part.encode()))]
        if self._latin_words and text.isascii() and text.isprintable():
            return self._latin_words(text.lower())  # the same, without the detour through the library
        return [word for word, _ in self._words(self._normal(text))]

    def fragments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First tokens, a letter each; the fragment each belongs to; and how many letters each word has.

        Words are cut between all neighbours that stand side by side in no token.
        """
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes) - 1
        tokens = self._inner[letters]
        tokens[ends] = self._last[letters[ends]]
        cut = np.ones(len(letters), dtype=bool)
        cut[1:] = ~self._inside[letters[:-1], letters[1:]]
        cut[ends[:-1] + 1] = True
        return tokens, np.cumsum(cut), sizes

    def _ranks(self, tokens: np.ndarray, fragment: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the merges of the tokens at some places with the next ones."""
        after = np.minimum(at + 1, len(tokens) - 1)
        keys = tokens[at] * self._size + tokens[after]
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = (self._keys[place] == keys) & (fragment[at] == fragment[after]) & (after > at)
        return np.where(known, self._rank_of_key[place], _NONE)

    def merged(self, tokens: np.ndarray, fragment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of all fragments, in each the pairs of the lowest rank first, until none can be merged."""
        ranks, done = self._ranks(tokens, fragment, np.arange(len(tokens))), []
        while len(tokens):
            starts = np.flatnonzero(np.diff(fragment, prepend=-1))
            least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            open_ = least < _NONE
            done.append((tokens[~open_], fragment[~open_]))
            tokens, fragment, ranks, least = tokens[open_], fragment[open_], ranks[open_], least[open_]
            at = np.flatnonzero(ranks == least)
            number = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, number, 0))
            at = at[(number - first) % 2 == 0]  # of pairs that overlap, every other one
            tokens[at] = self._made[ranks[at]]
            rest = np.ones(len(tokens), dtype=bool)
            rest[at + 1] = False
            tokens, fragment, ranks = tokens[rest], fragment[rest], ranks[rest]
            at = at - np.arange(len(at))
            at = np.concatenate([at, at[at > 0] - 1])
            ranks[at] = self._ranks(tokens, fragment, at) if len(at) else 0
        tokens, fragment = (np.concatenate(x) for x in zip(*done)) if done else (tokens, fragment)
        order = np.argsort(fragment, kind="stable")
        return tokens[order], fragment[order]

    def merged_alone(self, tokens: list[int | None]) -> list[int]:
        """The same for one long fragment, in about linear time."""
        size, merges = len(tokens), self.merges
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(*merges[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapify(waiting)
        while waiting:
            _, made, i, first, second = heappop(waiting)
            j = after[i]
            if tokens[i] != first or j == size or tokens[j] != second:
                continue  # one of the two has been merged with another neighbour
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[i] < size:
                before[after[i]] = i
                if (pair := (made, tokens[after[i]])) in merges:
                    heappush(waiting, (*merges[pair], i, *pair))
            if before[i] >= 0 and (pair := (tokens[before[i]], made)) in merges:
                heappush(waiting, (*merges[pair], before[i], *pair))
        return [t for t in tokens if t is not None]

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        words = [self.words(piece) for piece in pieces]
        tokens, fragment, sizes = self.fragments([w for own in words for w in own])
        piece = np.repeat(np.repeat(np.arange(len(pieces)), [len(own) for own in words]), sizes)
        starts = np.flatnonzero(np.diff(fragment, prepend=0))
        long = np.repeat(np.diff(starts, append=len(tokens)) > LONG, np.diff(starts, append=len(tokens)))
        piece = piece[starts]  # of each fragment
        alone = [(f, self.merged_alone(tokens[fragment == f].tolist())) for f in np.unique(fragment[long])]
        tokens, fragment = self.merged(tokens[~long], fragment[~long])
        for f, own in alone:
            at = np.searchsorted(fragment, f)
            tokens, fragment = np.insert(tokens, at, own), np.insert(fragment, at, np.full(len(own), f))
        ends = np.cumsum(np.bincount(piece[fragment - 1], minlength=len(pieces))) * 4
        data = tokens.astype(np.int32).tobytes()
        return {p: data[a:b] for p, a, b in zip(pieces, [0, *ends[:-1].tolist()], ends.tolist())}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The tokens of each text, as 32-bit numbers."""
        rows = [text.split() for text in texts]
        distinct = set(chain.from_iterable(rows))
        if len(self._known) > REMEMBERED:
            self._known = {}
        found = self._encode_pieces(list(distinct - self._known.keys()))
        self._known.update(found)
        out = [b"".join(map(self._known.__getitem__, row)) for row in rows]
        for piece in found:
            if len(piece) > SHORT:
                del self._known[piece]
        return out


@lru_cache(4)
def _vocabulary(definition: str) -> BytePairs:
    return BytePairs(definition)


def encoded(definition: str, text: Column) -> Column:
    """The tokens of a text, as an array of their ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary, parts = _vocabulary(definition), []
        for _, data, offsets in slices(texts):
            block = data.tobytes()
            rows = vocabulary.encode([block[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
            ends = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text.cast("binary"))


def decoded(definition: str, tokens: Column) -> Column:
    """The text of an array of token ids. Null ids, and ids that the vocabulary lacks, are left out."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        names, parts = _vocabulary(definition).names, []
        for start in range(0, len(ids), 100):
            rows = ids.slice(start, 100)
            flat = rows.flatten()
            known = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(names))), False)
            words = names.take(pc.if_else(known, flat, None))
            there = words.is_valid().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())])
            ends = np.concatenate([[0], np.cumsum(there)])[ends]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.drop_null())
            parts.append(pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(tokens)


def read_definition(vocabulary_file: str | None = None) -> str:
    """The text of a vocabulary file; `word_bpe_49k.json` in TOKENIZER_DIR unless given."""
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of their ids and of the text they give."""
    definition = read_definition(vocabulary_file)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = text_batches(docs).select("doc_id", encoded(definition, F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                      F.sha2(decoded(definition, F.col("ids")), 256).alias("decoded_sha256"))
