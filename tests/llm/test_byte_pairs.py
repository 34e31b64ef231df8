"""Byte-pair encoding against the `tokenizers` library. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm import byte_pairs

DEFINITION = byte_pairs.read_definition()
LIBRARY, OURS = Tokenizer.from_str(DEFINITION), byte_pairs.BytePairs(DEFINITION)
PARTS = ["the ", "Don't", "'S", "ll", "''", "é", "é", "İ", "Σ", "漢字", "🙂", "12", "3 ", "\n", "\t", "\x1c", "\x00", "\xa0", "...", "<|endoftext|>", "<|start", "of"]


@settings(max_examples=400)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=30)))
def test_tokens_are_those_of_the_library(text):
    assert np.frombuffer(OURS.encode([text.encode()])[0], dtype=np.int32).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_words_are_cut_only_where_no_token_crosses():
    def cut(word):
        return OURS.fragments([word])[1][-1]

    assert cut("house") == 1 and cut("xqjzvv" * 5) > 5 and OURS.fragments(["a", "bc"])[1].tolist() == [1, 2, 2]


@given(st.text(alphabet="aheotnrs", min_size=1, max_size=80))
def test_merging_together_and_alone_agree(word):
    tokens, _, _ = OURS.fragments([word])
    together, _ = OURS.merged(tokens, np.ones(len(tokens), dtype=np.int64))
    assert together.tolist() == OURS.merged_alone(tokens.tolist())


def test_columns_take_nulls_and_very_long_words(spark):
    texts = [None, "", "  \n", "A house, a HOUSE.", "ab" * 60_000, "heat" + "theatres" * 2_000 + "漢字", "x " * 40_000, "A house, a HOUSE."]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    ids = df.withColumn("ids", byte_pairs.encoded(DEFINITION, F.col("text")))
    for r in ids.withColumn("back", byte_pairs.decoded(DEFINITION, F.col("ids"))).collect():
        expected = LIBRARY.encode(texts[r.i] or "", add_special_tokens=False).ids
        assert r.ids == expected and r.back == LIBRARY.decode(expected, skip_special_tokens=False)
    odd = spark.createDataFrame([([5, None, -1, 10**6, 6],), (None,), ([],)], "ids array<int>")
    found = [r[0] for r in odd.select(byte_pairs.decoded(DEFINITION, F.col("ids"))).collect()]
    assert found == [LIBRARY.decode([5, 6]), "", ""]


def test_other_kinds_of_vocabulary_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            byte_pairs.BytePairs(file.read())
