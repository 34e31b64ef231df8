"""Corpus operators against plain versions of the same rule, on small rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from murmur.llm import (chat, decontamination, exact_dedup, language_model, mixing, near_duplicates, personal_data,
                        token_counts, url_filters)
from murmur.llm.words import word_hashes
from murmur.operators.graph import components
from murmur.session import written

WORD = r"[^\x20\x09-\x0D]+"


def _texts(n=60, seed=3):
    """Random texts with exact copies, near copies, a null, empty and one-word texts, and a very long one."""
    rng = random.Random(seed)
    words = ["the", "Of", "and", "é", "漢字", *(f"w{i}" for i in range(400))]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 5, 40, 90]))) for _ in range(n)]
    for _ in range(n // 3):
        part = rng.choice(texts).split(" ")
        part[rng.randrange(len(part))] = "changed"
        texts.append("\n ".join(part) if rng.random() < 0.3 else " ".join(part))
    return [*texts, None, "", " \t", texts[0], texts[0], "one", " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 5 else None, t, "en", f"s{i % 3}" if i % 7 else None) for i, t in enumerate(_texts())]
    rows.append(rows[1])  # a repeated row
    return written(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))


def test_exact_copies_match_a_dictionary(docs):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "").encode()).hexdigest(), []).append(r.doc_id)
    found = exact_dedup.copy_groups(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
    assert exact_dedup.first_copies(docs).count() == len(groups)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicate_classes_match_all_pairs(docs, n, percent):
    rows, sets = docs.collect(), []
    for r in rows:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {k: min((r.doc_id for r, x in zip(rows, label) if x == k and r.doc_id is not None), default=None) for k in label}
    expected = sorted((str(r.doc_id), len(s), str(least[k])) for r, s, k in zip(rows, sets, label))
    found = near_duplicates.with_classes(docs, n=n, percent=percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    assert near_duplicates.one_of_each_class(docs, n=n, percent=percent).count() == len(set(label))


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    found = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_mix_meets_targets_and_limits(docs):
    sized = written(docs.withColumn("size", mixing.word_count(docs.text)))
    rows = mixing.mixed(sized, sized).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 32
    assert mixing.mixed(sized, sized).exceptAll(mixing.mixed(sized, sized)).count() == 0


def test_language_model_keeps_rows_and_prefers_known_text(spark):
    path = f"{written(spark.createDataFrame([(i, 'a b c d e f ' * 9, i < 40) for i in range(41)] + [(41, None, False)], 'id int, text string, learn boolean'))._jdf.inputFiles()[0]}".rpartition("/")[0]
    docs = spark.read.parquet(path).withColumn("block", language_model.block_of_rows())
    rows = {r.id: r for r in language_model.scored(docs).collect()}
    assert len(rows) == 42 and rows[41].n_tokens == 1 and rows[40].n_known == 55
    assert rows[40].train_tokens == 40 * 55 and rows[40].score > rows[40].base_score


def test_language_model_matches_an_automaton_walked_word_by_word(docs):
    """A state is the longest known run of words before; failure arcs lead to shorter ones."""
    prior, learned = 2.0, F.coalesce(F.col("doc_id") % 3 > 0, F.lit(False))
    rows = docs.select("doc_id", "text", "text", learned.alias("learn")).toDF("doc_id", "copy", "text", "learn")
    rows = written(rows).withColumn("block", language_model.block_of_rows())
    found = language_model.scored(rows, prior).collect()
    texts = [(re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), r["copy"] or "")), r.learn) for r in rows.collect()]
    arcs, visits = Counter(), Counter()
    for words, learn in texts:
        line = ["", *words, ""]
        for i in range(1, len(line)) if learn else ():
            for k in range(min(i, language_model.ORDER - 1) + 1):
                arcs[(*line[i - k:i], line[i])] += 1
                visits[tuple(line[i - k:i])] += 1
    known = sum(len(arc) == 1 for arc in arcs)

    def score(words):
        state, total = ("",), 0.0
        for word in [*words, ""]:
            while state not in visits:
                state = state[1:]
            at, weight = state, 1.0
            while at and (*at, word) not in arcs:  # failure arcs
                weight *= prior / (visits[at] + prior)
                at = at[1:]
            total += math.log10(weight * arc(at, word))
            state = (*state, word)[1 - language_model.ORDER:]
        return total

    def arc(at, word):
        if not at:
            return (arcs[(word,)] + 1) / (visits[()] + known + 1)
        return (arcs[(*at, word)] + prior * arc(at[1:], word)) / (visits[at] + prior)

    expected = sorted(round(score(words), 4) for words, _ in texts)
    assert language_model.ORDER >= 3 and sorted(r.score for r in found) == pytest.approx(expected, abs=1e-3)


def test_url_rules_longest_wins(spark):
    urls = {None: (None, "allow"), "no scheme": (None, "allow"), "http://A.com": (None, "allow"), "http://a.com/x": ("com/", "allow"),
            "http://m.example.com/en/1?q": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
            "https://x.net/fr/#t": ("net/fr/", "block"), "https://xnet/fr/": (None, "allow")}
    rules = spark.createDataFrame(list(url_filters.DEFAULT_RULES), "host string, path string, verdict string")
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: (r.rule, r.verdict) for r in url_filters.judged_urls(pages, rules).collect()} == urls
    assert url_filters.judged_urls(pages.limit(0), rules.limit(0)).count() == 0


@given(st.text(alphabet="<>[]/\\|sINTendartx{}% ", max_size=40), st.text(max_size=20))
def test_chat_texts_come_back(first, second):
    turns = [{"role": "user", "text": first}, {"role": "assistant", "text": second}]
    text, marked = chat.compile_template(chat.TEMPLATE)(turns=turns)
    assert chat.read_turns(text) == [("user", first), ("assistant", second)]
    assert [chat.unescape(text[a:b]) for a, b in marked] == [second]
    assert not any(c in chat.escape(first) for c in chat.CONTROLS)


def test_templates_fold_constants_and_name_nothing_else():
    assert len(chat.parse("a{% if 'x' == 'x' %}{{ 'b' ~ 'c' }}{% else %}d{% endif %}")) == 2
    for bad in ("{{ x.__class__() }}", "{% import os %}", "{{ x | upper }}", "{% if a %}"):
        with pytest.raises(ValueError):
            chat.parse(bad)


def test_token_counts_match_one_word_at_a_time(docs):
    pieces = token_counts.Pieces([p.encode() for p in (" the", " ", "w", "1", "12", " w", " w1", "ch", "ang", "ed", "é")])
    rows = docs.withColumn("n", token_counts.token_count(pieces, docs.text)).collect()
    for r in rows:
        gaps = re.sub(WORD, "x", r.text or "").replace(" x", "x").split("x")  # a space before a word is part of it
        assert r.n == sum(pieces.count(b" " + w.encode()) for w in re.findall(WORD, r.text or "")) + sum(pieces.count(g.encode()) for g in gaps if g)


def test_white_space_has_tokens_of_its_own(spark):
    pieces = token_counts.Pieces([p.encode() for p in (" a", " ", "    ", "\n", "b")])
    texts = {"a": 1, "a a": 2, "a\na": 3, "a\n    a": 2 + 1 + 3, "a     a": 2 + 1, "\ta": 2, " a": 1, "a ": 2, "   ": 3, "\n\n": 2, "": 0, None: 0, "a\n b": 1 + 1 + 2}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.n for r in rows.withColumn("n", token_counts.token_count(pieces, rows.text)).collect()} == texts


def test_personal_data_spreads_to_repeated_mentions_only():
    """All numbers and addresses here are made up."""
    text = "call +1 (988) 555-2485 now, or 988 555 2485; order 7345123; pay 4111 1111 1111 1111 from 10.0.0.1, ann.82@mail.example.com"
    base, spans = personal_data.all_spans(text, {})
    assert [text[s.start:s.end] for s in base] == ["+1 (988) 555-2485", "4111 1111 1111 1111", "10.0.0.1", "ann.82@mail.example.com"]
    assert [text[s.start:s.end] for s in spans if s not in base] == ["988 555 2485"]
    assert personal_data.all_spans("1" * 200_000 + "@" + "a" * 200_000, {})[0] == []


@pytest.mark.parametrize("repeats", [1, 2, 5, 20])
def test_personal_data_spreads_to_every_repeat(repeats):
    """The numbers here are made up."""
    bare = ["then 988 555 2485 again"] * repeats
    for text in (" ".join(["call +1 (988) 555-2485", *bare]), " ".join([*bare, "call +1 (988) 555-2485"])):
        spans = personal_data.all_spans(text, {})[1]
        assert len(spans) == repeats + 1 and {s.kind for s in spans} == {personal_data.KINDS.index("phone")}


def test_personal_data_finds_local_numbers_and_plain_names(spark):
    """All numbers and addresses here are made up."""
    texts = ["call +1 (988) 555-2485 or just 555-2485, not 555-2486", "+44 20 7946 0958, here 020 7946 0958",
             "johnsmith@mail.example.com: ask JohnSmith, or bo; bo@mail.example.com", "for more info: info@mail.example.com",
             *["more info in the hall"] * 20]
    docs = written(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = {}
    for r in personal_data.personal_data(docs).where("doc_id < 5").collect():
        spans = [span.split(":") for span in r.found.spans.split(",") if span]
        found[r.doc_id] = [(kind, r.text[int(a):int(b)]) for kind, a, b in spans]
    assert found == {
        0: [("phone", "+1 (988) 555-2485"), ("phone", "555-2485")], 1: [("phone", "+44 20 7946 0958"), ("phone", "020 7946 0958")],
        2: [("email", "johnsmith@mail.example.com"), ("email", "JohnSmith"), ("email", "bo"), ("email", "bo@mail.example.com")],
        3: [("email", "info@mail.example.com")], 4: []}


def test_benchmark_passages_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    item = [f"q{rng.randrange(10**6)}" for _ in range(40)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(0, "x " * 50 + " ".join(item) + " y"), (1, "a b " + " ".join(changed)), (2, " ".join(reversed(item))), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id bigint, text string")
    found = {r.doc_id: [o["item"] for o in r.overlaps] for r in decontamination.with_overlaps(docs, items).collect()}
    assert found == {0: [7], 1: [7], 2: [], 3: [], 4: []}


def test_any_three_of_thirteen_words_may_be_replaced(spark):
    item = [f"q{i}" for i in range(13)]
    texts = [" ".join(["before", *(f"r{i}" if i in replaced else w for i, w in enumerate(item)), "after"])
             for replaced in itertools.combinations(range(13), 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.with_overlaps(docs, spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")).collect()
    assert len(found) == 286 and [r.doc_id for r in found if [o["n_equal"] for o in r.overlaps] != [10]] == []


@pytest.mark.parametrize("length", range(1, 13))
def test_short_items_are_found_under_every_allowed_replacement(length):
    """Against the rule itself: three quarters of the item's words agree."""
    item = [f"q{i}" for i in range(length)]
    texts = [" ".join(["before", *(f"r{i}" if i in replaced else w for i, w in enumerate(item)), "after"])
             for n in range(length + 1) for replaced in itertools.combinations(range(length), n) if n < 5]
    index = decontamination.SeedIndex(pa.array([" ".join(item).encode(), b"other words here"], pa.large_binary()), 13, 0.75)
    for text in texts:
        equal = sum(w in text.split() for w in item)
        found = index.overlaps(*word_hashes(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0, len(text)])))
        assert found == ({0: [(0, 1, length, equal)]} if equal >= 0.75 * length else {}), text


def test_texts_that_repeat_themselves_are_matched_in_time():
    """Every alignment of 500 with 20,000 repeats is one passage; the pairs of their words are never listed."""
    for words in (["same"], ["one", "two"], ["a", "b", "c"]):
        text, item = (" ".join((words * n)[:n]).encode() for n in (20_000, 500))
        index = decontamination.SeedIndex(pa.array([item], pa.large_binary()), 13, 0.75)
        assert sum(len(at) for at, _ in index._hits(*word_hashes(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])))) < 400_000
        found = index.overlaps(*word_hashes(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])))
        assert max(n for _, _, n, _ in found[0]) == 500 and len(found[0]) == sum(shift % len(words) == 0 for shift in range(13 - 500, 20_000 - 13 + 1))


CLASHING = ("size", "kept", "overlaps", "words", "shard", "target", "taken", "row", "content", "part", "highest", "set", "n", "id", "copy")


@pytest.mark.parametrize("rows", [0, 40])
def test_steps_keep_other_columns_whatever_their_names_and_take_empty_tables(spark, scratch_dir, rows):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "house", "stands", "near", "a", "river", "and", "trees"], k=60)) for _ in range(rows)]
    docs = [(i, t, "en", f"s{i % 2}", len(t), *(f"{c}{i}" for c in CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in CLASHING)
    docs = written(spark.createDataFrame(docs, schema))
    spark.createDataFrame([(i, 1, 0) for i in range(rows)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, scratch_dir)
        assert out.columns == docs.columns, name
        assert sorted(out.collect()) == sorted(docs.collect()), name
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()
    assert all(r["size"] == f"size{r.doc_id}" and r.target == f"target{r.doc_id}" for r in mix) and bool(mix) == bool(rows)
