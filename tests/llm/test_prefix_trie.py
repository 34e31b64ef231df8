"""The prefix trie against one built turn by turn, on conversations made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from murmur.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, size string"


def _plain(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("stretch", [2, 1 << 16])
def test_nodes_match_a_plain_trie(spark, monkeypatch, stretch):
    """Conversations of 0 to 40 turns that share beginnings, one of them very often; the short stretch splits them."""
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    rng = random.Random(4)
    common = [(rng.choice(["user", "", "assistant"]), rng.choice(["", "é", "yes", "well then"])) for _ in range(40)]
    conversations = {}
    for c in range(-20, 100):
        turns = common[:rng.choice([0, 3, 4, 5, 8, 9, 40])] + [("user", rng.choice("ab")) for _ in range(rng.randrange(3))]
        conversations[c * 1000] = turns if c % 3 else common[:8]
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], SCHEMA)
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    assert sorted(map(tuple, found.collect())) == _plain(conversations)


def test_no_turns_and_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(nothing).count() == 0
    alone = prefix_trie.prefix_trie(nothing, spark.createDataFrame([(7,), (7,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 1, 0, 1, 0)]
