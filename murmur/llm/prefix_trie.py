"""The trie of conversation prefixes, for sharing the work on common first turns.

Turns are hashed in blocks of a fixed number. Conversations are first grouped by all their earlier
blocks and the next one, so those that run alike for many turns are one row from then on. Only where
several different blocks follow the same earlier ones are the turn boundaries inside them compared,
to find where those siblings part.

A node is a distinct sequence of the first turns (role and text) of some conversations, its members;
the root has no turns and all conversations. Its name is the smallest conversation among its members
with its depth. That conversation is also the smallest of all nodes further down its own path, so it
owns a chain of nodes. What is summed over a node's subtree is therefore the sum over its members'
chains, less what the node's own chain holds above it. No step goes through the trie level by level.

Turns stand in the order of `turn`, nulls first, then of role and of a digest of the text. A null role
or text counts as an empty one; rows without a conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import written
from murmur.streaming.publish import slice_positions

#: Turns in a block.
BLOCK = 4
#: Long conversations are added up in stretches of this many blocks or turns.
STRETCH = 1 << 16
#: Conversation ids are joined to text by ranges of this width before they are hashed.
_RANGE = 4096
_NO_IDS = hashlib.sha256(b"").hexdigest()


def _hashed(*parts: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _with_earlier(rows: DataFrame, place: str, sources: dict[str, str], xor: bool = False) -> DataFrame:
    """`rows` with totals (new column: summed column) over the rows of the same conversation at earlier places.

    A conversation is cut into stretches, so that one with very many turns is spread over tasks.
    """
    add = F.bit_xor if xor else F.sum
    rows = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH))
    inside = Window.partitionBy("conv_id", "stretch").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("conv_id", "stretch").agg(*(add(source).alias(new) for new, source in sources.items()))
    stretches = stretches.select("conv_id", "stretch", *(add(new).over(earlier).alias(f"_{new}") for new in sources)).where("stretch > 0")
    rows = rows.withColumns({new: add(source).over(inside) for new, source in sources.items()})
    rows = rows.join(stretches, ["conv_id", "stretch"], "left")
    zero = F.lit(0).cast("bigint")
    for new in sources:
        own, before = F.coalesce(new, zero), F.coalesce(f"_{new}", zero)
        rows = rows.withColumn(new, own.bitwiseXOR(before) if xor else own + before)
    return rows.drop("stretch", *(f"_{new}" for new in sources))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each block of a conversation: its turns, and the ids of the nodes before it and after each turn."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    content = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)).alias("content")
    narrow = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), content, F.length(text).alias("size"))
    placed = slice_positions(narrow, keys=("conv_id",), order=("turn", "role", "content"))
    blocks = placed.groupBy("conv_id", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "content", "size"))).alias("turns"))
    blocks = blocks.withColumn("own", _hashed(F.col("block"), F.col("turns.content"))).select("*", "own.*")
    blocks = _with_earlier(blocks, "block", {"before_a": "a", "before_b": "b"}, xor=True)
    before = F.struct(F.col("before_a").alias("a"), F.col("before_b").alias("b"))
    after = F.struct(F.col("before_a").bitwiseXOR(F.col("a")).alias("a"), F.col("before_b").bitwiseXOR(F.col("b")).alias("b"))
    first = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda n: F.when(n == BLOCK, after).otherwise(
        _hashed(before, F.slice("turns.content", 1, n))))
    return blocks.select("conv_id", "block", before.alias("before"), first.alias("ids"), F.col("turns.size").alias("sizes"))


def _by_node(blocks: DataFrame, sums: list[str], least: list[str]) -> DataFrame:
    """Every node but the root, with sums and minima of columns of `blocks` over the conversations that pass it."""
    totals = [F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in least]
    alike = blocks.groupBy("before", "block", "ids", "sizes").agg(*totals)
    siblings = alike.groupBy("before").agg((F.count("*") > 1).alias("divided"))
    turn = F.col("i")
    nodes = alike.join(siblings, "before").select("*", F.posexplode("ids").alias("i", "id")).select(
        "id", F.when(turn == 0, F.col("before")).otherwise(F.get("ids", turn - 1)).alias("parent"),
        (F.col("block") * BLOCK + turn + 1).alias("depth"), F.get("sizes", turn).alias("size"), "divided", *sums, *least)
    merged = nodes.where("divided").groupBy("id", "parent", "depth", "size").agg(*totals)
    return nodes.where("not divided").drop("divided").unionByName(merged)


def _ids_hashed(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 digest of the ids of the conversations that end there, ascending, joined by commas.

    The ids pass by in order, range by range, so a node where very many conversations end fills no memory.
    """
    texts = ends.groupBy("id", F.floor(F.col("conv_id") / _RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    ordered = texts.select("id.*", "range", "text").repartition("a", "b").sortWithinPartitions("a", "b", "range")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch[name].to_pylist() for name in ("a", "b", "text"))):
                if (a, b) == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(text.encode())
            yield table(done)
        yield table([(*node, state.hexdigest())] if node else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["a", "b", "ends_sha256"])

    found = ordered.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("id"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over `turns` (columns conv_id, turn, role, text).

    `conversations` (column conv_id) may name conversations without turns, which belong to the root only.
    The result has a row for each node: conv_id and depth, which name it, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes in the subtree, the node included),
    saved_tokens (characters of last turns in the subtree that members share with a smaller member) and
    ends_sha256 (digest of the ids of the members that end here). Without any conversation it is empty.
    """
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    blocks = written(_blocks(turns))
    everyone = turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    last = blocks.groupBy("conv_id").agg(F.max_by(F.element_at("ids", -1), "block").alias("id"))
    ends = written(everyone.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "left")
                   .select("conv_id", F.coalesce("id", root).alias("id")))
    top = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("id"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
        F.lit(0).cast("bigint").alias("depth"), F.lit(0).alias("size"), "n_convs", "conv_id")
    members = _by_node(blocks.withColumn("n_convs", F.lit(1).cast("bigint")), ["n_convs"], ["conv_id"])
    nodes = written(members.unionByName(top))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "id", "left").withColumns({
        "saved": (F.col("n_convs") - 1) * F.col("size"), "leaf": F.col("n_children").isNull().cast("bigint")}))
    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    below = _by_node(blocks.join(chains, "conv_id"), ["saved_tokens", "n_leaves"], []).select("id", "saved_tokens", "n_leaves")
    below = below.union(nodes.agg(F.sum("saved"), F.sum("leaf")).select(root, "*"))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (_with_earlier(nodes, "depth", {"above": "saved"}).join(below, "id").join(parents, "parent", "left")
            .join(_ids_hashed(ends), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"),
                    "n_leaves", (F.col("saved_tokens") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")))
