"""Near duplicates: a Jaccard join of word n-grams with adaptive multi-match prefixes.

A document is the set of its distinct word n-grams; with fewer words, the whole sequence is its only
member, and without words it is empty and linked with nothing. Two documents link when their sets
overlap by `percent` of their union or more, and linked documents form a class.

1. The n-grams of all texts are counted, in buckets by hash, over different sets. Only those in two
   sets or more can link anything, so only they go on.
2. Members stand in one order for all sets, the rarest first. Of two sets that link, the beginnings
   of a set size that follows from `percent` share a member (and, when both are lengthened by k
   members, k more). Sets whose shortest beginnings share a member go to one group.
3. In a group, a set takes a longer beginning the more candidates it would otherwise meet, and a pair
   is verified in full only when it shares as many members as the shorter of both beginnings asks
   for. Once two classes of sets are joined, other pairs between them are not looked at. A large group
   is cut into blocks, and each pair of blocks is a task of its own.

Equal sets are handled as one throughout, so copies cost nothing beyond their own rows. Classes are
named by their smallest id. Rows with equal ids are judged each by its own text; null ids are never
the smallest while there is another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.words import mix, ngram_hashes, slices, word_hashes
from murmur.llm.work import bit_array, from_planes, has_bits, planes, text_batches
from murmur.operators.graph import components
from murmur.session import written

#: Members in one block of a group; a task holds two blocks.
BLOCK_MEMBERS = 2_000_000
MOST_MATCHES = 8
FILTER_BITS = 1 << 26
_SETS = "set bigint, n int, members array<bigint>, counts array<int>"


def slice_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each row: the row and the hash of each, by row; and a digest for each row's set."""
    words, first = word_hashes(data, offsets)
    sizes = np.diff(first)
    rows, grams = [], []
    for k in range(1, n + 1):
        hashes = ngram_hashes(words, k)
        if k < n:
            short = np.flatnonzero(sizes == k)
            rows.append(short)
            grams.append(mix(hashes[first[short]] + np.uint64(k)))
        elif len(hashes):
            row = np.repeat(np.arange(len(sizes)), sizes)[:len(hashes)]
            inside = np.arange(len(hashes)) + n <= first[row + 1]
            rows.append(row[inside])
            grams.append(hashes[inside])
    row, gram = np.concatenate(rows), np.concatenate(grams)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    row, gram = row[new], gram[new]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(gram))])
    ends = np.searchsorted(row, np.arange(len(sizes) + 1))
    digest = mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64))
    return row, gram, digest


def _set_of(text: Column, n: int, held: np.ndarray | None = None) -> Column:
    """Size and digest of the set of a text, and whether the filter `held` (if given) holds the digest."""
    @F.arrow_udf("struct<n: bigint, set: bigint, held: boolean>")
    def describe(texts: pa.Array) -> pa.Array:
        count, digests = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for start, data, offsets in slices(texts):
            row, _, digest = slice_sets(data, offsets, n)
            count[start:start + len(digest)] = np.bincount(row, minlength=len(digest))
            digests[start:start + len(digest)] = digest.view(np.int64)
        inside = np.zeros(len(texts), dtype=bool) if held is None else (count > 0) & has_bits(held, np.mod(digests, FILTER_BITS))
        return pa.StructArray.from_arrays([pa.array(count), pa.array(digests), pa.array(inside)], ["n", "set", "held"])

    return describe(text.cast("binary"))


def _in_several(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], eighth: int) -> pa.Table:
    """The members of two sets or more, out of those whose last three bits are `eighth`."""
    chosen = [(part, part[0] & np.uint64(7) == eighth) for part in parts]
    member, owner, size = (np.concatenate([part[i][which] for part, which in chosen]) for i in range(3))
    order = np.argsort(member, kind="stable")
    again = member[order][1:] == member[order][:-1]
    order = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])] if len(order) else order
    order = order[np.lexsort((owner[order], member[order]))]
    member, owner, size = member[order], owner[order], size[order]
    new = np.ones(len(member), dtype=bool)
    new[1:] = (member[1:] != member[:-1]) | (owner[1:] != owner[:-1])  # copies have the same set
    member, owner, size = member[new], owner[new], size[new]
    _, which, times = np.unique(member, return_inverse=True, return_counts=True)
    sets = times[which]
    several = sets > 1
    return pa.table({"set": owner[several], "n": size[several].astype(np.int32), "member": member[several].view(np.int64),
                     "count": sets[several].astype(np.int32)})


def _shared_members(texts: DataFrame, n: int, buckets: int) -> DataFrame:
    """Members that occur in two sets or more: columns set, n (its size), member and count (of sets)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                row, gram, digest = slice_sets(data, offsets, n)
                size = np.bincount(row, minlength=len(digest)).astype(np.uint32)
                order = np.argsort(gram, kind="stable")
                row, gram = row[order], gram[order]
                ends = np.searchsorted(gram, np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], dtype=np.uint64))
                out = []
                for bucket, (a, b) in enumerate(zip([0, *ends], [*ends, len(gram)])):
                    if a < b:
                        own, which = np.unique(row[a:b], return_inverse=True)
                        out.append((bucket, planes(gram[a:b]), planes(which.astype(np.uint32)),
                                    digest[own].tobytes(), planes(size[own])))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])],
                        names=["bucket", "members", "owners", "sets", "sizes"])

    def count(table: pa.Table) -> pa.Table:
        parts = []
        for row in range(len(table)):
            owners = from_planes(table["owners"][row], np.uint32)
            parts.append((from_planes(table["members"][row], np.uint64),
                          np.frombuffer(table["sets"][row].as_buffer(), dtype=np.int64)[owners],
                          from_planes(table["sizes"][row], np.uint32)[owners]))
        # an eighth of the members at a time, which keeps the task small
        return pa.concat_tables([_in_several(parts, eighth) for eighth in range(8)])

    return (texts.mapInArrow(deal, "bucket int, members binary, owners binary, sets binary, sizes binary")
            .groupBy("bucket").applyInArrow(count, "set bigint, n int, member bigint, count int"))


def _least_overlap(n: Column, percent: int) -> Column:
    """Members that a set shares at least with any set it links with."""
    return F.ceil(n * percent / 100).cast("int")


def _starts(n: int, counts: np.ndarray, percent: int) -> tuple[int, int]:
    """How many shared members a set's beginning has, and how many matches it asks for."""
    least = -(-n * percent // 100)
    alone = n - len(counts)  # members of no other set come first in the order
    met = int(counts[:max(0, n - least + 1 - alone)].sum())
    matches = min(1 + (met // 64).bit_length(), MOST_MATCHES, least)
    return max(0, n - least + matches - alone), matches


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """A forest of links between the sets of one group or pair of blocks: each set and one before it."""
    ids, n = table["set"].to_numpy(), table["n"].to_numpy().astype(np.int64)
    side, pair = table["block"].to_numpy(), table["first"][0].as_py() != table["second"][0].as_py()
    members = [np.asarray(x.values.to_numpy()) for x in table["members"]]
    starts = [_starts(int(size), np.asarray(c.values.to_numpy()), percent) for size, c in zip(n, table["counts"])]
    matches = np.array([m for _, m in starts])
    start_of = np.concatenate([m[:k] for m, (k, _) in zip(members, starts)])
    owner = np.repeat(np.arange(len(ids)), [k for k, _ in starts])
    order = np.argsort(start_of, kind="stable")
    ranked, owner = start_of[order], owner[order]
    ordered = [np.sort(m) for m in members]
    label = np.arange(len(ids))
    links = []
    for i, (k, _) in enumerate(starts):
        low = np.searchsorted(ranked, members[i][:k], side="left")
        high = np.searchsorted(ranked, members[i][:k], side="right")
        met, times = np.unique(np.concatenate([owner[a:b] for a, b in zip(low, high)] or [owner[:0]]), return_counts=True)
        good = ((met < i) & (times >= np.minimum(matches[met], matches[i]))
                & (100 * np.minimum(n[met], n[i]) >= percent * np.maximum(n[met], n[i])))
        if pair:
            good &= side[met] != side[i]
        left = met[good][np.argsort(-times[good], kind="stable")]
        while len(left := left[label[left] != label[i]]):
            j, left = left[0], left[1:]
            overlap = len(np.intersect1d(ordered[i], ordered[j], assume_unique=True))
            if 100 * overlap >= percent * (n[i] + n[j] - overlap):
                links.append((ids[i], ids[j]))
                label[label == label[i]] = label[j]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def set_links(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links a, b between different sets; every class of sets is connected by them. `texts` has one binary column."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member = F.struct("count", "member")
    sets = (_shared_members(texts, n, 2 * partitions).groupBy("set", "n").agg(F.sort_array(F.collect_list(member)).alias("m"))
            .where(F.size("m") >= _least_overlap(F.col("n"), percent))
            .select("set", "n", F.col("m.member").alias("members"), F.col("m.count").alias("counts")))
    sets = written(sets)
    start = F.col("n") - _least_overlap(F.col("n"), percent) + 1 - (F.col("n") - F.size("members"))
    begins = written(sets.select("set", F.explode(F.slice("members", F.lit(1), start)).alias("member")))
    hubs = written(begins.groupBy("member").agg(F.min("set").alias("hub"), F.count("*").alias("k")).where("k > 1").drop("k"))
    groups = components(begins.join(hubs, "member").select(F.col("set").alias("a"), F.col("hub").alias("b")))
    groups = written(groups.select(F.col("id").alias("set"), F.col("component").alias("group")))
    sized = written(sets.join(groups, "set"))
    blocks = sized.groupBy("group").agg(F.ceil(F.sum(F.size("members")) / BLOCK_MEMBERS).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (sized.join(written(blocks), "group").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
             .withColumn("other", other).withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
             .drop("other", "blocks"))
    return written(dealt.groupBy("group", "first", "second").applyInArrow(lambda t: _linked(t, percent), "a bigint, b bigint"))


def _classes(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Id, n and set of every row; and by set its component, the rows and the smallest id of that."""
    docs = text_batches(docs)
    described = written(docs.select(F.col(id_col), _set_of(F.col(text_col), n).alias("s")).select(id_col, "s.n", "s.set"))
    classes = written(components(set_links(docs.select(F.col(text_col).cast("binary")), n, percent)).withColumnRenamed("id", "set"))
    sets = described.where("n > 0").groupBy("set").agg(F.min(id_col).alias("least"), F.count("*").alias("rows"))
    named = written(sets.join(classes, "set", "left").withColumn("component", F.coalesce("component", "set")))
    whole = written(named.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("rows").alias("rows")))
    return described, written(named.drop("least", "rows").join(whole, "component"))


def with_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Columns id, n_shingles, component (a number for each class; null for an empty set) and component_id (its smallest id)."""
    described, names = _classes(docs, id_col, text_col, n, percent)
    return (described.join(names, "set", "left")
            .select(id_col, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).alias("component"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id")))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` that stay when one of each class does, the one with the smallest id.

    Most texts are alone in their class. A Bloom filter of fixed size over the other sets lets those
    through where they are read; only what it holds is joined and compared.
    """
    _, names = _classes(docs, id_col, text_col, n, percent)
    crowded = written(names.where("rows > 1").select(F.col("set").alias("_set"), F.col("component").alias("_component"),
                                                     F.col("component_id").alias("_least")))
    bits = bit_array(crowded.select(F.pmod("_set", F.lit(FILTER_BITS)).alias("at")), FILTER_BITS)
    described = docs.withColumn("_s", _set_of(F.col(text_col), n, bits))
    met = described.where("_s.held").join(crowded, F.col("_s.set") == F.col("_set"), "left")
    alone = met.where("_component is null")
    stay = met.where(F.col("_component").isNotNull() & F.col(id_col).eqNullSafe(F.col("_least"))).dropDuplicates(["_component"])
    return described.where("not _s.held").select(docs.columns).union(alone.select(docs.columns)).union(stay.select(docs.columns))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word sequences overlap by 85% or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_classes(docs, n=4, percent=85).select("doc_id", "n_shingles", "component_id")
