"""Exact Jaccard join of texts on five-word shingles, with a token-group matrix.

Similar documents are put into groups, the tokens (shingle hashes) of a group's documents form its
union, and a document is compared with a group's members only if it shares enough of the union.

1. Equal sets are one node. A node can only have a partner if enough of its tokens occur in
   another set, which a first look at its smallest hashes decides for most documents.
2. For the others, the tokens that occur elsewhere are ordered from rare to frequent. Two similar
   sets must share one of the first few, so frequent passages don't bring documents together.
3. Every node is compared with one leader per such token, the node that shares most. This joins
   large groups of near copies at a cost that grows with their size, not with its square.
4. What is left are links between different components. Components, and single nodes by their
   rarest token, are the groups of the matrix (token, group); a node opens the groups that it
   finds there and that hold at least three quarters of its tokens.

For sets larger than ``LOOK`` tokens, steps 1 and 2 look at the ``LOOK`` smallest hashes. Similar
sets share fewer than the required number of them with a chance under one in a billion.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.session import work_path

WORDS = 5
FIRST_LOOK, LOOK = 48, 256
GROUP, QUERIES = 512, 2048
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class _WordHashes(dict):
    """Hashes of frequent words. Hashing is cheap, so a small table is enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of 64-bit hashes of a text's five-word shingles, A-Z in lower case.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return np.zeros(0, np.int64)
    mixed = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * _MIX
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed.view(np.int64))


def similar(shared: np.ndarray | int, one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of these sizes are at least 75 % alike."""
    return 100 * shared >= 75 * (one + other - shared)


@functools.cache
def least_shared(look: int) -> int:
    """Of the ``look`` smallest hashes of two similar sets' union, the number that both have, but for a
    chance of 1e-9."""
    chance, count = 0.0, 0
    while True:
        chance += math.comb(look, count) * 0.75**count * 0.25 ** (look - count)
        if chance > 1e-9:
            return count
        count += 1


def _needed(size: Column, look: int) -> Column:
    """How many of a set's tokens, among its ``look`` smallest, a similar set must have too."""
    return F.least(F.ceil(0.75 * size), F.lit(least_shared(look))).cast("int")


def _set_batches(look: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describes each text's set; with a column ``wanted``, only the first where it names the set."""
    last = None
    for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, len(whole), 1000)):
        wanted = batch["wanted"].to_pylist() if "wanted" in batch.schema.names else [None] * len(batch)
        rows: list[tuple] = []
        for doc_id, text, name in zip(batch["doc_id"].to_pylist(), batch["text"], wanted):
            tokens = shingles(text.as_py())
            key = xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None
            if name is None or name == key != last:
                last = name
                rows.append((doc_id, len(tokens), key, tokens[:look]))
        doc_ids, sizes, keys, tokens = zip(*rows) if rows else ((), (), (), ())
        offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
        values = np.concatenate(tokens) if rows else np.zeros(0, np.int64)
        yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                              ["doc_id", "size", "set_key", "tokens"])
    _word_hashes.clear()  # the worker lives on and needs its memory for other stages


_SET_SCHEMA = "doc_id long, size long, set_key binary, tokens array<long>"


def _shared_tokens(sets: DataFrame, look: int) -> DataFrame:
    """``node, size, rare``: of nodes that share enough tokens, those tokens, rare first, cut to the
    ones among which a similar set must have one; ``share`` is the shared part of all tokens."""
    tokens = sets.select("node", "size", F.explode(F.slice("tokens", 1, look)).alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    found = tokens.join(common, "token").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("found"))
    needed, count = _needed(F.col("size"), look), F.size("found")
    return found.where(count >= needed).select(
        "node", "size", (count / F.least(F.col("size"), F.lit(look))).alias("share"),
        F.slice("found.token", 1, count - needed + 1).alias("rare"))


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, other in zip(batch["tokens"], batch["other_tokens"]):
            one, other = one.values.to_numpy(), other.values.to_numpy()
            shared = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(bool(similar(shared, len(one), len(other))))
        yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def open_group(members: pa.Table, queries: pa.Table) -> pa.Table:
    """Links between queries and a group's members, without those that earlier links already imply."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    if not len(members) or not len(queries):
        return schema.empty_table()
    ids, lists = members["node"].to_numpy(), members["tokens"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    tokens, owners = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    links = []
    for node, own in zip(queries["node"].to_pylist(), queries["own"]):
        own = own.values.to_numpy()
        first, last = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        held = last - first
        if 4 * np.count_nonzero(held) < 3 * len(own):  # of the group's union
            continue
        ends = np.cumsum(held)
        places = np.arange(ends[-1]) + np.repeat(first - ends + held, held)
        shared = np.bincount(owners[places], minlength=len(ids))
        for member in ids[similar(shared, len(own), sizes)].tolist():
            if root(node) != root(member):
                parent[root(node)] = root(member)
                links.append((node, member))
    return pa.Table.from_arrays([pa.array([pair[i] for pair in links], pa.int64()) for i in (0, 1)], schema=schema)


def _across_groups(rare: DataFrame, sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Links between components, and between nodes that have none yet."""
    spark = rare.sparkSession
    sizes = linked.groupBy("component").agg(F.count("*").alias("members"))
    nodes = rare.select("node", F.array_min("rare").alias("least")).join(
        linked.join(sizes, "component"), "node", "left").select(
        "node", F.coalesce("members", F.lit(1)).alias("members"), F.coalesce("component", "node").alias("component"),
        F.coalesce("component", "least").alias("name"))
    held = nodes.groupBy("name", (F.col("members") == 1).alias("single")).agg(F.count("*").alias("held"))
    path = work_path(spark, "similar-groups")
    nodes.withColumn("single", F.col("members") == 1).join(held, ["name", "single"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.ceil(F.col("held") / GROUP))).withColumn(
        "group", F.xxhash64("name", "single", "part")).select(
        "node", "members", "component", "single", "group").write.parquet(path)
    nodes = spark.read.parquet(path)
    tokens = rare.select("node", F.explode("rare").alias("token")).join(nodes, "node")
    # The token-group matrix. Of two components, the smaller one's nodes are the queries.
    matrix = tokens.select("token", F.col("group").alias("other"), F.col("single").alias("of_single"),
                           F.when(~F.col("single"), F.struct("members", "component")).alias("rank")).distinct()
    opened = tokens.join(matrix, "token").where(
        F.when(F.col("of_single"), F.col("single")).otherwise(F.struct("members", "component") < F.col("rank"))
    ).select("node", F.col("other").alias("group")).distinct()
    path = work_path(spark, "opened-groups")
    opened.write.parquet(path)
    opened = spark.read.parquet(path)
    turns = opened.groupBy("group").agg(F.ceil(F.count("*") / QUERIES).alias("turns"))
    queries = opened.join(turns, "group").select("group", "node", F.pmod(F.xxhash64("node"), "turns").alias("turn")).join(
        sets.select("node", F.col("tokens").alias("own")), "node")
    members = nodes.select("group", "node").join(turns, "group").select(
        "group", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn")).join(
        sets.select("node", "tokens"), "node")
    return members.groupBy("group", "turn").cogroup(queries.groupBy("group", "turn")).applyInArrow(
        open_group, "a long, b long")


def join_similar(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two texts are linked if they share at least 75 % of their united shingles; a component is named
    by its smallest document. Null and blank texts have no shingles and stand alone.
    """
    spark = documents.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.select("doc_id", "text")
    described = saved(texts.mapInArrow(functools.partial(_set_batches, FIRST_LOOK), _SET_SCHEMA), "shingle-sets")
    distinct = saved(described.where("size > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("tokens").alias("tokens")), "distinct-sets")
    likely = saved(_shared_tokens(distinct, FIRST_LOOK).select("node").join(
        distinct.select("node", "set_key"), "node"), "likely-partners")
    wanted = likely.select(F.col("node").alias("doc_id"), F.col("set_key").alias("wanted"))
    # A merge join at every size: it puts rows that repeat a document next to each other.
    sets = saved(texts.join(wanted.hint("merge"), "doc_id").mapInArrow(
        functools.partial(_set_batches, None), _SET_SCHEMA).select(
        F.col("doc_id").alias("node"), "size", "tokens"), "whole-sets")
    rare = saved(_shared_tokens(sets, LOOK), "rare-tokens")

    tokens = rare.select("node", "size", "share", F.explode("rare").alias("token"))
    leaders = tokens.groupBy("token").agg(F.max(F.struct("share", (-F.col("node")).alias("order"), "size")).alias("leader"))
    pairs = tokens.join(leaders.select("token", (-F.col("leader.order")).alias("b"), F.col("leader.size").alias("of_b")),
                        "token").where("node != b and 4 * least(size, of_b) >= 3 * greatest(size, of_b)")
    pairs = pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = saved(pairs.join(sets.select(F.col("node").alias("a"), "tokens"), "a").join(
        sets.select(F.col("node").alias("b"), F.col("tokens").alias("other_tokens")), "b").mapInArrow(
        _verify_batches, "a long, b long"), "leader-links")
    more = saved(_across_groups(rare, sets, components(links)), "group-links")
    linked = components(links.unionByName(more))

    # Only sets that several documents have, or that are linked, need a lookup.
    named = described.where("size > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    named = saved(named.join(linked, "node", "left").where("n > 1 or component is not null").select(
        "set_key", F.coalesce("component", "node").alias("component_id")), "named-sets")
    return described.select("doc_id", F.col("size").alias("n_shingles"), "set_key").join(
        named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_component(documents: DataFrame) -> DataFrame:
    """The rows that give their component its name, with their columns unchanged."""
    path = work_path(documents.sparkSession, "near-copies")
    join_similar(documents).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).write.parquet(path)
    copies = documents.sparkSession.read.parquet(path)
    return documents.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy components of all ``documents``."""
    return join_similar(spark.read.parquet(f"{base}/documents.parquet"))
