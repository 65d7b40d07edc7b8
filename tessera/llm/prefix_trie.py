"""The trie of conversations that begin with the same turns, built in sorted shards.

Conversations are sorted by their turns, so those below a node of the trie are neighbours. Shards
are cut at sampled conversations, the splitters. Only a node whose turns begin a splitter can have
conversations in several shards. These nodes, the skeleton, are broadcast. Every shard finishes all
others by itself in one pass over its rows and hands on sums for the skeleton's nodes, which are
added up in the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

# The skeleton has at most so many nodes, however many conversations and shards there are.
SKELETON = 200_000
# For each splitter so many conversations are sampled.
_SAMPLED = 20
# Ids of equal conversations are handed on in texts of so many, and rows in batches of so many.
_IDS, _ROWS = 10_000, 20_000
_DIGEST = 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Rows of a shard: finished nodes, parts of the skeleton's nodes, and ids of conversations that end in one of these.
_PART = f"{NODE}, node int, parent_node int, words int, ids string"


def ordered_turns(table: DataFrame, *keys: str) -> DataFrame:
    """``(conv_id, turns, *keys)``: each conversation's (role, text) by turn, null first, then by role and text.

    ``table`` has a row for each turn; a null role or text counts as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out. Repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    turns = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return table.where("conv_id IS NOT NULL").groupBy("conv_id", *keys).agg(turns.alias("turns"))


def _step(turn: Column) -> Column:
    """What a path keeps of a turn: a digest and the number of words."""
    return F.struct(F.unhex(F.md5(F.concat(F.length(turn["role"]), F.lit(":"), turn["role"], turn["text"]))).alias("digest"),
                    F.regexp_count(turn["text"], F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))


def _paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: the digests of the turns in a row, and their numbers of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["steps"].flatten()
            digests = b"".join(steps.field("digest").to_pylist())
            words = steps.field("words").to_numpy().astype("<i4").tobytes()
            ends = np.cumsum(pa.compute.list_value_length(batch["steps"]).to_numpy()).tolist()
            spans = list(zip([0, *ends], ends))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array([digests[_DIGEST * a:_DIGEST * b] for a, b in spans], pa.binary()),
                                              pa.array([words[4 * a:4 * b] for a, b in spans], pa.binary())], ["conv_id", "path", "words"])

    steps = conversations.select(F.col("conv_id").cast("long"), F.transform("turns", _step).alias("steps"))
    return steps.mapInArrow(run, "conv_id long, path binary, words binary")


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where shards begin: at most ``shards - 1`` sampled conversations in order, cut to a bounded depth."""
    depth = max(1, SKELETON // shards)
    sample = paths.select(F.substring("path", 1, depth * _DIGEST).alias("path"), "conv_id").orderBy(F.xxhash64("conv_id")).limit(shards * _SAMPLED)
    numbered = sample.withColumn("n", F.row_number().over(Window.orderBy("path", "conv_id")))
    return [(bytes(r.path), r.conv_id) for r in numbered.where(F.col("n") % _SAMPLED == 0).orderBy("n").collect()][:shards - 1]


def _skeleton(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The trie of the splitters: (number of a node, digest of the next turn) to the next node's number. The root is 0."""
    trie: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = 0
        for k in range(0, len(path), _DIGEST):
            node = trie.setdefault((node, path[k:k + _DIGEST]), len(trie) + 1)
    return trie


class _Open:
    """A node whose conversations are being read."""

    __slots__ = ("children", "depth", "ends", "first", "ids", "leaves", "node", "number", "saved", "waiting", "words")

    def __init__(self, depth: int, words: int, node: int | None, first: int):
        self.depth, self.words, self.node, self.first = depth, words, node, first
        self.number = self.children = self.leaves = self.saved = 0
        self.ends = hashlib.sha256() if node is None else None
        self.ids: list[str] = []
        self.waiting: list[tuple] = []


class _Shard:
    """Turns one shard's sorted conversations into finished nodes and parts of the skeleton's."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int]):
        self.skeleton = skeleton
        self.rows: list[tuple] = []
        self.open: list[_Open] = []
        self.path = b""

    def add(self, conv: int, path: bytes, words: bytes) -> None:
        if not self.open:
            self.open.append(_Open(0, 0, 0, conv))
        shared = 0
        while shared < len(self.open) - 1 and path[shared * _DIGEST:(shared + 1) * _DIGEST] == self.path[shared * _DIGEST:(shared + 1) * _DIGEST] != b"":
            shared += 1
        self.close(shared + 1)
        counts = np.frombuffer(words, "<i4")
        for depth in range(shared, len(counts)):
            above = self.open[-1].node
            node = None if above is None else self.skeleton.get((above, path[depth * _DIGEST:(depth + 1) * _DIGEST]))
            self.open.append(_Open(depth + 1, int(counts[depth]), node, conv))
        self.path = path
        last = self.open[-1]
        last.number += 1
        last.first = min(last.first, conv)
        if last.ends is None:
            last.ids.append(str(conv))
            if len(last.ids) == _IDS:
                self.hand_on_ids(last)
        else:
            last.ends.update(b"%d" % conv if last.number == 1 else b",%d" % conv)

    def hand_on_ids(self, node: _Open) -> None:
        if node.ids:
            self.rows.append((int(node.ids[0]), *[None] * 7, node.node, None, None, ",".join(node.ids)))
            node.ids = []

    def close(self, depth: int) -> None:
        """Finish the open nodes from ``depth`` on; sums go to the node above."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if above:
                above.number += node.number
                above.first = min(above.first, node.first)
            if node.node is not None:
                self.hand_on_ids(node)
                self.rows.append((node.first, node.depth, None, node.number, node.children, node.leaves, node.saved, None, node.node, None, node.words, None))
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.number - 1) * node.words
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            # A finished node waits for the smallest conversation of the one above, which may still change.
            self.rows += [(*row[:2], node.first, *row[3:]) for row in node.waiting]
            done = (node.first, node.depth, None, node.number, node.children, node.leaves, node.saved, node.ends.hexdigest(), None, above.node, None, None)
            (self.rows if above.node is not None else above.waiting).append(done)


def _finished(rows: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> DataFrame:
    names = [part.split()[0] for part in _PART.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[part.split()[1]] for part in _PART.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(skeleton)

        def taken() -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*shard.rows, strict=True), kinds, strict=True)]
            shard.rows = []
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for conv, path, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "words")), strict=True):
                shard.add(conv, path, words)
                if len(shard.rows) >= _ROWS:
                    yield taken()
        shard.close(0)
        if shard.rows:
            yield taken()

    return rows.mapInArrow(run, _PART)


def _digests(texts: DataFrame) -> DataFrame:
    """``(node, ends)``: the SHA-256 of each node's ids, read in order and never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if node != last and last is not None:
                    yield pa.RecordBatch.from_pydict({"node": pa.array([last], pa.int32()), "ends": [digest.hexdigest()]})
                if node == last:
                    digest.update(b",")
                else:
                    last, digest = node, hashlib.sha256()
                digest.update(ids.encode())
        if last is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([last], pa.int32()), "ends": [digest.hexdigest()]})

    ordered = texts.select("node", "conv_id", "ids").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(run, "node int, ends string")


def _skeleton_nodes(parts: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> list[tuple]:
    """``(*columns of NODE, node)`` of the skeleton: sums over the shards, then over the nodes below."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    added = parts.where("node IS NOT NULL AND ids IS NULL").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), *sums)
    nodes = {r.node: r.asDict() for r in added.collect()}
    ends = {r.node: r.ends for r in _digests(parts.where("ids IS NOT NULL")).collect()}
    above = {node: parent for (parent, _), node in skeleton.items()}
    # A node's number is larger than that of the one above it.
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if number:
            parent = nodes[above[number]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    none = hashlib.sha256().hexdigest()
    return [(n["conv_id"], n["depth"], nodes[above[k]]["conv_id"] if k else None, n["n_convs"], n["n_children"], n["n_leaves"],
             n["saved_tokens"], ends.get(k, none), k) for k, n in nodes.items()]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the ``conversations``, ``(conv_id, turns)`` as of ``ordered_turns``.

    ``conv_id`` is the smallest conversation with this beginning of ``depth`` turns, and
    ``parent_conv_id`` that of the beginning one turn shorter; the root is the empty beginning.
    ``n_convs`` counts the conversations below, ``n_children`` the turns that follow, ``n_leaves``
    the nodes below that nothing follows. ``saved_tokens`` are the words that need not be read again
    if each beginning is read once: for all nodes below, the words of the last turn times the
    conversations but one. ``ends_sha256`` is the digest of the ascending ids, joined by commas, of
    the conversations that end here. Without conversations there are no nodes, not even the root.

    A conversation's turns are held in one task; groups of equal conversations are spread over several.
    """
    spark = conversations.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = stored(_paths(conversations), "conversation-paths")
    splitters = _splitters(paths, shards)
    skeleton = _skeleton(splitters)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([bisect_right(splitters, k) for k in keys], pa.int32())], [*batch.schema.names, "shard"])

    placed = paths.mapInArrow(place, "conv_id long, path binary, words binary, shard int")
    placed = placed.repartitionById(shards, "shard").sortWithinPartitions("path", "conv_id")
    parts = stored(_finished(placed, skeleton), "prefix-trie")
    columns = [c.split()[0] for c in NODE.split(", ")]
    above = spark.createDataFrame(_skeleton_nodes(parts, skeleton), f"{NODE}, node int")
    parents = F.broadcast(above.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("of")))
    finished = parts.where("node IS NULL").join(parents, "parent_node", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "of"))
    return finished.select(*columns).unionByName(above.select(*columns))
