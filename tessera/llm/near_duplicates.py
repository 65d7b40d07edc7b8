"""Groups of documents whose word shingles overlap, found with signature trees.

The join is exact. Two sets that are similar enough share one of the first few tokens
of each, in any fixed order of all tokens. The sets that share such a token form a
group, and a signature tree finds the pairs of a group that can be similar. Its bitmaps
grow with the sets, so that pairs of large sets that share no more than a passage don't
leave the tree. The rest is compared shingle by shingle.

Copies never multiply the work: documents with equal sets are one set from the start,
and a group's sets are first compared with one of their number, so that the tree only
looks for pairs that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.signature_tree import can_be_similar, folded, long_bitmap, similar_pairs, widths
from tessera.llm.storage import stored
from tessera.llm.tokens import mix, shingle_sets
from tessera.session import checkpointed

# The most frequent shingles that every task knows, so that they come last in the order of tokens.
COMMON_SHINGLES = 1 << 18
# Bits of the table that filters rows before a join: at most 2**20 rows of 64 bits are broadcast.
FILTER_BITS = 1 << 26
_COUNTED_AT_ONCE = 1 << 21
_COMPARED_AT_ONCE = 256
_PAIRS_AT_ONCE = 1 << 20
# In groups of more sets than this, bitmaps have 8 bits a token instead of 2: what passes by chance there grows with the square.
_CROWDED = 64
# How many of a set's earlier groups it names in each group.
_EARLIER = 4


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A document's
    set holds its distinct runs of ``shingle_words`` words, or its whole sequence of words
    if that is shorter. Two documents are linked when their sets' Jaccard similarity is at
    least ``percent`` hundredths; ``component_id`` is the smallest id reachable by links.

    A null, empty or blank text has no shingles and is linked with nothing, not even with
    its like. Rows with a repeated or null id are kept, one output row each; other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sets = stored(_sets(texts, shingle_words), "shingle-sets")
    groups = checkpointed(_with_hubs(checkpointed(_groups(texts, shingle_words, percent))))
    members = sets.join(groups.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    members = stored(members, "grouped-sets")

    near_hub = _size_fits("size", "hub.size", percent) & (F.col("set_id") != F.col("hub.set_id"))
    first = groups.where(near_hub).select(*_ordered("set_id", "hub.set_id")).distinct()
    links = checkpointed(_verified(_possible(first, members, percent), members, texts, shingle_words, percent))
    known = connected_components(links)

    rest = _possible(_unconnected_pairs(groups, known, members, percent), members, percent)
    more = checkpointed(_verified(rest, members, texts, shingle_words, percent))
    component = connected_components(links.unionByName(more)).withColumnRenamed("node", "set_id")

    labelled = sets.drop("bits", "text_hash").join(component, "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    lowest = labelled.groupBy("component").agg(F.min("id").alias("lowest"))
    return labelled.join(lowest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _size_fits(a: str, b: str, percent: int) -> Column:
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def _set_ids(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, whatever the order of its members."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    return mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def _sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Size, hash and long bitmap of every document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, starts in shingle_sets(batch["text"], shingle_words):
                n = np.diff(starts)
                bits = [long_bitmap(hashes[begin:end]) for begin, end in zip(starts[:-1], starts[1:], strict=True)]
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["text_hash"], pa.array(n, pa.int32()), pa.array(_set_ids(hashes, starts)), pa.array(bits, pa.binary())],
                    ["id", "text_hash", "n_shingles", "set_id", "bits"])

    kind = texts.schema["id"].dataType.simpleString()
    hashed = texts.select("id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(run, f"id {kind}, text_hash long, n_shingles int, set_id long, bits binary")


def _common_shingles(texts: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the rank of each by frequency.

    Only the order of tokens rests on these counts, and any order gives the same links. So a
    task may leave out what it sees once among two million shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            seen, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(seen[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["token", "n"])

        for batch in batches:
            for _, hashes, _ in shingle_sets(batch["text"], shingle_words):
                held.append(hashes)
                if sum(map(len, held)) > _COUNTED_AT_ONCE:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    counts = texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).toArrow()
    tokens = top["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], (len(tokens) - np.arange(len(tokens)))[order].astype(np.int32)


def _groups(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(token, set_id, size)`` of sets that share one of their first tokens with another.

    A set of n tokens shares at least ``percent`` hundredths of them with a similar one, so
    two similar sets meet in the tokens that come first once that many less one are set aside.
    """
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts, shingle_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ranks = common.value
        for batch in batches:
            seen: set[int] = set()
            for _, hashes, starts in shingle_sets(batch["text"], shingle_words):
                sizes, ids = np.diff(starts), _set_ids(hashes, starts)
                firsts = sizes - (sizes * percent + 99) // 100 + 1
                rank = np.zeros(len(hashes), np.int32)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, hashes), len(tokens) - 1)
                    rank = np.where(tokens[at] == hashes, ranks[at], 0)
                kept, rows = [], []
                for k in np.flatnonzero(sizes):
                    if ids[k] in seen:
                        continue
                    seen.add(ids[k])
                    begin, end = starts[k], starts[k + 1]
                    own = rank[begin:end]
                    kept.append(begin + (np.argsort(own, kind="stable")[:firsts[k]] if own.any() else np.arange(firsts[k])))
                    rows.append(k)
                if rows:
                    counts = [len(x) for x in kept]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[np.concatenate(kept)].view(np.int64)), pa.array(np.repeat(ids[rows], counts)),
                         pa.array(np.repeat(sizes[rows], counts), pa.int32())], ["token", "set_id", "size"])

    group = Window.partitionBy("token")
    found = texts.select("text").mapInArrow(run, "token long, set_id long, size int")
    found = found.withColumns({"low": F.min("set_id").over(group), "high": F.max("set_id").over(group)})
    return found.where("low < high").drop("low", "high")


def _with_hubs(groups: DataFrame) -> DataFrame:
    """``groups`` with the ``hub`` of each: the set that shares most of its first tokens with others.

    Near copies differ less from their common source than from each other, and the source is in
    more groups than any of them. Compared with it first, most of them connect at once.
    """
    shared = groups.groupBy("set_id").agg(F.count_distinct("token").alias("shared"))
    hub = F.max(F.struct("shared", "set_id", "size")).over(Window.partitionBy("token"))
    return groups.join(shared, "set_id").withColumn("hub", hub).drop("shared")


def _likely_in(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``, so that a join shuffles fewer.

    Every wanted row stays. The more keys there are for the fixed number of bits, the more others stay too.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    word, bit = F.expr("_place div 64"), F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    words = wanted.select(place.alias("_place")).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_word", word)
    return placed.join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def _possible(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that their long bitmaps don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("bits_a", "bits_b", "size_a", "size_b"))
            keep = [can_be_similar(*row, percent) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = checkpointed(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    bits = _likely_in(members.select("set_id", "bits", "n_shingles"), ids, ["set_id"])
    found = pairs.join(bits.toDF("a", "bits_a", "size_a"), "a").join(bits.toDF("b", "bits_b", "size_b"), "b")
    return found.select("a", "b", "bits_a", "bits_b", "size_a", "size_b").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough, by the text of one document for each set."""

    def sets_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows = [], []
        for first, found, starts in shingle_sets(column, shingle_words):
            hashes.append(found)
            rows.append(np.repeat(np.arange(first, first + len(starts) - 1), np.diff(starts)))
        return np.concatenate(hashes), np.concatenate(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), _COMPARED_AT_ONCE):
                batch = whole.slice(k, _COMPARED_AT_ONCE)
                (left, left_rows), (right, right_rows) = sets_of(batch["text_a"]), sets_of(batch["text_b"])
                # Sums of two hashes keep a row's shingles apart from those of other rows.
                own = mix(np.arange(len(batch)).astype(np.uint64) + np.uint64(1))
                both = np.sort(np.concatenate([left + own[left_rows], right + own[right_rows]]))
                shared_hashes = both[1:][both[1:] == both[:-1]]
                found = np.isin(left + own[left_rows], shared_hashes)
                shared = np.bincount(left_rows[found], minlength=len(batch))
                total = np.bincount(left_rows, minlength=len(batch)) + np.bincount(right_rows, minlength=len(batch))
                similar = (100 + percent) * shared >= percent * total
                yield batch.select(["a", "b"]).filter(pa.array(similar))

    pairs = checkpointed(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = members.select("set_id", "id", "text_hash").join(wanted, "set_id", "left_semi")
    wanted = stored(wanted, "wanted-texts")
    found = _likely_in(texts.withColumn("text_hash", F.xxhash64("text")), wanted, ["id", "text_hash"])
    wanted = wanted.toDF("set_id", "of", "of_hash")
    found = found.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")))
    found = found.select("set_id", "text").dropDuplicates(["set_id"])
    both = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
    return both.mapInArrow(run, "b long, a long").select("a", "b")


def _signatures(members: DataFrame, percent: int, token_bits: int) -> DataFrame:
    """Each set's bitmap at every width at which it is compared, with ``token_bits`` or more for each token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bits = (batch[c].to_pylist() for c in ("set_id", "n_shingles", "bits"))
            rows = [(i, width, folded(long, width).tobytes()) for i, n, long in zip(ids, sizes, bits, strict=True) for width in widths(n, percent, token_bits)]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["set_id", "width", "bits"])

    found = members.select("set_id", "n_shingles", "bits").mapInArrow(run, "set_id long, width int, bits binary")
    return found.withColumn("token_bits", F.lit(token_bits))


def _distinct_groups(groups: DataFrame) -> DataFrame:
    """One ``token`` for each distinct group of sets, and ``n``, the number of its sets.

    The tokens of a passage that several sets share all give the same group.
    """
    known = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"hash_{seed}") for seed in range(2)]
    by_members = groups.groupBy("token").agg(*known, F.count("*").alias("n")).groupBy("hash_0", "hash_1", "n")
    return by_members.agg(F.min("token").alias("token")).select("token", "n")


def _unconnected_pairs(groups: DataFrame, known: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs within a group that can be similar, but are in different components so far.

    Near copies meet in most of their groups. A pair is left out where both sets name the same earlier
    group: it was found there, or in one before that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            tokens, width = table["token"].to_numpy(), table["width"].to_numpy()
            edges = np.flatnonzero((np.diff(tokens) != 0) | (np.diff(width) != 0)) + 1
            if not len(edges):
                rest = table
                continue
            yield from pairs_of(table.slice(0, edges[-1]), np.concatenate([[0], edges]))
            rest = table.slice(edges[-1])
        if rest is not None:
            yield from pairs_of(rest, np.array([0, len(rest)]))

    def pairs_of(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, sizes, groups = (table[c].to_numpy() for c in ("set_id", "size", "component"))
        bits = table["bits"].to_pylist()
        earlier = np.stack([table[f"earlier_{k}"].to_numpy() for k in range(_EARLIER)], axis=1)
        held: list[np.ndarray] = []
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            part = slice(begin, end)
            if end - begin > 1:
                signatures = np.frombuffer(b"".join(bits[part]), np.uint64).reshape(end - begin, -1)
                for i, j in similar_pairs(sizes[part], signatures, groups[part], percent):
                    known_before = (earlier[part][i][:, :, None] == earlier[part][j][:, None, :]).any(axis=(1, 2))
                    i, j = i[~known_before], j[~known_before]
                    held.append(np.sort(np.stack([ids[part][i], ids[part][j]], axis=1), axis=1))
            if held and (end == edges[-1] or sum(map(len, held)) > _PAIRS_AT_ONCE):
                a, b = np.unique(np.concatenate(held), axis=0).T  # the same sets meet in many groups
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                held.clear()

    group = Window.partitionBy("token")
    found = groups.drop("hub").join(known.toDF("set_id", "component"), "set_id", "left")
    found = found.withColumn("component", F.coalesce("component", "set_id"))
    found = found.withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group)})
    found = checkpointed(found.where("low < high").select("token", "set_id", "size", "component").distinct())
    found = found.join(_distinct_groups(found), "token").withColumn("token_bits", F.when(F.col("n") > _CROWDED, 8).otherwise(2)).drop("n")
    # A set without so many earlier groups names itself instead, which no other set does.
    own = Window.partitionBy("set_id").orderBy("token")
    found = found.withColumns({f"earlier_{k}": F.coalesce(F.lag("token", k + 1).over(own), "set_id") for k in range(_EARLIER)})
    found = checkpointed(found)
    crowded = _likely_in(members, found.where("token_bits = 8").select("set_id"), ["set_id"])
    signatures = _signatures(members, percent, 2).unionByName(_signatures(crowded, percent, 8))
    found = found.join(signatures, ["set_id", "token_bits"]).repartition("token", "width").sortWithinPartitions("token", "width")
    return found.mapInArrow(run, "a long, b long").distinct()
