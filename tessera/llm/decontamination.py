"""Finds passages of a benchmark in documents, through SimHash fingerprints of windows.

A window is a stretch of a document with as many words as the benchmark item it is held
against. Only stretches that share a shingle with an item, where the two line up, can be
similar to it, so only those are fingerprinted. Fingerprints are cut into blocks; two
that differ in at most ``RADIUS`` bits have a block in which at most ``RADIUS // BLOCKS``
differ, so looking up all such variants of each block misses none. A similar window can have
a fingerprint further off, as short items do with a word changed. So windows are also looked
up by a few shingles of each item, at least one of which every similar window holds. What is
found either way is then compared by the exact weights of its shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.patterns import let
from tessera.session import checkpointed

SHINGLE_WORDS = 5
BLOCKS = 4
RADIUS = 15
_BLOCK_BITS = 64 // BLOCKS
# Up to so many benchmark shingles are sent to every task (some 50 MB); more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def words_of(text: str) -> Column:
    """Runs of anything but ASCII white space, with A-Z in lower case; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(plain, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of ``SHINGLE_WORDS`` words, in order; none for fewer words."""
    return let(words, lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(w[i + k] for k in range(SHINGLE_WORDS)))))
        .otherwise(F.array().cast("array<long>")))


def simhash(shingles: Column) -> Column:
    """64 bits, each the majority of that bit among the shingles."""
    return let(shingles, lambda h: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, b: bits.bitwiseOR(F.when(2 * F.aggregate(h, F.lit(0), lambda n, x: n + F.getbit(x, b).cast("int")) > F.size(h),
                                              F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))))


def _blocks(bits: Column) -> Column:
    """The fingerprint's blocks as ``(block, value)``."""
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(bits, k * _BLOCK_BITS).bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int").alias("value"))
                     for k in range(BLOCKS)])


def near_fingerprints(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows whose ``left_bits`` and ``right_bits`` differ in at most ``RADIUS`` bits, all of them.

    ``right`` should be the smaller table: each of its rows is entered under all variants of its blocks.
    """
    flips = left.sparkSession.range(1 << _BLOCK_BITS).where(F.bit_count("id") <= RADIUS // BLOCKS).select(F.col("id").cast("int").alias("flip"))
    entries = right.withColumn("b", F.explode(_blocks(F.col("right_bits")))).join(F.broadcast(flips))
    entries = entries.withColumns({"block": F.col("b.block"), "value": F.col("b.value").bitwiseXOR(F.col("flip"))}).drop("b", "flip")
    asked = left.withColumn("b", F.explode(_blocks(F.col("left_bits")))).select("*", "b.*").drop("b")
    found = asked.join(entries, ["block", "value"])
    return found.where(F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits"))) <= RADIUS).drop("block", "value").distinct()


def sharing_windows(windows: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """Pairs of ``windows`` and ``items`` of as many words, among them all that are similar by ``least``.

    A similar window holds at least that share of an item's shingles. So it holds one of any few that are more
    than the rest it may lack, and the ones that fewest items have are looked up.
    """
    picked = items.withColumn("shingle", F.explode("item"))
    picked = picked.withColumn("common", F.count("*").over(Window.partitionBy("shingle")))
    picked = picked.withColumn("place", F.row_number().over(Window.partitionBy("item_id", "item").orderBy("common", "shingle")))
    # The small amount taken off keeps rounding from raising the number of shingles that must be shared.
    picked = picked.where(F.col("place") <= F.size("item") - F.ceil(F.size("item") * least - 1e-6) + 1).drop("common", "place").distinct()
    asked = windows.withColumn("shingle", F.explode(F.array_distinct("window")))
    return asked.join(picked, (F.col("length") == F.col("n_words")) & (asked["shingle"] == picked["shingle"])).drop("shingle").distinct()


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles, each weighted by how often it occurs (the smaller and the larger count)."""
    count = lambda h, x: F.size(h) - F.size(F.array_remove(h, x))
    return let(F.struct(a.alias("a"), b.alias("b")), lambda s: let(
        F.aggregate(F.array_distinct(s["a"]), F.lit(0), lambda n, x: n + F.least(count(s["a"], x), count(s["b"], x))),
        lambda shared: shared / (F.size(s["a"]) + F.size(s["b"]) - shared)))


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)``: the best window of each document for each item it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Items of fewer than five
    words cannot tell a passage and are passed over, as are null texts. Documents shorter than an item are held
    against it as a whole. Of repeated rows, one result is returned; rows with a null id are told apart by their texts.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", words_of("text").alias("words"))
    items = items.select("item_id", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("item"))
    items = checkpointed(items.where(F.size("item") > 0).distinct())
    known = items.select("n_words", F.posexplode("item").alias("offset", "shingle")).distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    texts = docs.select(F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash")).alias("doc"), "text")
    counted = texts.select("doc", shingles_of(words_of("text")).alias("shingles"))
    seen = counted.select("doc", F.size("shingles").alias("n"), F.posexplode("shingles").alias("at", "shingle"))
    first = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") + SHINGLE_WORDS - 1 - F.col("n_words")))
    windows = seen.join(known, "shingle").select("doc", first.alias("first_word"), "n_words").distinct()
    windows = checkpointed(windows.groupBy("doc").agg(F.collect_list(F.struct("first_word", "n_words")).alias("windows")))

    chosen = texts.join(windows, "doc").select("doc", "windows", shingles_of(words_of("text")).alias("shingles"))
    chosen = chosen.select("doc", F.explode(F.transform("windows", lambda w: F.struct(
        w["first_word"].alias("first_word"), w["n_words"].alias("n_words"),
        F.slice("shingles", w["first_word"] + 1, w["n_words"] - SHINGLE_WORDS + 1).alias("window")))).alias("w")).select("doc", "w.*")
    chosen = checkpointed(chosen.withColumn("left_bits", simhash(F.col("window"))))
    windows = chosen.select("doc", "first_word", F.col("n_words").alias("length"), "window", "left_bits")
    near = near_fingerprints(windows, items.select("item_id", "n_words", "item", simhash(F.col("item")).alias("right_bits"))).where("length = n_words")
    near = near.drop("left_bits", "right_bits").unionByName(sharing_windows(windows.drop("left_bits"), items, least))
    near = near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    found = near.where(F.col("similarity") >= least).groupBy("doc", "item_id").agg(best.alias("best"))
    return found.select("doc.doc_id", "item_id", "best.*")
