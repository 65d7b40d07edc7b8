"""Mixes sources in given proportions, block by block.

Each source's words form one long sequence, cut into blocks of equal length. An output
slot takes one block. A source gets as many slots as its target asks for, and each slot
draws its output shard, so a shard's counts by source are multinomial. Slots meet blocks
through a permutation of the block numbers for each source and pass: every block is used
once before any is used again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed, work_partitions

BLOCK_WORDS = 64
# Each source's documents are numbered in so many parts, for a source may hold most of all rows.
_LANES = 1024
_SLOTS_AT_ONCE = 1 << 16
# Primes above any number of slots at once; one that does not divide n permutes 0..n-1 by multiplication.
_PRIMES = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033)


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``(source, source_size, target)``: how many words each source should give.

    ``sizes`` has the columns ``source`` and ``size``. Sources in code point order, null last,
    take the weights in turn and share the size of all documents. None gives more than ``most``
    times its own size; what is above is shared anew by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in the order of limit over weight. Once those before one are at
    # theirs, `level` is what the others would get for each unit of weight.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    capped = capped.withColumn("level", (
        (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(whole)
    return capped.select("source", "source_size", F.least("most", F.col("weight") * F.coalesce(fits, F.lit(0.0))).alias("target"))


def mix_blocks(docs: DataFrame, targets: DataFrame, shards: int = 64, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as parts of documents: which words of which document go to which output slot.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words, ``targets`` what ``source_targets``
    returns. Each row of the result is a part of one document in one block: ``shard``, ``slot``,
    ``source``, ``block``, ``doc_id``, ``begin`` (where the document begins among its source's
    words), ``first_word`` and ``words``. A source's parts add up to its target, to within half a
    block. The same documents give the same mix.
    """
    packed = pack(docs)
    block = F.lit(block_words)
    parts = packed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    start = F.greatest("begin", F.col("block") * block)
    end = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block)
    parts = parts.select("source", "block", "doc_id", "begin", (start - F.col("begin")).alias("first_word"), (end - start).alias("words"))
    # Slots are made from a few rows, so Spark takes them for a small table; they grow with the words.
    taken = _slots(targets, shards, block_words).hint("merge")
    return taken.join(parts, taken["of"].eqNullSafe(parts["source"]) & (taken["index"] == parts["block"])).drop("of", "index")


def pack(docs: DataFrame) -> DataFrame:
    """``docs`` with ``begin``: the number of words before the document among those of its source."""
    lanes = docs.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(_LANES)))
    ahead = Window.partitionBy("source").orderBy("lane")
    starts = lanes.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    starts = starts.select(F.col("source").alias("of"), F.col("lane").alias("at"), (F.sum("lane_size").over(ahead) - F.col("lane_size")).alias("start"))
    within = Window.partitionBy("source", "lane").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = lanes.withColumn("within", F.sum("size").over(within) - F.col("size"))
    numbered = numbered.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("at")))
    return numbered.withColumn("begin", F.col("start") + F.col("within")).drop("lane", "of", "at", "start", "within")


def _slots(targets: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Output slots: the ``shard`` each draws, and the source (``of``) and block (``index``) that it takes."""
    size, block = F.col("source_size"), F.least(F.col("source_size"), F.lit(block_words))
    counted = targets.where("source_size > 0").select(
        F.col("source").alias("of"), F.floor(F.col("target") / size).alias("whole_passes"),
        F.ceil(size / block_words).alias("blocks"), F.floor(size / block).alias("full_blocks"),
        F.round((F.col("target") % size) / block).cast("long").alias("rest"))
    # The last pass, if not a whole one, leaves out the last block when that is a short one.
    counted = counted.withColumn("slots", F.col("whole_passes") * F.col("blocks") + F.least("rest", "full_blocks"))
    runs = counted.where("slots > 0").withColumn("run", F.explode(F.expr(f"sequence(0L, slots - 1, {_SLOTS_AT_ONCE}L)")))
    runs = runs.repartition(work_partitions(targets.sparkSession), "of", "run")
    slots = runs.withColumn("slot", F.explode(F.expr(f"sequence(run, least(run + {_SLOTS_AT_ONCE}L, slots) - 1)")))
    slots = slots.withColumns({"pass": F.floor(F.col("slot") / F.col("blocks")), "at": F.col("slot") % F.col("blocks")})
    slots = slots.withColumn("blocks", F.when(F.col("pass") < F.col("whole_passes"), F.col("blocks")).otherwise(F.col("full_blocks")))
    # A linear map of the block numbers, with another factor and shift for each source and pass.
    draw = F.pmod(F.xxhash64("of", "pass"), F.lit(len(_PRIMES))).cast("int")
    primes = F.array(*[F.lit(p) for p in _PRIMES]).cast("array<long>")
    factor = F.filter(F.concat(F.slice(primes, draw + 1, len(_PRIMES)), primes), lambda p: p % F.col("blocks") != 0)[0]
    factor = F.when(F.col("blocks") == 1, F.lit(1)).otherwise(factor)
    shift = F.pmod(F.xxhash64("pass", "of"), F.col("blocks"))
    index = (F.col("at") * (factor % F.col("blocks")) + shift) % F.col("blocks")
    shard = F.pmod(F.xxhash64("of", "slot"), F.lit(shards)).cast("int")
    return slots.select("of", "slot", shard.alias("shard"), index.alias("index"))


def words_taken(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int = 64, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document; ``taken`` counts repeats.

    ``docs`` has ``doc_id``, ``source`` and ``text``. A null or blank text has size 0 and is never
    taken. Rows with a repeated or null id stay rows of their own; other columns are ignored.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = checkpointed(source_targets(sizes, weights))
    used = mix_blocks(sizes, targets, shards, block_words).groupBy("source", "begin").agg(F.sum("words").alias("taken"))
    used = used.select(F.col("source").alias("of"), F.col("begin").alias("at"), "taken")
    counted = pack(sizes).join(used, F.col("source").eqNullSafe(F.col("of")) & (F.col("begin") == F.col("at")) & (F.col("size") > 0), "left")
    known = targets.withColumnRenamed("source", "name")
    out = counted.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
    return out.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
