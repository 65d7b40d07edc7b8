"""Shards of near-equal size, through a fixed number of slots and a versioned map from slots to shards.

A record's slot depends on its id alone and never changes. Only the small map decides
where a slot lies, so adding shards or evening them out is an edit of the map, and only
the records of moved slots have to be copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.patterns import let

SLOTS = 8192


def slot_of(*keys: str | Column) -> Column:
    """The slot of a record, from the columns that identify it. Nulls among them change nothing."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame, slot: str = "slot", size: str = "size") -> DataFrame:
    """``(slot, bytes, records)`` of the slots in use; null sizes count as 0."""
    return records.groupBy(slot).agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("records"))


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.005) -> DataFrame:
    """The next version of the map: ``(version, slot, shard, bytes, records)``, shards from 0.

    Slots go from the largest to the smallest. Each stays in the shard that ``previous``
    (an earlier version) gives, unless that no longer exists or would grow more than
    ``slack`` over an even share; then the shard with the fewest bytes takes it. Slots
    without records are dealt out by a hash of slot and shard, the largest winning, so
    that later records find a shard too and few empty slots move with a new shard. The map
    has ``SLOTS`` rows whatever the number of records, so one task can hold it.
    """
    version = F.lit(1)
    slots = sizes.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    sized = slots.join(sizes, "slot", "left").fillna(0, ["bytes", "records"]).withColumn("old", F.lit(None).cast("int"))
    if previous is not None:
        sized = sized.drop("old").join(previous.select("slot", F.col("shard").alias("old")), "slot", "left")
        version = F.lit((previous.agg(F.max("version")).first()[0] or 0) + 1)
    entry = F.struct((-F.col("bytes")).alias("order"), "slot", "bytes", "records", "old")
    one = sized.agg(F.sort_array(F.collect_list(entry)).alias("slots"), F.sum("bytes").alias("total"))
    one = one.withColumn("room", F.col("total") / shards * (1 + slack))
    placed = one.withColumn("placed", F.expr(f"""
        aggregate(slots,
          named_struct('loads', array_repeat(0L, {shards}), 'least', 0, 'placed', cast(array() as array<int>)),
          (a, s) -> transform(array(if(s.old < {shards} and a.loads[s.old] + s.bytes <= room, s.old, a.least)), shard ->
            transform(array(transform(a.loads, (x, i) -> if(i = shard, x + s.bytes, x))), loads ->
              named_struct('loads', loads, 'least', cast(array_position(loads, array_min(loads)) as int) - 1,
                           'placed', array_append(a.placed, shard)))[0])[0]).placed"""))
    rows = placed.select(F.explode(F.arrays_zip("slots", "placed")).alias("x"))
    hashes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.xxhash64("x.slots.slot", s))
    dealt = let(hashes, lambda h: F.array_position(h, F.array_max(h)) - 1).cast("int")
    shard = F.when(F.col("x.slots.records") > 0, F.col("x.placed")).otherwise(dealt)
    return rows.select(version.alias("version"), "x.slots.slot", shard.alias("shard"), "x.slots.bytes", "x.slots.records")


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the map's table; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def read_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version in the table that ``store_map`` wrote."""
    versions = spark.read.schema("slot int, shard int, bytes long, records long, version int").parquet(path)
    newest = versions.agg(F.max("version").alias("newest"))
    return versions.join(F.broadcast(newest), F.col("version") == F.col("newest"), "left_semi")


def place(records: DataFrame, slot_map: DataFrame, slot: str = "slot") -> DataFrame:
    """``records`` with the ``shard`` of their slot. The map is small, so the records don't move."""
    return records.join(F.broadcast(slot_map.select(F.col("slot").alias(slot), "shard")), slot, "left").select(*records.columns, "shard")


def positions(records: DataFrame, slot_map: DataFrame, order: list[str], slot: str = "slot") -> DataFrame:
    """``records`` with their ``shard`` and a ``position`` in it, without gaps from 0.

    Records are numbered within their slot, and slots follow each other within a shard, so
    no task ever sorts a whole shard. The slots' records are counted anew, as the map may be
    older than some of them.
    """
    counts = slot_map.select(F.col("slot").alias(slot), "shard").join(records.groupBy(slot).agg(F.count("*").alias("own")), slot)
    before = F.sum("own").over(Window.partitionBy("shard").orderBy(slot)) - F.col("own")
    starts = counts.select(slot, "shard", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    placed = records.withColumn("within", within).join(F.broadcast(starts), slot)
    return placed.withColumn("position", F.col("before") + F.col("within") - 1).drop("before", "within")
