"""Sharding: even sizes, gapless positions, and few moves when the map is edited."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm.queries import sharded
from tessera.llm.sharding import assign_slots, place, positions, read_map, slot_of, slot_sizes, store_map


def test_positions_and_sizes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows, shards = sharded(docs).collect(), defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert len(rows) == docs.count() and set(shards) == set(range(24))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    loads = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(loads) < 1.02 * sum(loads) / 24


def test_odd_documents(odd_docs, no_docs):
    import zlib

    rows = {r.doc_id: r for r in sharded(odd_docs).collect()}
    for d in odd_docs.collect():
        text = (d["text"] or "").encode()
        assert (rows[d["doc_id"]]["size"], rows[d["doc_id"]].text_crc32) == (len(text) + 8, zlib.crc32(text))
    assert sharded(no_docs).count() == 0


def test_edits_move_few_records(spark, tmp_path):
    records = spark.range(50_000).select("id", (F.col("id") % 97).alias("size")).withColumn("slot", slot_of("id"))
    sizes = slot_sizes(records)
    store_map(assign_slots(sizes, 10), str(tmp_path / "map"))
    first = read_map(spark, str(tmp_path / "map"))
    store_map(assign_slots(sizes, 11, first), str(tmp_path / "map"))
    second = read_map(spark, str(tmp_path / "map"))
    moved = place(records, first).join(place(records, second).select("id", F.col("shard").alias("new")), "id")
    assert second.first().version == 2
    assert moved.where("shard != new").count() < 0.13 * 50_000
    loads = [r[1] for r in place(records, second).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(loads) == 11 and max(loads) < 1.02 * sum(loads) / 11


def test_later_records_find_a_shard(spark):
    """A map made from few records serves records whose slots were empty then."""
    records = lambda a, b: spark.range(a, b).select("id", F.lit(10).alias("size")).withColumn("slot", slot_of("id"))
    slot_map = assign_slots(slot_sizes(records(0, 500)), 6)
    later = positions(records(500, 6500), slot_map, ["id"]).collect()
    shards = defaultdict(list)
    for r in later:
        shards[r.shard].append(r.position)
    assert len(later) == 6000 and set(shards) == set(range(6))
    assert all(sorted(own) == list(range(len(own))) for own in shards.values())
    assert max(map(len, shards.values())) < 1.3 * 1000


def test_records_without_id_are_spread(spark):
    docs = spark.range(4000).selectExpr("cast(null as long) AS doc_id", "concat('text ', id) AS text")
    sizes = [r["count"] for r in sharded(docs, 4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.05 * 1000
