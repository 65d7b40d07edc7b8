"""Turns raw documents into sharded training data, one stage after another.

    from corpus_pipeline import run
    shards = run(spark, "/data/tables")    # reads documents, labels and benchmark from there

Every stage takes the documents that the one before kept and decides on all of them. Its
result is written to the shared folder before the next begins, so a lost executor costs no
more than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, importance, mixing, near_duplicates, sharding
from tessera.llm.queries import SHARDS
from tessera.llm.storage import stored
from tessera.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws as like the good ones among the labelled.

    Rows that share an id, or have none, are judged by their own text each.
    """
    drawn = importance.resample(docs, read_table(spark, sf_dir, "labels")).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("its"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("its")), "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids can be repeated or missing, so groups are made of rows. One row of each group stays.
    """
    rows = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows, id_col="row_number").join(rows.select("row_number", "doc_id"), "row_number")
    first = F.min_by("row_number", F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))
    kept = groups.groupBy("component_id").agg(first.alias("row_number"))
    return rows.join(kept, "row_number", "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark.

    They are known by their texts, as ids can be repeated or missing.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.find_passages(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("of"))
    return docs.join(found, F.xxhash64("text") == F.col("of"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each source its share of the words, by leaving out or repeating whole documents.

    A document comes as often as the mix takes its words, rounded up or down by chance, so that
    the sources keep their shares. The chance is fixed by the document's id and text, which
    also tell rows with a repeated or missing id apart.
    """
    row = F.xxhash64("doc_id", "text")
    taken = mixing.words_taken(docs.withColumn("doc_id", row)).where("taken > 0")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    copies = taken.select(F.col("doc_id").alias("of"), F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies")).where("copies > 0")
    repeated = docs.join(copies.groupBy("of").agg(F.max("copies").alias("copies")), row == F.col("of"))
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` of each document, in shards of near-equal size."""
    slot = sharding.slot_of("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    sizes = docs.select(slot.alias("slot"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("size"))
    slot_map = sharding.assign_slots(sharding.slot_sizes(sizes), SHARDS)
    return sharding.place(docs.withColumn("virtual_slot", slot), slot_map, "virtual_slot")


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
