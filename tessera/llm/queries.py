"""Each corpus operator with its usual settings, over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import boilerplate, byte_pairs, class_model, decontamination, importance, mixing, near_duplicates, quality_rules, repeated_passages, secrets, sharding
from tessera.llm.centroids import cluster
from tessera.session import checkpointed, read_table, scratch_path

SHARDS = 24


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    return mixing.words_taken(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their shard and position, in shards of near-equal size."""
    return sharded(read_table(spark, base_dir, "documents"))


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` dealt to ``shards`` of near-equal bytes; a null text counts as an empty one.

    Every record takes 8 bytes beside its text. ``slot`` is the position in the shard and
    ``virtual_slot`` the slot that the record's id falls in, or its text if it has no id. Rows
    with a repeated or null id keep one row each.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    records = checkpointed(records.withColumn("virtual_slot", sharding.slot_of("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32")))))
    path = scratch_path(docs.sparkSession, "slot-map")
    sharding.store_map(sharding.assign_slots(sharding.slot_sizes(records, "virtual_slot").withColumnRenamed("virtual_slot", "slot"), shards), path)
    slot_map = sharding.read_map(docs.sparkSession, path)
    placed = sharding.positions(records, slot_map, ["doc_id", "text_crc32"], "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their text measures and whether the quality rules keep them."""
    return quality_rules.rule_verdicts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the places of passwords, keys and long hexadecimal strings in their text."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    kinds = [r.kind for r in secrets.BASE_RULES]
    found = found.withColumn("kinds", F.transform("spans", lambda s: s["kind"]))
    counts = {f"n_{k}": (F.size("kinds") - F.size(F.array_remove("kinds", k))).cast("long") for k in kinds}
    base = secrets.spans_text(F.filter("spans", lambda s: s["kind"].isin(kinds)))
    return found.withColumns({**counts, "base_sha256": F.sha2(base, 256), "spans": secrets.spans_text(F.col("spans"))}).select(
        "doc_id", *counts, "base_sha256", "spans")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the place of it."""
    return decontamination.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def importance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled good."""
    return importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def texts_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that five sources or more share."""
    return boilerplate.remove_boilerplate(read_table(spark, base_dir, "documents"))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with how much of each is removed as repeated passages, and a digest of the rest."""
    cut = repeated_passages.remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their probability under a class-based language model of most of them."""
    return class_model.score_documents(read_table(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents with the number and a digest of their tokens, and a digest of the text decoded from these.

    ``vocabulary`` is a file of ranks; if not given, the one for many languages in ``$TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    counted = tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode(counted, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings with the nearest of 16 centroids, and how tight each cluster and all of them are."""
    nearest, centroids = cluster(read_table(spark, base_dir, "embeddings"))
    inertia = F.sum("inertia").over(Window.partitionBy())
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    about = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), inertia.alias("inertia"), digest.alias("centroid_sha256"))
    return nearest.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
