"""Documents of a graph store as chunk nodes with vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.operators.chunking import chunk_fixed, explode_chunks
from tessera.operators.embedding import encode_column
from tessera.session import spread
from tessera.sinks.graph import NodeStore

CHUNK_LABEL = "Chunk"
NODE_COLUMNS = ["node_key", "labels", "node_id", "doc_id", "chunk_id", "text", "embedding"]


def chunk_nodes(documents: DataFrame, encoder: Mapping) -> DataFrame:
    """A node for each 1000/200 chunk of the documents' cleaned text, with its vector.

    A null or empty text gives no nodes.
    """
    cleaned = spread(documents).select("node_id", "doc_id", clean_text("text").alias("text"))
    chunks = explode_chunks(cleaned, chunk_fixed("text", 1000, 200), ["node_id", "doc_id"])
    return chunks.select(F.concat_ws(":", "node_id", "chunk_id").alias("node_key"), F.array(F.lit(CHUNK_LABEL)).alias("labels"), "node_id", "doc_id",
                         "chunk_id", F.col("chunk_text").alias("text"), encode_column("chunk_text", **encoder).alias("embedding"))


def chunk_documents(spark: SparkSession, store: NodeStore, encoder: Mapping, label: str = "Document") -> DataFrame:
    """Store the chunks of all nodes with ``label`` as nodes of their own, and return them as stored.

    Another run replaces the chunk nodes. ``encoder`` holds the options of ``encode_column``.
    """
    store.replace(chunk_nodes(store.nodes(spark, label), encoder))
    return store.nodes(spark, CHUNK_LABEL).select(*NODE_COLUMNS)
