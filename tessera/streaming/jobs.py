"""Streaming jobs: page chunks, ticket processing and the document change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.html import html_text
from tessera.functions.text import IT_TERMS, clean_text, extract_error_codes, rewrite_terms
from tessera.operators import loads as L
from tessera.operators.chunking import chunk_fixed, explode_chunks
from tessera.session import scratch_path, work_partitions
from tessera.sinks.commit import path_exists


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``.

    ``<name>*.parquet`` can be files or folders of files. A micro-batch takes ``max_files`` of them,
    by default enough to keep every core busy.
    """
    schema = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files or work_partitions(spark)) \
        .parquet(os.path.join(folder, f"{name}*.parquet"))


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def page_chunks(pages: DataFrame) -> DataFrame:
    """Uncleaned page text cut into 1000/200 windows (the batch rules, usable on streams)."""
    texts = pages.where(F.col("html").isNotNull() & (F.col("html") != "")) \
        .select("page_id", html_text("html").alias("text"))
    return explode_chunks(texts, chunk_fixed("text", 1000, 200), ["page_id"])


def stream_page_chunks(spark: SparkSession, source_folder: str, sink: str, checkpoint: str,
                       table: str = "web_pages") -> DataFrame:
    """Chunk pages as they arrive, appending chunks to a file sink; returns the sink's rows."""
    chunks = page_chunks(table_stream(spark, source_folder, table))
    run_to_completion(chunks.writeStream.format("parquet").option("path", sink).outputMode("append"),
                      checkpoint)
    return spark.read.parquet(sink)


def ticket_chunks(tickets: DataFrame) -> DataFrame:
    """IT term rewriting, error codes, cleaning and 1000/200 chunks, per ticket."""
    text = rewrite_terms("description", IT_TERMS)
    prepared = tickets.select(F.col("ticket_id").alias("doc_id"), text.alias("text")) \
        .select("doc_id", extract_error_codes("text").alias("error_codes"),
                clean_text("text").alias("cleaned_text"))
    return explode_chunks(prepared, chunk_fixed("cleaned_text", 1000, 200), ["doc_id", "error_codes"]) \
        .select("doc_id", "chunk_id", "chunk_text", "start_idx", "end_idx", "error_codes")


def stream_ticket_chunks(spark: SparkSession, source_folder: str, sink: str, checkpoint: str,
                         table: str = "helpdesk_tickets") -> DataFrame:
    """Process tickets once each as they arrive; a re-synced ticket adds nothing.

    De-duplication keeps every seen ``ticket_id`` in the streaming state store
    (set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
    for large key counts).
    """
    tickets = table_stream(spark, source_folder, table).dropDuplicates(["ticket_id"])
    run_to_completion(ticket_chunks(tickets).writeStream.format("parquet").option("path", sink)
                      .outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


DOC_PAYLOAD = ["title", "body", "domain", "author_id", "version"]


def stream_document_changes(spark: SparkSession, source_folder: str, initial: DataFrame, state_path: str,
                            quarantine: str, checkpoint: str, as_of, table: str = "doc_changes") -> DataFrame:
    """Apply the change feed micro-batch by micro-batch; returns the document table.

    Every micro-batch adds the state that its own events leave of each key (see
    ``replace_state``) as ``batch=<id>`` and reads nothing but them. States are maxima, so added
    up on reading they equal all events applied in (op_ts, commit_seq) order, however late some
    arrive. A batch that is repeated after a restart replaces its own files, as do its rejected
    rows under ``quarantine/batch=<id>``.
    """
    keys = ["doc_id"]
    if not path_exists(spark, f"{state_path}/batch=-1/_SUCCESS"):
        seed = L.replace_state(initial.select(*keys, *DOC_PAYLOAD), initial.limit(0).select(
            *keys, *DOC_PAYLOAD, F.lit(None).cast("string").alias("operation"),
            F.lit(None).cast("timestamp").alias("op_ts"), F.lit(None).cast("long").alias("commit_seq")),
            keys, DOC_PAYLOAD)
        seed.write.mode("overwrite").parquet(f"{state_path}/batch=-1")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        applicable, rejected = L.split_changes(batch, keys)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        state = L.replace_state(None, applicable, keys, DOC_PAYLOAD, as_of=as_of)
        state.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")

    changes = table_stream(spark, source_folder, table)
    run_to_completion(changes.writeStream.foreachBatch(apply_batch), checkpoint)
    return L.replace_view(L.added_states(spark.read.parquet(state_path), keys), keys, DOC_PAYLOAD)


def _paths(spark, label):
    return scratch_path(spark, f"{label}-sink"), scratch_path(spark, f"{label}-checkpoint")


def web_pages_stream_chunks(spark, base_dir: str) -> DataFrame:
    """Pages chunked continuously into an append-only file sink (run to completion)."""
    sink, checkpoint = _paths(spark, "page-chunks")
    return stream_page_chunks(spark, base_dir, sink, checkpoint)


def it_tickets_stream(spark, base_dir: str) -> DataFrame:
    """Tickets processed continuously, once per ticket (run to completion)."""
    sink, checkpoint = _paths(spark, "ticket-chunks")
    return stream_ticket_chunks(spark, base_dir, sink, checkpoint)


def doc_changes_stream_cdc(spark, base_dir: str, as_of=None) -> DataFrame:
    """The change feed applied continuously to the document table (run to completion)."""
    from tessera.plans.loads import load_time

    docs = spark.read.parquet(os.path.join(base_dir, "corpus_docs.parquet"))
    state, checkpoint = _paths(spark, "doc-state")
    return stream_document_changes(spark, base_dir, docs, state, scratch_path(spark, "quarantine"),
                                   checkpoint, as_of or load_time())
