"""Streaming jobs equal their batch rules and survive a restart without repeats."""

from __future__ import annotations

import datetime as dt
from tessera.session import scratch_path
from tessera.streaming import jobs


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_page_chunks_stream_equals_batch_and_restarts(spark, sf001):
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    first = jobs.stream_page_chunks(spark, sf001, sink, ckpt)
    batch = jobs.page_chunks(spark.read.parquet(f"{sf001}/web_pages.parquet"))
    same_multiset(first, batch)
    again = jobs.stream_page_chunks(spark, sf001, sink, ckpt)
    same_multiset(again, batch)


def test_ticket_stream_once_per_ticket(spark, sf001):
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    out = jobs.stream_ticket_chunks(spark, sf001, sink, ckpt)
    tickets = spark.read.parquet(f"{sf001}/helpdesk_tickets.parquet").dropDuplicates(["ticket_id"])
    same_multiset(out, jobs.ticket_chunks(tickets))
    assert out.groupBy("doc_id", "chunk_id").count().where("count > 1").count() == 0


def test_ticket_stream_dedups_across_batches_and_restarts(spark, sf001):
    import os

    import pyarrow.parquet as pq

    tickets = spark.read.parquet(f"{sf001}/helpdesk_tickets.parquet")
    folder = scratch_path(spark, "tickets")
    os.makedirs(folder)
    # Every ticket lands in the first file and again, as a re-synced copy, in the second.
    pq.write_table(tickets.toArrow(), os.path.join(folder, "helpdesk_tickets.parquet"))
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    jobs.stream_ticket_chunks(spark, folder, sink, ckpt)
    pq.write_table(tickets.toArrow(), os.path.join(folder, "helpdesk_tickets-2.parquet"))
    out = jobs.stream_ticket_chunks(spark, folder, sink, ckpt)
    same_multiset(out, jobs.ticket_chunks(tickets.dropDuplicates(["ticket_id"])))


def test_streams_read_tables_stored_as_folders_of_files(spark, sf0001):
    folder = scratch_path(spark, "folders")
    for name in ("web_pages", "helpdesk_tickets", "doc_changes", "corpus_docs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    as_of = dt.datetime(2030, 1, 1)
    for job, options in ((jobs.web_pages_stream_chunks, {}), (jobs.it_tickets_stream, {}), (jobs.doc_changes_stream_cdc, {"as_of": as_of})):
        expected = job(spark, sf0001, **options)
        assert expected.count() > 0
        same_multiset(job(spark, folder, **options), expected)


def test_ticket_stream_drops_copies_between_files_of_a_folder(spark, sf0001):
    tickets = spark.read.parquet(f"{sf0001}/helpdesk_tickets.parquet").dropDuplicates(["ticket_id"])
    folder = scratch_path(spark, "ticket-folder")
    for _ in range(2):  # every ticket is in two files
        tickets.coalesce(1).write.mode("append").parquet(f"{folder}/helpdesk_tickets.parquet")
    same_multiset(jobs.it_tickets_stream(spark, folder), jobs.ticket_chunks(tickets))
