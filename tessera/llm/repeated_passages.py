"""Removes passages that occurred before, in the same or another document, byte by byte.

A suffix array of a whole corpus cannot be built in one place, so texts are first cut into
segments that can be treated apart. Each string of ``length`` bytes is represented by the
run of ``_ANCHOR`` bytes in it that has the smallest hash. Equal strings have equal
anchors, so strings can repeat only within the segments around one anchor. Segments that
are wholly alike are settled by their hashes. What remains, segments with the same anchor
in different surroundings, goes into suffix arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.suffix_array import repeated_strings
from tessera.llm.tokens import byte_hashes, text_slices
from tessera.session import work_partitions

_ANCHOR = 32
_SORTED_AT_ONCE = 1 << 20


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return keys


def segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """Segments of the documents in ``data``: (anchor hash, content hash, document, begin, end).

    Each string of ``length`` bytes lies in one segment, that of its anchor.
    """
    n = len(data)
    if n < length:
        return (np.empty(0, np.int64),) * 5
    anchors = byte_hashes(data, np.arange(n - _ANCHOR + 1), np.arange(_ANCHOR, n + 1))
    places = np.arange(len(anchors), dtype=np.uint64)
    chosen = _smallest((anchors & np.uint64(0xFFFFFFFF00000000)) | places, length - _ANCHOR + 1) & np.uint64(0xFFFFFFFF)
    string = np.arange(len(chosen))
    document = np.searchsorted(offsets, string, "right") - 1
    inside = string + length <= offsets[document + 1]
    string, document, chosen = string[inside], document[inside], chosen[inside].astype(np.int64)
    new = np.ones(len(string), bool)
    new[1:] = (np.diff(chosen) != 0) | (np.diff(document) != 0)
    first = np.flatnonzero(new)
    if not len(first):
        return (np.empty(0, np.int64),) * 5
    begin, end = string[first], string[np.append(first[1:], len(string)) - 1] + length
    contents = byte_hashes(data, begin, end)
    document = document[first]
    return anchors[chosen[first]].view(np.int64), contents.view(np.int64), document, begin - offsets[document], end - offsets[document]


def _joined(document: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """Overlapping or touching spans of one document made one; the input comes by document and begin."""
    if not len(begin):
        return document, begin, end
    shift = document.astype(np.int64) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    first = np.concatenate([[True], begin[1:] + shift[1:] > reach[:-1]])
    at = np.flatnonzero(first)
    return document[at], begin[at], reach[np.append(at[1:], len(begin)) - 1] - shift[at]


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, spans, text)``: texts without what lies in a string of ``length`` bytes that begins earlier too.

    Earlier is a smaller id, or the same document further to the front. All strings are judged on the
    whole input; overlaps count, and matches end at a document's end. ``text`` is binary, for a cut can
    fall within a character; ``spans`` are the removed runs ``(begin, end)`` in bytes.

    A null text counts as an empty one. Each row is a document of its own: null ids come last, and rows
    with the same id follow each other by a hash of their texts. Other columns are ignored.
    """
    texts = _placed(docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")))
    found = stored(_alike(texts, length), "segments")
    spans = found.where("NOT open").select("id", "begin", "end").unionByName(_compared(texts, found.where("open"), length))
    spans = spans.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return _cut(texts.join(spans, F.col("id") == F.col("of"), "left").select("doc_id", "text", "spans"))


def _placed(texts: DataFrame) -> DataFrame:
    """``texts`` with an ``id`` that no two rows share and that follows the order of ``doc_id``."""
    if texts.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return texts.withColumn("id", F.col("doc_id"))
    # The row number only spreads copies with the same id over several tasks.
    rows = texts.withColumns({"hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = [F.col("doc_id").asc_nulls_last(), F.col("hash"), F.col("row")]
    rows = rows.repartitionByRange(work_partitions(texts.sparkSession), *order).sortWithinPartitions(*order)
    return stored(rows.select("doc_id", "text", F.monotonically_increasing_id().alias("id")), "placed-texts")


def _alike(texts: DataFrame, length: int) -> DataFrame:
    """``(id, begin, end, anchor, open)`` of segments that repeat as a whole, or (``open``) whose anchor has other surroundings too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                anchor, content, document, begin, end = segments(data, offsets, length)
                own = ids[first + document]
                # What repeats here is settled here, so that copies don't all meet in one task.
                order = np.lexsort((begin, own, content, anchor))
                again = np.zeros(len(order), bool)
                same = (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0)
                again[order[1:][same]] = True
                spans = _joined(document[again], begin[again], end[again])
                rest = ~again
                count = len(spans[0])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([own[rest], ids[first + spans[0]]])),
                    pa.array(np.concatenate([begin[rest], spans[1]]).astype(np.int64)),
                    pa.array(np.concatenate([end[rest], spans[2]]).astype(np.int64)),
                    # A settled span stands alone, under a number that spreads such rows out.
                    pa.array(np.concatenate([anchor[rest], spans[1] * 1_000_003 + ids[first + spans[0]]])),
                    pa.concat_arrays([pa.array(content[rest], pa.int64()), pa.nulls(count, pa.int64())]),
                ], ["id", "begin", "end", "anchor", "content"])

    cut = texts.mapInArrow(run, "id long, begin long, end long, anchor long, content long")
    one, copies = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy("id", "begin")
    cut = cut.withColumns({"low": F.min("content").over(one), "high": F.max("content").over(one), "n": F.count("content").over(one)})
    cut = cut.where("n > 1 OR content IS NULL").withColumn("copy", F.row_number().over(copies))
    cut = cut.withColumn("open", F.expr("content IS NOT NULL AND copy = 1"))
    return cut.where("NOT open OR low < high").select("id", "begin", "end", "anchor", "open")


def _compared(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """``(id, begin, end)``: what repeats among segments with the same anchor but different surroundings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, places = batch["text"][row].as_py(), batch["places"][row].as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch["id"][row].as_py()] * len(places), pa.int64()), pa.array([p["begin"] for p in places], pa.int64()),
                    pa.array([p["anchor"] for p in places], pa.int64()), pa.array([text[p["begin"]:p["end"]] for p in places], pa.binary()),
                ], ["id", "begin", "anchor", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for k in range(0, len(batch), 4096):
                held.append(batch.slice(k, 4096))
                if sum(x["part"].nbytes for x in held) >= _SORTED_AT_ONCE:
                    table = pa.Table.from_batches(held).combine_chunks()
                    anchors = table["anchor"].to_numpy()
                    end = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next rows
                    if end:
                        yield sorted_out(table.slice(0, end))
                        held = table.slice(end).to_batches()
        if held:
            yield sorted_out(pa.Table.from_batches(held))

    def sorted_out(table: pa.Table) -> pa.RecordBatch:
        ids, begins = table["id"].to_numpy(), table["begin"].to_numpy()
        order = np.unique(ids, return_inverse=True)[1] * (int(begins.max()) + (1 << 20)) + begins
        segment, place = repeated_strings(table["part"].to_pylist(), order, length)
        by = np.lexsort((place, segment))
        segment, place = segment[by], place[by]
        segment, begin, end = _joined(segment, place, place + length)
        return pa.RecordBatch.from_arrays([pa.array(ids[segment]), pa.array(begins[segment] + begin), pa.array(begins[segment] + end)], ["id", "begin", "end"])

    places = found.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("begin", "end", "anchor")).alias("places"))
    parts = texts.join(places, F.col("id") == F.col("of")).select("id", "text", "places")
    parts = parts.mapInArrow(cut, "id long, begin long, anchor long, part binary")
    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "id long, begin long, end long")


def _cut(marked: DataFrame) -> DataFrame:
    """Texts without their spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                sizes, spans, kept = [], [], []
                for text, found in zip(part["text"], part["spans"], strict=True):
                    text, merged = text.as_py(), []
                    if found.is_valid:
                        places = found.values.flatten()
                        begin, end = (x.to_numpy() for x in places)
                        by = np.argsort(begin, kind="stable")
                        _, begin, end = _joined(np.zeros(len(by), np.int64), begin[by], end[by])
                        merged = [{"begin": b, "end": e} for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
                    edges = [0, *(x for m in merged for x in (m["begin"], m["end"])), len(text)]
                    sizes.append(len(text))
                    spans.append(merged)
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "spans", "text"])

    return marked.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<begin:long,end:long>>, text binary")
