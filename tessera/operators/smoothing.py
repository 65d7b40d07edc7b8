"""Smoothing the edges of a document's chunks using its neighbouring chunks.

Both smoothers work on a document's chunk array (as produced by
``tessera.operators.chunking``) with ``transform`` and index arithmetic, so the
neighbours are at hand without a window over the whole chunk table and without a
shuffle by document. ``smooth_chunk_table`` covers chunk tables that already are
one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.patterns import TERMINATORS, WS, escape_regex, let

_TERM = f"[{escape_regex(TERMINATORS)}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lead_drop(text: Column, lookback: int) -> Column:
    """Characters through the first terminator-plus-whitespace in the first ``lookback``."""
    if lookback <= 0:
        return F.lit(0)
    head = F.substring(text, 1, lookback)
    lead = F.regexp_extract(head, rf"^([\s\S]*?{_TERM}[{WS}]+)", 1)
    return F.when(head.rlike(rf"{_TERM}[{WS}]"), F.char_length(lead)).otherwise(F.lit(0))


def _tail_keep(rest: Column, lookahead: int, keep_terminator: bool) -> Column:
    """Length kept when cutting before the last terminator in the final ``lookahead``."""
    n = F.char_length(rest)
    if lookahead <= 0:
        return n
    tail_start = F.greatest(n - lookahead, F.lit(0))
    tail = F.substring(rest, tail_start + 1, lookahead)
    before = F.char_length(F.regexp_extract(tail, rf"^([\s\S]*){_TERM}[{WS}]", 1))
    cut = tail_start + before + (1 if keep_terminator else 0)
    return F.when(tail.rlike(rf"{_TERM}[{WS}]"), cut).otherwise(n)


def smooth_sentence_boundary(chunks, max_lookback: int = 100, max_lookahead: int = 100,
                             keep_terminator: bool = False) -> Column:
    """Trim partial sentences from the inner edges of each chunk.

    Unless a chunk is first, everything through the first terminator-plus-whitespace
    within its first ``max_lookback`` characters is dropped; then, unless it is
    last, the text is cut before the last terminator-plus-whitespace within its
    final ``max_lookahead`` characters (after it with ``keep_terminator``).
    Offsets follow the kept text. Trimmed text is not handed to neighbours.
    Each stage is its own ``transform`` so no regular expression runs twice.
    """
    return let(_col(chunks), lambda c: _sentence_boundary(c, max_lookback, max_lookahead,
                                                          keep_terminator))


def _sentence_boundary(chunks, max_lookback, max_lookahead, keep_terminator):
    n = F.size(chunks)
    dropped = F.transform(
        chunks,
        lambda c, i: c.withField(
            "start_idx",
            c["start_idx"] + F.when((i > 0) & (F.char_length(c["chunk_text"]) > 0),
                                    _lead_drop(c["chunk_text"], max_lookback)).otherwise(F.lit(0)),
        ),
    )
    return let(dropped, lambda d: _keep_tails(chunks, d, n, max_lookahead, keep_terminator))


def _keep_tails(chunks, dropped, n, max_lookahead, keep_terminator):
    trimmed = F.transform(
        F.arrays_zip(chunks.alias("orig"), dropped.alias("cut")),
        lambda z: z["cut"].withField(
            "chunk_text",
            F.substring(z["orig"]["chunk_text"], z["cut"]["start_idx"] - z["orig"]["start_idx"] + 1,
                        F.char_length(z["orig"]["chunk_text"])),
        ),
    )
    return F.transform(
        trimmed,
        lambda c, i: _with_keep(
            c, F.when(i < n - 1, _tail_keep(c["chunk_text"], max_lookahead, keep_terminator))
                .otherwise(F.char_length(c["chunk_text"]))
        ),
    )


def _with_keep(c: Column, keep: Column) -> Column:
    return c.withField("chunk_text", F.substring(c["chunk_text"], 1, keep)) \
            .withField("end_idx", c["start_idx"] + keep)


def _prefix_context(prev: Column, lookback: int) -> Column:
    tail = F.when(F.char_length(prev) <= lookback, prev).otherwise(F.substring(prev, -lookback, lookback))
    space = F.instr(tail, " ") - 1
    return F.when(space > 0, F.substring(tail, space + 1, lookback)).otherwise(tail)


def _suffix_context(nxt: Column, lookahead: int) -> Column:
    head = F.substring(nxt, 1, lookahead)
    r = F.instr(F.reverse(head), " ")
    space = F.when(r > 0, F.char_length(head) - r).otherwise(F.lit(-1))
    return F.when(space > 0, F.substring(head, 1, space)).otherwise(head)


def smooth_overlap(chunks, max_lookback: int = 100, max_lookahead: int = 100,
                   joiner: str = "") -> Column:
    """Add context from both neighbours to each chunk.

    The prefix is the previous chunk's last ``max_lookback`` characters, starting
    at their first space when its index is above 0; the suffix is the next chunk's
    first ``max_lookahead`` characters, ending before their last space when its
    index is above 0. Neighbours are read unsmoothed and attached with ``joiner``
    (nothing by default, which can fuse words). Offsets stay those of the core.
    A limit of 0 adds nothing on that side.
    """
    return let(_col(chunks), lambda c: _overlap(c, max_lookback, max_lookahead, joiner))


def _overlap(chunks, max_lookback, max_lookahead, joiner):
    n = F.size(chunks)
    empty = F.lit("")
    ctx = F.transform(
        chunks,
        lambda c: F.struct(
            (_prefix_context(c["chunk_text"], max_lookback) if max_lookback > 0 else empty).alias("tail"),
            (_suffix_context(c["chunk_text"], max_lookahead) if max_lookahead > 0 else empty).alias("head"),
            (F.coalesce(F.char_length(c["chunk_text"]), F.lit(0)) > 0).alias("filled"),
        ),
    )

    return let(ctx, lambda cx: F.transform(chunks, lambda c, i: _attach(c, i, cx, n, max_lookback,
                                                                         max_lookahead, joiner)))


def _attach(c, i, ctx, n, max_lookback, max_lookahead, joiner):
        empty = F.lit("")
        prev = F.when(i > 0, ctx[i - 1])
        nxt = F.when(i < n - 1, ctx[i + 1])
        prefix = F.when(F.coalesce(prev["filled"], F.lit(False)) & (max_lookback > 0),
                        F.concat(prev["tail"], F.lit(joiner))).otherwise(empty)
        suffix = F.when(F.coalesce(nxt["filled"], F.lit(False)) & (max_lookahead > 0),
                        F.concat(F.lit(joiner), nxt["head"])).otherwise(empty)
        text = c["chunk_text"]
        smoothed = F.when(F.coalesce(F.char_length(text), F.lit(0)) == 0, text) \
                    .otherwise(F.concat(prefix, text, suffix))
        return c.withField("chunk_text", smoothed)


def smooth_chunk_table(chunks: DataFrame, doc_key: str, method: str = "sentence_boundary",
                       **options) -> DataFrame:
    """Smooth a one-row-per-chunk table by regrouping each document's chunks.

    A document's chunks are bounded by the document's own length, so gathering
    them into one array per document is safe; the shuffle is by document key.
    """
    smoother = {"sentence_boundary": smooth_sentence_boundary, "overlap": smooth_overlap}[method]
    fields = ["chunk_id", "chunk_text", "start_idx", "end_idx"]
    extra = [c for c in chunks.columns if c not in fields and c != doc_key]
    grouped = chunks.groupBy(doc_key).agg(
        F.array_sort(F.collect_list(F.struct(*fields, *extra))).alias("chunks")
    )
    return grouped.select(doc_key, F.inline(smoother("chunks", **options)))
