"""Chunkers and smoothers: worked examples, and agreement with plain-Python rules on real bodies."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tessera.operators import chunking as C
from tessera.operators import smoothing as S
from tessera.plans import corpus


def _chunks(spark, text, expr_fn):
    df = spark.createDataFrame([(text,)], "t string")
    return [tuple(r) for r in df.select(F.inline(expr_fn(F.col("t")))).collect()]


def test_fixed_windows(spark):
    got = _chunks(spark, "abcdefghij", lambda t: C.chunk_fixed(t, 5, 2))
    assert got == [(0, "abcde", 0, 5), (1, "defgh", 3, 8), (2, "ghij", 6, 10)]
    got = _chunks(spark, "abcdefghij", lambda t: C.chunk_sliding(t, 5, 2))
    assert got[-1] == (3, "j", 9, 10) and len(got) == 4
    assert _chunks(spark, "", lambda t: C.chunk_fixed(t, 5, 2)) == []
    assert _chunks(spark, None, lambda t: C.chunk_fixed(t, 5, 2)) == []


def test_windows_measure_the_text_once(spark):
    windows = spark.createDataFrame([("ab",)], "t string").select(C.window_spans("t", 1000, 200).alias("spans"))
    assert windows._jdf.queryExecution().analyzed().toString().count("char_length(t") == 1


def test_bad_overlap_rejected():
    with pytest.raises(ValueError):
        C.window_spans("t", 5, 5)


def test_word_alignment(spark):
    text = "alpha beta gamma delta"
    trim = _chunks(spark, text, lambda t: C.chunk_word_aligned(t, 12, 0, "trim"))
    snap = _chunks(spark, text, lambda t: C.chunk_word_aligned(t, 12, 0, "snap"))
    assert trim == [(0, "alpha beta", 0, 10), (1, "delta", 17, 22)]
    assert snap == [(0, "alpha beta ", 0, 11), (1, "gamma delta", 11, 22)]


def test_word_alignment_cuts_each_window_a_fixed_number_of_times(spark):
    chunks = spark.createDataFrame([("a b",)], "t string").select(C.chunk_word_aligned("t", 1000, 200, "trim"))
    plan = chunks._jdf.queryExecution().analyzed().toString()
    assert plan.count("array_join(") <= 4


def test_array_word_count_semantic_multiscale(spark):
    df = spark.createDataFrame([("abcdefghij",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(C.chunk_array("t", 5)).collect()] == [["abcde", "fghij"], [], None]
    got = _chunks(spark, "a b  c d e", lambda t: C.chunk_word_count(t, 2))
    assert got == [(0, "a b"), (1, "c d"), (2, "e")]
    got = _chunks(spark, "aaaa\n\nbbbb\n\ncccc", lambda t: C.chunk_semantic(t, 1, 8))
    assert got == [(0, "aaaa\n\nbbbb", 0, 10), (1, "cccc", 12, 16)]
    got = _chunks(spark, "aaaa\naaaa", lambda t: C.chunk_semantic(t, 1, 4))
    assert got == [(0, "aaaa", 0, 4), (1, "aaaa", 5, 9)]
    got = _chunks(spark, "abcdefghij", lambda t: C.chunk_multiscale(t, [8, 4]))
    assert [g[1] for g in got] == ["abcdefgh", "ij", "abcd", "efgh", "ij"]


def test_sentences_and_paragraphs(spark):
    got = _chunks(spark, "This is sentence one. This is sentence two.", C.chunk_sentences)
    assert got == [(0, "This is sentence one.", 0, 21), (1, "This is sentence two.", 22, 43)]
    got = _chunks(spark, "p1\n\n  \n p2 \n\n\np3\nstill p3", C.chunk_paragraphs)
    assert [g[1] for g in got] == ["p1", "p2 ", "p3\nstill p3"]


def test_smoothing_examples(spark):
    def arr(texts):
        pos, items = 0, []
        for i, t in enumerate(texts):
            items.append(F.struct(F.lit(i).alias("chunk_id"), F.lit(t).alias("chunk_text"),
                                  F.lit(pos).alias("start_idx"), F.lit(pos + len(t)).alias("end_idx")))
            pos += len(t)
        return F.array(*items)

    df = spark.range(1)
    got = df.select(F.inline(S.smooth_overlap(arr(["aa bb cc", "dd ee", "ff gg hh"]), 4, 4))).collect()
    assert [r.chunk_text for r in got] == ["aa bb ccdd", " ccdd eeff", " eeff gg hh"]
    got = df.select(F.inline(S.smooth_sentence_boundary(
        arr(["x", "end of one. Whole two. Start of", "y"])))).collect()
    assert got[1].chunk_text == "Whole two"


def _bodies(spark, base):
    return {r.doc_id: r.body for r in corpus.corpus_bodies(spark, base).collect()}


def test_smoothing_worked_by_hand(spark):
    rows = [(0, "One. Two thr", 0, 12), (1, "o thr. Four! Fi", 7, 22), (2, "no end here", 22, 33), (3, "x? Last one. ", 33, 46)]
    chunks = F.array(*[F.struct(F.lit(i).alias("chunk_id"), F.lit(t).alias("chunk_text"), F.lit(a).alias("start_idx"), F.lit(b).alias("end_idx"))
                       for i, t, a, b in rows])
    got = spark.range(1).select(F.inline(S.smooth_sentence_boundary(chunks))).collect()
    assert [r.chunk_text for r in got] == ["One", "Four", "no end here", "Last one. "]
    got = spark.range(1).select(F.inline(S.smooth_overlap(chunks, 6, 6))).collect()
    assert got[2].chunk_text == " Fino end herex?"
    assert [(r.start_idx, r.end_idx) for r in got] == [(a, b) for _, _, a, b in rows]


def test_smoothed_chunks_stay_in_their_text(spark, sf001):
    bodies = _bodies(spark, sf001)
    for r in corpus.smooth_sentence_boundary(spark, sf001).collect():
        assert r.chunk_text == bodies[r.doc_id][r.start_idx:r.end_idx]
    for r in corpus.smooth_overlap(spark, sf001).collect():
        assert bodies[r.doc_id][r.start_idx:r.end_idx] in r.chunk_text
        assert r.chunk_text in bodies[r.doc_id]
