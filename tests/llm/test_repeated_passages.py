"""Repeated passages against a look-up of every string of 100 bytes."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.repeated_passages import remove_repeats
from tessera.llm.suffix_array import suffix_array


def plain(docs, length=100):
    seen, out = set(), {}
    for doc, text in sorted((d, (t or "").encode()) for d, t in docs):
        covered = np.zeros(len(text) + 1, np.int8)
        for k in range(len(text) - length + 1):
            string = text[k:k + length]
            if string in seen:
                covered[k:k + length] = 1
            seen.add(string)
        out[doc] = (int(covered.sum()), int((np.diff(covered, prepend=0) == 1).sum()), bytes(np.frombuffer(text, np.uint8)[covered[:-1] == 0]))
    return out


def found(table):
    return {r.doc_id: (sum(s.end - s.begin for s in r.spans), len(r.spans), bytes(r.text)) for r in remove_repeats(table).collect()}


def test_odd_documents(spark, odd_docs, no_docs, make_text):
    rng, long = random.Random(3), make_text(9, 300)
    more = [(1000 + k, make_text(k, rng.randint(0, 30)) + long[(a := rng.randint(0, 900)):a + rng.randint(90, 500)] + "é😀" * rng.randint(0, 60)) for k in range(60)]
    more += [(-5, "ab" * 300), (2000, "x" * 99), (2001, "x" * 100), (2002, "x" * 101), (2003, long + long), (-7, long[50:149]), (-6, long[50:151])]
    docs = odd_docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    assert found(docs.repartition(5)) == plain([(r.doc_id, r.text) for r in docs.collect()])
    assert remove_repeats(no_docs).count() == 0


def test_repeated_and_missing_ids(spark, make_text):
    text, other = make_text(1, 80), make_text(2, 80)
    rows = remove_repeats(spark.createDataFrame([(None, text), (1, text), (2, text), (2, text), (3, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.text)) for r in rows) == [(0, 0), (1, len(text)), (2, 0), (2, 0), (3, 0)]
    # What occurs first in a row with a repeated id is removed later on, the row without an id included.
    docs = [(None, "last" + other), (5, "five" + other), (2, text), (2, other), (1, "one " + text[:300])]
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 9, bytes(r.text).decode()) for r in rows) == sorted(
        [(1, "one " + text[:300]), (2, text[300:]), (2, other), (5, "five"), (9, "last")])


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(docs) == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_suffix_order():
    rng = random.Random(0)
    for _ in range(200):
        text = bytes(rng.choice(b"\x00\x01ab"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 90)))
        order = suffix_array(np.frombuffer(text, np.uint8), 100).tolist()
        after = [text[k:].ljust(100, b"\0") for k in order]
        assert sorted(order) == list(range(len(text))) and after == sorted(after)
