"""Mixing: targets against a plain redistribution, and what is taken against the targets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.llm.mixing import mix_blocks, source_targets, words_taken


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what is above a limit is shared again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if share[s] > most * sizes[s] and s not in full}
        if not over:
            return share
        full |= over


def test_targets(spark):
    sizes = {"a": 10, "b": 5000, "c": 30, "B": 900, None: 400, "é": 0, "d": 2000}
    rows = [(s, n - n // 3) for s, n in sizes.items()] + [(s, n // 3) for s, n in sizes.items()]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert {s: round(t, 6) for s, t in got.items()} == {s: round(t, 6) for s, t in plain_targets(sizes).items()}


def check(docs, rows):
    sizes = Counter()
    for d in docs:
        sizes[d["source"]] += len((d["text"] or "").encode().split())
    targets, taken, source = plain_targets(sizes), defaultdict(int), {d["doc_id"]: d["source"] for d in docs}
    assert sorted(r.doc_id for r in rows) == sorted(d["doc_id"] for d in docs)
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 * (1 + targets[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    for s, t in targets.items():
        assert abs(taken[s] - t) <= 64 + 1e-6 * t


def test_odd_documents(odd_docs):
    out = words_taken(odd_docs)
    rows = out.collect()
    check(odd_docs.collect(), rows)
    assert sorted(rows) == sorted(words_taken(odd_docs.repartition(5)).collect())


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(docs.select("doc_id", "source", "text").collect(), words_taken(docs).collect())


def test_blocks_are_used_evenly(spark):
    docs = spark.createDataFrame([(k, "a" if k % 3 else None, k % 40) for k in range(300)], "doc_id long, source string, size long")
    targets = source_targets(docs, (1, 6))
    uses = mix_blocks(docs, targets, shards=4, block_words=16).select("source", "slot", "block", "shard").distinct()
    per_block = uses.groupBy("source", "block").count().groupBy("source").agg(F.max("count") - F.min("count"))
    assert all(r[1] <= 1 for r in per_block.collect())
    assert uses.select("source", "slot").distinct().count() == uses.count()
    assert uses.select("shard").distinct().count() == 4


def test_slots_are_not_sent_to_every_task(spark):
    docs = spark.createDataFrame([(k, "a", 4000) for k in range(300)], "doc_id long, source string, size long")
    mix = mix_blocks(docs, source_targets(docs))
    rows = mix.count()
    assert rows >= 300 * 4000 // 64
    mix.collect()
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan.split("Initial Plan")[0]).group() == "SortMergeJoin"


def test_no_documents(no_docs):
    assert words_taken(no_docs).columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert words_taken(no_docs).count() == 0
