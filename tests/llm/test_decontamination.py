"""Benchmark passages against a comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.decontamination import RADIUS, find_passages, near_fingerprints, shingles_of, simhash, words_of


def words(text):
    return [w.lower() for w in (text or "").encode().split()]


def similarity(a, b):
    a, b = (Counter(tuple(x[k:k + 5]) for k in range(len(x) - 4)) for x in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def every_window(docs, items):
    best = {}
    for doc, text in docs:
        d = words(text)
        for item, passage in items:
            p = words(passage)
            if len(p) >= 5 and len(d) >= 5:
                top = max(similarity(d[k:k + len(p)], p) for k in range(max(1, len(d) - len(p) + 1)))
                if top >= 0.8:
                    best[doc, item] = round(top, 9)
    return best


def test_against_every_window(spark, make_text):
    items = [(k, make_text(100 + k, 12 + 4 * k)) for k in range(10)] + [(50, "too short"), (51, None), (52, make_text(100, 12)), (None, make_text(3, 20))]
    docs, rng = [], random.Random(1)
    for k in range(60):
        passage = items[k % 10][1].split(" ")
        if k % 3 == 1:
            passage[-rng.randint(1, 3)] = "changed"
        if k % 3 == 2:
            passage.insert(rng.randint(0, 2), "added")
        cut = rng.randint(0, 30)
        docs.append((k, " ".join([make_text(200 + k, cut), *passage, make_text(300 + k, rng.randint(0, 30))]).upper()))
    docs += [(70, None), (71, ""), (72, items[9][1][:-3]), (73, items[4][1] + " " + items[4][1]), (74, "a b c d e " * 400)]
    table = spark.createDataFrame(docs + docs[:3], "doc_id long, text string").withColumn("words", F.lit(1)).withColumn("n_words", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(table, bench).collect()
    want = every_window(docs, [x for x in items if x[0] is not None])
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows} == want
    assert len(rows) == len(want) > 40
    assert find_passages(table.where("false"), bench).count() == find_passages(table, bench.where("false")).count() == 0


def test_all_fingerprints_in_radius(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(6)]
    left = [sum(1 << b for b in rng.sample(range(64), k % 20)) ^ base[k % 6] for k in range(150)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = lambda xs, side: spark.createDataFrame([(k, signed(x)) for k, x in enumerate(xs)], f"{side} long, {side}_bits long")
    got = {(r.left, r.right) for r in near_fingerprints(table(left, "left"), table(base, "right")).collect()}
    assert got == {(i, j) for i, x in enumerate(left) for j, y in enumerate(base) if (x ^ y).bit_count() <= RADIUS}


def test_similar_windows_with_distant_fingerprints(spark, make_text):
    """One word changed in items of 50 words: some fingerprints differ in more bits than the radius."""
    items, docs = [], []
    for k in range(1500):
        text = make_text(1000 + k, 50).split(" ")
        items.append((k, " ".join(text)))
        docs.append((k if k % 2 else None, k, " ".join([*text[:20], "changed", *text[21:]])))
    bits = lambda c: simhash(shingles_of(words_of(c)))
    pairs = spark.createDataFrame([(k, a, b) for (k, a), (_, _, b) in zip(items, docs, strict=True)], "k long, a string, b string")
    far = {r.k for r in pairs.where(F.bit_count(bits("a").bitwiseXOR(bits("b"))) > RADIUS).collect()}
    assert far
    near = far | set(range(20))
    found = find_passages(spark.createDataFrame([(d, t) for d, k, t in docs if k in near], "doc_id long, text string"),
                          spark.createDataFrame([x for x in items if x[0] in near], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k if k % 2 else None, k) for k in near}


def test_real_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in find_passages(docs, items).collect()}
    texts = [(r.doc_id, " ".join(r.text.lower().split())) for r in docs.collect() if r.text]
    exact = {(d, r.item_id) for r in items.collect() for d, t in texts if " ".join(r.text.lower().split()) in t}
    assert exact and exact <= found and len(found) < 60
