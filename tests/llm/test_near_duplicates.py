"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_duplicates as near
from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.signature_tree import can_be_similar, folded, long_bitmap, similar_pairs, widths


def shingles(text):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, percent=80):
    """Every document compared with every other."""
    sets = [shingles(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min(r["doc_id"] for r, h in zip(rows, group) if g == h) for g in group}
    return sorted((r["doc_id"], len(s), lowest[g]) for r, s, g in zip(rows, sets, group))


def test_odd_documents(odd_docs):
    assert sorted(map(tuple, near_duplicates(odd_docs).collect())) == all_pairs(odd_docs.collect())


def test_repeated_rows_and_lower_similarity(odd_docs):
    twice = odd_docs.unionByName(odd_docs.where("doc_id < 20"))
    found = sorted(map(tuple, near_duplicates(twice, percent=50).collect()))
    assert found == all_pairs(twice.collect(), 50)


def test_no_documents(no_docs):
    out = near_duplicates(no_docs)
    assert out.columns == ["doc_id", "n_shingles", "component_id"] and out.count() == 0


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == all_pairs(docs.select("doc_id", "text").collect())


def test_tree_misses_no_pair():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, k, False), rng.integers(0, 2**63, 30).astype(np.uint64)]))
            for k in rng.integers(150, 300, 90)]
    bits = np.array([folded(long_bitmap(s), 1024) for s in sets])
    groups = np.arange(90) // 2
    found = {tuple(sorted(p)) for i, j in similar_pairs(np.array([len(s) for s in sets]), bits, groups, 60)
             for p in zip(i.tolist(), j.tolist())}
    for i in range(90):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if groups[i] != groups[j] and 160 * shared >= 60 * (len(sets[i]) + len(sets[j])):
                assert (j, i) in found
    assert all(groups[i] != groups[j] for i, j in found)


@pytest.mark.parametrize("pairs", [[(k, k + 1) for k in range(40)], [(9, k) for k in range(9)] + [(20, 21), (21, 20), (3, 3)], []])
def test_components(spark, pairs):
    links = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    group = {x: x for p in pairs if p[0] != p[1] for x in p}
    for _ in group:
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert got == group


def test_long_bitmaps_keep_every_similar_pair():
    random = np.random.default_rng(1)
    for size in (1, 5, 120, 1000, 9000):
        base = random.integers(0, 1 << 63, size, dtype=np.uint64)
        other = random.integers(0, 1 << 63, size, dtype=np.uint64)
        for kept in range(size * 80 // 100, size + 1, max(1, size // 20)):
            # A part of a set has the similarity kept / size with it.
            part = base[:kept]
            if 100 * kept >= 80 * size and kept:
                assert can_be_similar(long_bitmap(base), long_bitmap(part), size, kept, 80)
        if size >= 120:
            assert not can_be_similar(long_bitmap(base), long_bitmap(other), size, size, 80)
            half = np.concatenate([base[:size // 2], other[size // 2:]])
            assert not can_be_similar(long_bitmap(base), long_bitmap(half), size, size, 80)


@pytest.mark.parametrize("percent", [10, 50, 80, 100])
def test_similar_sets_meet_at_one_width(percent):
    for size in [*range(1, 700), 1023, 1024, 1025, 5000, 8191, 8192, 8193]:
        assert 2 * size <= max(widths(size, percent)) <= 8 * len(long_bitmap(np.arange(size, dtype=np.uint64)))
        for larger in {size, size * 100 // percent}:
            assert set(widths(size, percent)) & set(widths(larger, percent))


def test_large_sets_with_a_common_passage_do_not_leave_the_tree():
    random = np.random.default_rng(3)
    passage = random.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = [np.concatenate([passage, random.integers(0, 1 << 63, n, dtype=np.uint64)]) for n in range(1600, 1700)]
    bits = np.array([folded(long_bitmap(s), 4096) for s in sets])
    assert not list(similar_pairs(np.array([len(s) for s in sets]), bits, np.arange(100), 80))


def test_many_near_copies_below_the_similarity_do_not_leave_the_tree(spark):
    """Texts made up for the test: each changes six other words of one source, so that most pairs just miss the similarity."""
    random = np.random.default_rng(4)
    texts = []
    for row in range(90):
        changed = set((random.choice(90, 6, False) * 5).tolist())
        texts.append(" ".join(f"w{k}x{row}" if k in changed else f"w{k}" for k in range(450)))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "CAST(text AS BINARY) AS text")
    groups = near._with_hubs(near._groups(docs, 5, 80))
    none = spark.createDataFrame([], "node long, component long")
    found = near._unconnected_pairs(groups, none, near._sets(docs, 5), 80).count()
    sets = [shingles(t) for t in texts]
    alike = [len(a & b) / len(a | b) for i, a in enumerate(sets) for b in sets[:i]]
    assert sum(x >= 0.8 for x in alike) <= found <= sum(x >= 0.77 for x in alike) < len(alike) / 2


def test_filter_before_a_join_keeps_every_wanted_row(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("IF(id % 7 = 0, NULL, id) AS id", "id AS other")
    wanted = rows.where("other % 5 = 0").select("id")
    for bits in (64, 1 << 20):
        monkeypatch.setattr(near, "FILTER_BITS", bits)
        kept = near._likely_in(rows, wanted, ["id"])
        assert kept.columns == rows.columns
        assert rows.where("other % 5 = 0").exceptAll(kept).count() == 0
    assert kept.where("id IS NOT NULL").count() < 1000
