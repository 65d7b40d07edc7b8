"""Search: approximate recall, keyword scores against a brute force, PCA against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest


def _tokens(text):
    return [t for t in text.lower().split() if t]


def test_grid_search_tells_very_close_records_apart(spark):
    from tessera.operators import vectors

    rng = np.random.default_rng(5)
    base = rng.normal(size=8) * 1000
    vecs = [base + rng.normal(size=8) * 10.0 ** -(k % 7) for k in range(200)] + [base, base]
    records = spark.createDataFrame([(k, k // 3, v.tolist()) for k, v in enumerate(vecs)], "rec_id long, owner long, embedding array<double>")
    wanted = [base + rng.normal(size=8) * 1e-6 for _ in range(150)] + [base]
    queries = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(wanted)], "query_id long, embedding array<double>")
    expected = set()
    for q, query in enumerate(wanted):
        distance = [float(np.sqrt(np.square(v - query).sum())) for v in vecs]
        best = sorted(min((distance[k], owner, k) for k in range(3 * owner, min(3 * owner + 3, len(vecs)))) for owner in range(68))
        expected |= {(q, rank, owner, k) for rank, (_, owner, k) in enumerate(best[:5], 1)}
    found = vectors.nearest_in_grid(records, queries, 5, group="owner")
    assert {(r.query_id, r["rank"], r.owner, r.rec_id) for r in found.collect()} == expected
