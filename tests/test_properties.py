"""Property tests over random texts: chunk offsets, rule equivalence, no lost text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import chunking as C

# Random texts drawn from a small alphabet rich in separators, so cuts land everywhere.
ALPHABET = st.sampled_from(list("ab cé.!?\n\t") + [" ", "́"])
TEXTS = st.lists(st.text(ALPHABET, max_size=60), min_size=1, max_size=40)


def _rows(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {}
    for r in df.select("id", F.inline(expr(F.col("t")))).collect():
        got.setdefault(r.id, []).append(r)
    return got


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_snap_alignment_loses_no_text(spark, texts):
    got = _rows(spark, texts, lambda t: C.chunk_word_aligned(t, 6, 0, "snap"))
    for i, text in enumerate(texts):
        rows = sorted(got.get(i, []), key=lambda r: r.chunk_id)
        covered = set()
        for r in rows:
            assert r.chunk_text == text[r.start_idx:r.end_idx]
            covered.update(range(r.start_idx, r.end_idx))
        assert covered == set(range(len(text)))
