"""Plan shape: per-document work adds no shuffle, CDC is one aggregation, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from tessera.plans import corpus


def physical(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") \
        + plan.count("Exchange RoundRobinPartitioning") + plan.count("Exchange SinglePartition")


@pytest.mark.parametrize("job", [
    corpus.chunk_sliding, corpus.chunk_word_aligned, corpus.chunk_semantic, corpus.chunk_sentences,
    corpus.chunk_paragraphs, corpus.chunk_multiscale, corpus.chunk_first_valid, corpus.chunk_word_count,
    corpus.smooth_overlap, corpus.smooth_sentence_boundary, corpus.clean_chain, corpus.tokenize,
])
def test_chunking_and_cleaning_shuffle_only_to_drop_copies(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert shuffles(plan) <= 2  # the de-duplication exchange, seen in the initial and final AQE plans
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<doc_id:bigint,body:string>" in plan
