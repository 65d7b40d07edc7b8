"""Domain jobs: stage counts, resume equals a straight run, HR mapping, domain filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import domain


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_equals_straight_run(spark, sf001):
    same_multiset(domain.docs_checkpoint_resume(spark, sf001), domain.admin_docs_job(spark, sf001))


def test_stage_counts_come_from_the_run(spark, sf001):
    counts = dict(tuple(r) for r in domain.stage_row_counts(spark, sf001).collect())
    docs = spark.read.parquet(f"{sf001}/corpus_docs.parquet")
    admin = docs.where(F.lower(F.trim("domain")) == "admin").select("doc_id").distinct().count()
    chunks = domain.admin_docs_job(spark, sf001).count()
    assert counts == {"extracted": admin, "preprocessed": admin, "chunked": chunks,
                      "embedded": chunks, "loaded": chunks}


def test_hr_with_empty_mapping_is_admin_rules_on_hr(spark, sf001):
    hr = domain.hr_docs_job(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/corpus_docs.parquet")
    hr_ids = docs.where(F.lower(F.trim("domain")) == "hr").select("doc_id").distinct()
    assert hr.select("doc_id").distinct().join(hr_ids, "doc_id", "left_anti").count() == 0
    mapped = domain.hr_docs_job(spark, sf001, term_mapping=[(["the"], "THE")])
    assert mapped.count() == hr.count()


def test_chunk_rows_are_consistent(spark, sf001):
    for out in (domain.finance_docs_job(spark, sf001), domain.it_tickets_job(spark, sf001)):
        rows = out.collect()
        assert rows
        for r in rows:
            assert len(r.terms) == len(r.weights) and r.terms == sorted(r.terms)
            assert len(r.chunk_text) == r.end_idx - r.start_idx
