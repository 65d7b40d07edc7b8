"""The corpus pipeline: what each stage must drop and keep."""

from __future__ import annotations

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    insult = F.lower("text").rlike("idiot|moron|scum|worthless|pathetic")
    after = {}
    for name, stage in pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf001).cache()
        after[name] = docs
        if name != "sharding":
            assert docs.columns == before.columns and docs.count() > 0
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    good = after["quality"]
    assert good.where(~insult).count() > 0.8 * docs.sparkSession.read.parquet(f"{sf001}/documents.parquet").where(~insult).count()
    unique = after["near duplicates"]
    assert unique.select("text").distinct().count() == unique.count() > 0.8 * good.select("text").distinct().count()
    assert after["decontamination"].count() > 0.9 * unique.count()
    assert docs.count() == after["mixing"].count() and docs.select("shard").distinct().count() == pipeline.SHARDS


def test_odd_documents(spark, odd_docs, tmp_path):
    folder = str(tmp_path)
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, "one two three four five six"), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = pipeline.run(spark, folder)
    assert out.columns[:5] == odd_docs.columns and out.count() > 0
    docs = odd_docs.where("false")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark, make_text):
    a, b, c = (make_text(k, 80) for k in (1, 2, 3))
    rows = [(1, a), (1, a), (2, b), (3, c), (3, b), (None, a), (None, c), (None, make_text(4, 80)), (None, make_text(4, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 9, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c), (9, make_text(4, 80))])


def test_benchmark_passages_are_dropped_whatever_the_ids(spark, make_text, tmp_path):
    passage, clean = make_text(5, 40), make_text(6, 60)
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, clean), (1, "so " + passage), (None, clean + " " + passage), (None, clean), (None, None)]
    kept = pipeline.without_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted((r.doc_id or 9, r.text or "") for r in kept) == [(1, clean), (9, ""), (9, clean)]


def test_quality_is_judged_by_row(spark, make_text, tmp_path):
    good = make_text(5, 60)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, good), (1, " "), (None, good), (None, ""), (None, None)], "doc_id long, text string")
    assert {r.text for r in pipeline.good_quality(spark, docs, str(tmp_path)).collect()} == {good}
