"""Importance resampling: held-out labels, and the sample against a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.importance import resample, top_k


def test_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    kept = resample(docs, labels.where("doc_id % 4 != 1"))
    held = labels.where("doc_id % 4 = 1").join(docs, "doc_id")
    insult = F.lower("text").rlike("idiot|moron|scum|worthless|pathetic")
    share = lambda rows: rows.join(kept, "doc_id", "left_semi").count() / rows.count()
    assert share(held.where("quality = 1 AND toxic = 0")) > 0.97
    assert share(held.where((F.col("toxic") == 1) & insult)) < 0.1
    assert share(held.where("quality = 0")) < 0.35


def test_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    words = {r.doc_id for r in odd_docs.collect() if (r.text or "").encode().split()}
    assert {r.doc_id for r in resample(odd_docs, labels).collect()} <= words
    assert {r.doc_id for r in resample(odd_docs, labels.where("false")).collect()} == words
    assert resample(no_docs, labels).count() == 0


def test_top_k(spark):
    rows = spark.range(5000).select("id", F.pmod(F.xxhash64("id"), F.lit(997)).cast("double").alias("key")).cache()
    keys = sorted((r.key for r in rows.collect()), reverse=True)
    for k in (1, 7, 2500, 5000, 9000):
        cut = keys[min(k, 5000) - 1]
        assert sorted(r.key for r in top_k(rows, "key", k).collect()) == sorted(x for x in keys if x >= cut)
