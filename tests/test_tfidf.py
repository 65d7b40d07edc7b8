"""Vocabulary fitting and weighting."""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tessera.operators.tfidf import corpus_tokens, fit_vocabulary, with_ngrams
from tessera.plans import corpus


def test_weights_worked_example(spark):
    docs = spark.createDataFrame([(1, ["x", "x", "y"]), (2, ["y", "z"])], "doc_id long, tokens array<string>")
    model = fit_vocabulary(docs, "tokens", min_df=1, max_df=1.0)
    got = {(r.doc_id, r.term): r.weight for r in model.weights(docs, ["doc_id"], "tokens").collect()}
    assert math.isclose(got[(1, "x")], 2 * math.log(1.5))
    assert got[(1, "y")] == 0.0
    assert math.isclose(got[(2, "z")], math.log(1.5))


def test_weight_arrays_of_odd_rows_without_a_shuffle(spark):
    rows = [(1, 0, ["b", "a", "b", "é", "𝒳"]), (1, 1, []), (2, 0, None), (None, 0, ["a"]), (3, 0, ["ﬀ", "𝒳", "a", "rare"])]
    chunks = spark.createDataFrame(rows, "doc_id long, chunk_id int, tokens array<string>")
    model = fit_vocabulary(chunks, F.array_remove("tokens", "rare"), min_df=1, max_df=1.0)
    weighted = model.weight_arrays(chunks, ["doc_id", "chunk_id"], "tokens")
    got = {(r.doc_id, r.chunk_id): (r.terms, r.weights) for r in weighted.collect()}
    idf = {r.term: r.idf for r in model.vocabulary.collect()}
    assert got == {
        (1, 0): (["a", "b", "é", "𝒳"], [idf["a"], 2 * idf["b"], idf["é"], idf["𝒳"]]),
        (3, 0): (["a", "ﬀ", "𝒳"], [idf["a"], idf["ﬀ"], idf["𝒳"]]),
        (1, 1): ([], []), (2, 0): ([], []), (None, 0): ([], []),
    }
    assert "Exchange" not in weighted._jdf.queryExecution().executedPlan().toString()


def test_weight_arrays_with_an_empty_vocabulary(spark):
    chunks = spark.createDataFrame([(1, ["a"])], "doc_id long, tokens array<string>")
    weighted = fit_vocabulary(chunks, "tokens", min_df=5).weight_arrays(chunks, ["doc_id"], "tokens")
    assert [tuple(r) for r in weighted.collect()] == [(1, ["a"], [], [])]


def test_vocabulary_order_and_pruning(spark):
    rows = [(i, ["common", "mid"] if i < 6 else ["common"]) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    vocab = fit_vocabulary(docs, "tokens", min_df=5, max_df=0.95).vocabulary.collect()
    assert [(r.term, r.rank, r.df) for r in vocab] == [("mid", 0, 6)]


def test_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("The  Cat\tsat ON the mat",), (None,)], "t string")
    toks = [r[0] for r in df.select(corpus_tokens("t")).collect()]
    assert toks == [["cat", "sat", "mat"], []]
    grams = df.select(with_ngrams(corpus_tokens("t"), 2)).first()[0]
    assert grams == ["cat", "sat", "mat", "cat sat", "sat mat"]


def test_hashed_buckets_match_spark_hashing(spark, sf001):
    out = corpus.tfidf_hashed(spark, sf001)
    docs = corpus.corpus_bodies(spark, sf001).select("doc_id", corpus_tokens("body").alias("tokens"))
    n = docs.count()
    single = docs.select("doc_id", F.explode("tokens").alias("t")).select("doc_id", "t", F.array("t").alias("one"))
    hashed = HashingTF(inputCol="one", outputCol="v", numFeatures=10000).transform(single)
    buckets = hashed.select("doc_id", "t", F.unwrap_udt("v")["indices"][0].alias("bucket"))
    tf = buckets.groupBy("doc_id", "bucket").agg(F.count(F.lit(1)).alias("tf"))
    df_b = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    expected = tf.join(df_b, "bucket").where("df >= 5").select(
        "doc_id", "bucket", (F.col("tf") * F.log((F.lit(n) + 1) / (F.col("df") + 1))).alias("w"))
    want = {(r.doc_id, r.bucket): r.w for r in expected.collect() if r.w > 0}
    got = {(r.doc_id, r.bucket): r.weight for r in out.collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in got)


def test_ngram_weights_use_vocabulary(spark, sf001):
    out = corpus.tfidf_ngrams(spark, sf001)
    terms = {r.term for r in out.select("term").distinct().collect()}
    assert any(" " in t for t in terms)
    assert len(terms) <= 10000
