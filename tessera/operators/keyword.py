"""Keyword search over TF-IDF postings.

A postings table holds one ``(term, record, weight)`` row per vocabulary term in
a record. Scoring a query joins its few weighted terms (broadcast, bounded by the
query table) to the postings on ``term``, so only records sharing a term are
touched; dot products are summed per (query, record) and divided by the norms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tfidf import VocabularyModel
from tessera.operators.vectors import fits_broadcast, maybe_broadcast, top_k_per_group


def record_norms(postings: DataFrame, key: str) -> DataFrame:
    return postings.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_rnorm"))


def keyword_top_k(model: VocabularyModel, postings: DataFrame, queries: DataFrame, tokens,
                  key: str = "rec_id", query_id: str = "query_id", k_col: str = "k") -> DataFrame:
    """Per query the ``k`` records of highest cosine similarity, ties by record key.

    Queries are weighted with the same fitted vocabulary; their weighted terms
    are broadcast to the postings join when the query count is within the bound,
    and shuffle-joined otherwise. Records and queries
    whose vector is zero score nothing and are left out; every other record
    scores, so when fewer than ``k`` records share a term with a query, records
    of score 0 follow in key order. Those come from the first ``max k`` records
    by key, a bounded list attached to each query as a literal array, so there is
    no cross join.
    """
    small = fits_broadcast(queries)
    qw = model.weights(queries, [query_id], tokens).withColumnRenamed("weight", "_qw")
    qn = qw.groupBy(query_id).agg(F.sqrt(F.sum(F.col("_qw") * F.col("_qw"))).alias("_qnorm"))
    dots = maybe_broadcast(qw, small).join(postings, "term") \
        .groupBy(query_id, key).agg(F.sum(F.col("_qw") * F.col("weight")).alias("_dot"))
    norms = record_norms(postings, key)
    scored = dots.join(norms, key).join(maybe_broadcast(qn, small), query_id) \
        .select(query_id, key, (F.col("_dot") / (F.col("_qnorm") * F.col("_rnorm"))).alias("score"))
    ks = queries.select(query_id, F.col(k_col).alias("_k"))
    kmax = int(ks.agg(F.max("_k")).first()[0] or 0)
    first_ids = [r[0] for r in norms.where(F.col("_rnorm") > 0).select(key).orderBy(key).limit(kmax).collect()]
    if first_ids:
        fill = qn.where(F.col("_qnorm") > 0).select(
            query_id, F.explode(F.array(*[F.lit(i) for i in first_ids])).alias(key))
        fill = fill.join(scored.select(query_id, key), [query_id, key], "left_anti") \
            .select(query_id, key, F.lit(0.0).alias("score"))
        scored = scored.unionByName(fill)
    ranked = top_k_per_group(scored, query_id, [F.desc("score"), F.col(key)], kmax, ks, small)
    return ranked.select(query_id, "rank", key, "score")
