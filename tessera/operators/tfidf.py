"""Term weighting: vocabularies, term frequencies and TF-IDF.

Weights are ``tf * ln((N + 1) / (df + 1))`` with ``N`` rows and ``df`` the rows
containing a term, not normalised. Fitting is an explicit step: it runs once,
and its result (a vocabulary of at most ``max_features`` rows, or a fitted
``IDFModel``) is applied afterwards, so weights depend only on the fitted data.

The vocabulary is bounded by ``max_features``, which is what makes broadcasting
it to the token join safe at any corpus size. Token rows are joined to it
without a shuffle and counted per document; when the input is already hash
partitioned by the document key, the counting needs no exchange either.
``weight_arrays`` counts inside each row and shuffles nothing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.patterns import let
from tessera.functions.stopwords import stop_words
from tessera.functions.text import split_ascii_whitespace

VOCABULARY_SCHEMA = StructType([
    StructField("term", StringType(), False),
    StructField("df", LongType(), False),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def corpus_tokens(text, stop_language: str | None = "english", extra_stop_words=()) -> Column:
    """Lowercased tokens between single ASCII whitespace characters, empties dropped,
    stop words removed; null text gives no tokens (an empty array)."""
    tokens = F.coalesce(split_ascii_whitespace(F.lower(_col(text))), F.array().cast("array<string>"))
    return remove_stop_tokens(tokens, stop_language, extra_stop_words)


def remove_stop_tokens(tokens, stop_language: str | None = "english", extra_stop_words=()) -> Column:
    """Drop tokens that are stop words (tokens are compared lowercased)."""
    tokens = _col(tokens)
    if stop_language is None and not extra_stop_words:
        return tokens
    words = list(stop_words(stop_language or "english", tuple(extra_stop_words)))
    if stop_language is None:
        words = [w.lower() for w in extra_stop_words]
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def with_ngrams(tokens, n_max: int = 2, n_min: int = 1) -> Column:
    """All n-grams of adjacent tokens for ``n_min <= n <= n_max``, joined by one space."""
    return let(_col(tokens), lambda t: _ngrams(t, n_max, n_min))


def _gram_at(tokens, n):
    return lambda i: F.concat_ws(" ", *[F.get(tokens, i + j) for j in range(n)])


def _ngrams(tokens, n_max, n_min):
    # Element access is constant-time, unlike ``slice``, which copies the array per call.
    m = F.size(tokens)
    parts = []
    for n in range(n_min, n_max + 1):
        if n == 1:
            parts.append(tokens)
            continue
        grams = F.transform(F.sequence(F.lit(0), F.greatest(m - n, F.lit(0))), _gram_at(tokens, n))
        parts.append(F.when(m >= n, grams).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


@dataclass
class VocabularyModel:
    """A fitted, pruned vocabulary: ``term``, ``rank``, ``df`` and ``idf`` per term."""

    vocabulary: DataFrame
    n_docs: int | None = None

    def term_counts(self, df: DataFrame, keys: Sequence[str], tokens) -> DataFrame:
        """``keys``, ``term``, ``tf`` and ``idf`` for every vocabulary term present."""
        exploded = df.select(*keys, F.explode(_col(tokens)).alias("term"))
        joined = exploded.join(F.broadcast(self.vocabulary.select("term", "idf")), "term")
        return joined.groupBy(*keys, "term").agg(
            F.count(F.lit(1)).alias("tf"), F.first("idf").alias("idf")
        )

    def term_frequencies(self, df: DataFrame, keys: Sequence[str], tokens,
                         binary: bool = False) -> DataFrame:
        counts = self.term_counts(df, keys, tokens)
        tf = F.lit(1).cast("long") if binary else F.col("tf")
        return counts.select(*keys, "term", tf.alias("tf"))

    def weights(self, df: DataFrame, keys: Sequence[str], tokens) -> DataFrame:
        """One row per (keys, term): ``weight = tf * idf``."""
        counts = self.term_counts(df, keys, tokens)
        return counts.select(*keys, "term", (F.col("tf") * F.col("idf")).alias("weight"))

    def weight_arrays(self, df: DataFrame, keys: Sequence[str], tokens) -> DataFrame:
        """Every row of ``df`` plus ``terms`` (ascending) and aligned ``weights``.

        ``keys`` tell the rows apart; a row without them gets no terms. A row holds all its
        tokens, so they are counted where the row is and nothing is shuffled.
        """
        # What each term weighs when it occurs once.
        single = self.weights(self.vocabulary.select(F.array("term").alias("words")), [], "words")
        known = sorted((r.asDict() for r in single.collect()), key=lambda r: r["term"])
        if not known:
            return df.withColumns({"terms": F.array().cast("array<string>"), "weights": F.array().cast("array<double>")})
        # The counter numbers the terms as they are ordered here, so its indices ascend with the terms.
        counter = CountVectorizerModel.from_vocabulary([r["term"] for r in known], inputCol="_words", outputCol="_counts")
        entries = F.from_json(F.lit(json.dumps(known)), "array<struct<term:string,weight:double>>")
        has_keys = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        words = F.coalesce(F.when(has_keys, _col(tokens)), F.array().cast("array<string>"))
        counts = F.unwrap_udt(F.col("_counts"))
        return counter.transform(df.withColumn("_words", words)).withColumns({
            "terms": F.transform(counts["indices"], lambda i: F.get(entries, i)["term"]),
            "weights": F.zip_with(counts["indices"], counts["values"], lambda i, tf: tf * F.get(entries, i)["weight"]),
        }).drop("_words", "_counts")


def fit_vocabulary(df: DataFrame, tokens, min_df: int = 5, max_df: float = 0.95,
                   max_features: int = 10000) -> VocabularyModel:
    """Fit a pruned vocabulary over the rows of ``df``.

    Terms in at least ``min_df`` rows and at most ``max_df`` of them (a fraction
    when below or equal to 1, a count otherwise) are kept; of those the
    ``max_features`` with the highest document frequency, ties by term in
    code-point order, ranked from 0.
    """
    spark = df.sparkSession
    n = df.count()
    limit = max_df * n if max_df <= 1 else max_df
    doc_freq = (
        df.select(F.explode(F.array_distinct(_col(tokens))).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        .where((F.col("df") >= min_df) & (F.col("df") <= F.lit(limit)))
    )
    top = doc_freq.orderBy(F.desc("df"), F.asc("term")).limit(max_features).collect()
    rows = [(r["term"], int(r["df"])) for r in top]
    local = spark.createDataFrame(rows, VOCABULARY_SCHEMA) if rows else \
        spark.createDataFrame([], VOCABULARY_SCHEMA)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("df"), F.asc("term"))) - 1
    )
    vocabulary = ranked.select(
        "term", F.col("rank").cast("int").alias("rank"), "df",
        F.log((F.lit(n) + 1) / (F.col("df") + 1)).cast(DoubleType()).alias("idf"),
    )
    return VocabularyModel(vocabulary, n)


@dataclass
class HashedTfidfModel:
    """TF-IDF over hashed term buckets (Spark ML ``HashingTF`` + fitted ``IDFModel``)."""

    hashing: HashingTF
    idf: object

    def transform(self, df: DataFrame) -> DataFrame:
        return self.idf.transform(self.hashing.transform(df))

    def bucket_weights(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """One row per (keys, bucket) with a weight above 0."""
        out = self.transform(df)
        vec = F.unwrap_udt(F.col(self.idf.getOutputCol()))
        pairs = out.select(*keys, F.explode(F.arrays_zip(
            vec["indices"].alias("bucket"), vec["values"].alias("weight"))).alias("p"))
        return pairs.select(*keys, F.col("p.bucket").cast("int").alias("bucket"),
                            F.col("p.weight").alias("weight")).where(F.col("weight") > 0)


def fit_hashed_tfidf(df: DataFrame, tokens_col: str, num_features: int = 10000,
                     min_doc_freq: int = 5, binary: bool = False,
                     use_idf: bool = True) -> HashedTfidfModel:
    """Hash tokens into ``num_features`` buckets (MurmurHash3, as Spark ML does) and fit IDF."""
    hashing = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features, binary=binary)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=min_doc_freq)
    if not use_idf:
        raise ValueError("use term_frequencies for counts without IDF")
    model = idf.fit(hashing.transform(df.select(tokens_col)))
    return HashedTfidfModel(hashing, model)
