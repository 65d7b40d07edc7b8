"""Token-level dictionary work: lemmas, stems and word vectors.

Texts are exploded to ``(document, position, token)`` rows and joined to a
dictionary. A dictionary is broadcast only when a count proves it small;
otherwise the join is a regular shuffle join. Documents are reassembled with
their tokens in position order. Exploding keeps a document's rows in the
partition the document was in, so when documents arrive hash-partitioned by key
the regrouping needs no further exchange.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.porter import stem as porter_stem
from tessera.functions.shipping import ship_by_value
from tessera.functions.text import split_whitespace
from tessera.session import checkpointed

ship_by_value(__name__)

BROADCAST_ROWS = 2_000_000


def _maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df


def _positions(docs: DataFrame, key: str, text_col: str, extra=()) -> DataFrame:
    return docs.select(key, *extra, F.posexplode(split_whitespace(text_col)).alias("pos", "token"))


def _reassemble(docs: DataFrame, key: str, text_col: str, tokens: DataFrame, out_col: str) -> DataFrame:
    joined = tokens.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", "out"))).alias("_t"))
    out = docs.join(joined, key, "left")
    text = F.array_join(F.transform(F.coalesce("_t", F.array()), lambda s: s["out"]), " ")
    empty = F.col(text_col).isNull() | (F.col(text_col) == "")
    return out.select(key, F.when(empty, F.lit(None)).otherwise(text).alias(out_col))


def lemmatize(docs: DataFrame, lexicon: DataFrame, key: str = "doc_id", text_col: str = "body",
              lang_col: str = "lang", default_lang: str = "en", out_col: str = "cleaned_text") -> DataFrame:
    """Replace each whitespace token by its lemma for the document's language, if known."""
    docs = docs.select(key, text_col, F.coalesce(F.col(lang_col), F.lit(default_lang)).alias("_lang"))
    lemmas = lexicon.where(F.col("lemma").isNotNull()) \
        .select(F.col("word").alias("token"), F.col("lang").alias("_lang"), "lemma") \
        .dropDuplicates(["token", "_lang"])
    toks = _positions(docs, key, text_col, ["_lang"]).join(_maybe_broadcast(lemmas), ["token", "_lang"], "left")
    toks = toks.select(key, "pos", F.coalesce("lemma", "token").alias("out"))
    return _reassemble(docs, key, text_col, toks, out_col)


def stem_tokens(docs: DataFrame, key: str = "doc_id", text_col: str = "body",
                out_col: str = "cleaned_text") -> DataFrame:
    """Replace each lowercased whitespace token by its Porter stem.

    The distinct vocabulary is stemmed once (Arrow batches of tokens), then
    joined back to the token positions.
    """
    toks = _positions(docs.select(key, text_col), key, text_col) \
        .withColumn("token", F.lower("token"))

    @F.pandas_udf(StringType())
    def _stem(words: pd.Series) -> pd.Series:
        return words.map(porter_stem)

    vocab = toks.select("token").distinct()
    stems = vocab.select("token", _stem("token").alias("out"))
    stems = _maybe_broadcast(stems.transform(checkpointed))
    joined = toks.join(stems, "token").select(key, "pos", "out")
    return _reassemble(docs.select(key, text_col), key, text_col, joined, out_col)


def mean_word_vectors(docs: DataFrame, vectors: DataFrame, dim: int, key: str = "doc_id",
                      text_col: str = "body", lang_col: str = "lang", default_lang: str = "en") -> DataFrame:
    """Mean of the word vectors found for a document's tokens, with the number found.

    Each occurrence counts; tokens without a vector are skipped. No token found
    gives a null embedding and ``n_found`` 0. The mean is ``dim`` plain
    aggregates, so it is combined on the map side like any sum.
    """
    docs = docs.select(key, text_col, F.coalesce(F.col(lang_col), F.lit(default_lang)).alias("_lang"))
    table = vectors.where(F.col("vector").isNotNull() & (F.size("vector") == dim)) \
        .select(F.col("word").alias("token"), F.col("lang").alias("_lang"), "vector") \
        .dropDuplicates(["token", "_lang"])
    toks = _positions(docs, key, text_col, ["_lang"]).join(_maybe_broadcast(table), ["token", "_lang"])
    means = toks.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_found"),
        *[F.avg(F.col("vector")[i].cast("double")).alias(f"_d{i}") for i in range(dim)],
    ).select(key, "n_found", F.array(*[F.col(f"_d{i}") for i in range(dim)]).alias("embedding"))
    out = docs.select(key).join(means, key, "left")
    return out.select(key, F.coalesce("n_found", F.lit(0)).cast("long").alias("n_found"), "embedding")
