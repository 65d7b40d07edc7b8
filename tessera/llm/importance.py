"""Quality by importance resampling: how much likelier a text is as target text than as raw text.

Two generative models, of documents labelled good and of all documents, give each hashed
word and pair of words its probability. The logarithm of their ratio, summed over what a
document holds, is its weight. Documents are then drawn by weight without replacement:
with a Gumbel variable added to each logarithm, the largest sums are such a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import WORDS_AND_MARKS, ngram_hashes, tokenize
from tessera.session import checkpointed

BUCKETS = 1 << 16
# The generative models are fitted on at most so many target documents, and on all raw ones.
TARGET_DOCUMENTS = 50_000
# A ratio counts if the two models differ by so many standard deviations, for words and for pairs.
_SIGNIFICANT = (4.0, 6.0)


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, buckets, rows): each row's distinct words and pairs, in two ranges of buckets."""
    for tokens in tokenize(column, WORDS_AND_MARKS):
        pairs, at = ngram_hashes(tokens, 2)
        count = len(tokens.starts) - 1
        rows = np.concatenate([np.repeat(np.arange(count), np.diff(tokens.starts)), np.repeat(np.arange(count), np.diff(at))])
        buckets = np.concatenate([tokens.hashes % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)]).astype(np.int64)
        both = np.sort(rows * (2 * BUCKETS) + buckets)
        both = both[np.diff(both, prepend=-1) > 0]
        yield tokens.first, both % (2 * BUCKETS), both // (2 * BUCKETS)


def fit_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The logarithm of target over raw probability for each bucket; 0 where the two don't differ clearly.

    ``docs`` has ``id`` and ``text`` (binary), ``target`` the ids of target documents.
    """
    chosen = target.select(F.col("id").alias("of")).where("of IS NOT NULL").distinct()
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("of"), "of").limit(TARGET_DOCUMENTS))
    marked = docs.join(chosen, F.col("id") == F.col("of"), "left").select("text", F.col("of").isNotNull().alias("target"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            is_target = batch["target"].to_numpy(zero_copy_only=False)
            for first, buckets, rows in _features(batch["text"]):
                raw += np.bincount(buckets, minlength=2 * BUCKETS)
                good += np.bincount(buckets[is_target[first + rows]], minlength=2 * BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(good[seen])], ["bucket", "raw", "good"])

    counts = marked.mapInArrow(run, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    table = counts.toArrow()
    raw, good = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    raw[table["bucket"].to_numpy()], good[table["bucket"].to_numpy()] = table["raw"].to_numpy(), table["good"].to_numpy()
    ratios = np.zeros(2 * BUCKETS)
    for part, significant in zip((slice(0, BUCKETS), slice(BUCKETS, None)), _SIGNIFICANT, strict=True):
        n, m = raw[part].sum(), good[part].sum()
        if m:
            expected = raw[part] * m / n
            clear = np.abs(good[part] - expected) > significant * np.sqrt(expected * (1 - m / n) + 1)
            log_ratio = np.log((good[part] + 1) / (m + BUCKETS)) - np.log((raw[part] + 1) / (n + BUCKETS))
            ratios[part] = np.where(clear, log_ratio, 0)
    return ratios


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``n_features`` and ``log_weight`` in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, counts = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for first, buckets, rows in _features(batch["text"]):
                if len(rows):
                    n = int(rows[-1]) + 1
                    weights[first:first + n] = np.bincount(rows, shared.value[buckets])
                    counts[first:first + n] = np.bincount(rows)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(counts), pa.array(weights)], [*others, "n_features", "log_weight"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, "text").mapInArrow(run, f"{kinds}, n_features long, log_weight double")


def top_k(scored: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``key``; all that tie with the last one stay.

    The cut is found by counting rows in ever finer ranges, so nothing is sorted or gathered.
    """
    low, high = scored.agg(F.min(key), F.max(key)).first()
    if low is None or k <= 0:
        return scored.where("false")
    above = 0
    for _ in range(4):
        width = (high - low) / 4096
        if width <= 0:
            break
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(4095))
        counts = scored.where(F.col(key).between(low, high)).groupBy(place.alias("bin")).count().orderBy(F.desc("bin")).collect()
        for r in counts:
            if above + r["count"] >= k:
                break
            above += r["count"]
        low, high = low + r["bin"] * width, low + (r["bin"] + 1) * width
    return scored.where(F.col(key) >= low)


def resample(docs: DataFrame, labels: DataFrame, least_weight: float = 0.01, seed: int = 0) -> DataFrame:
    """The documents drawn: ``(doc_id, log_weight, gumbel_key, kept, text_hash)``, ``kept`` being true.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``, and documents
    with quality 1 and toxic 0 are the target. As many documents are drawn as weigh at least ``least_weight``
    (1 being the weight of text that the target has as often as the raw documents do). Documents without a
    word are never drawn. Without target labels all weigh the same. Repeated rows are drawn or left together. Rows that share
    an id are judged by their own text each; ``text_hash`` (xxhash64) tells them apart. Without an id, the
    text decides the random part.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    target = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    target = target.where("quality = 1 AND toxic = 0").select(F.col("doc_id").alias("id"))
    scored = log_weights(texts, fit_ratios(texts.select("id", "text"), target)).where("n_features > 0")
    uniform = (F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text_hash")), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = checkpointed(scored.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))))
    count = scored.where(F.col("log_weight") >= float(np.log(least_weight))).count()
    return top_k(scored, "gumbel_key", count).select(F.col("id").alias("doc_id"), "log_weight", "gumbel_key", F.lit(True).alias("kept"), "text_hash")
