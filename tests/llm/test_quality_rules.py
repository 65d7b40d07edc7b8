"""Quality rules: measures against plain Python, cutoffs against the binomial distribution."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from tessera.llm.quality_rules import most_rejections, rule_verdicts, safe_cutoffs


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def check(docs, rows):
    texts = {d["doc_id"]: d["text"] for d in docs}
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (3, None, None), (None, 0, 1), (999, 0, 1)], "doc_id long, quality int, toxic int")
    more = spark.createDataFrame([(500, "a b c a b c\n\na b c\na b c $$ | é", "s1"), (501, "é" * 9 + "\x0b \x85 x y", None)], "doc_id long, text string, source string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    check(docs.collect(), rule_verdicts(docs, labels, "source").collect())
    assert rule_verdicts(no_docs, labels, "source").count() == 0
    check(docs.collect(), rule_verdicts(docs, labels.where("false"), "source").collect())


def test_real_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    out = rule_verdicts(docs, labels)
    known = out.join(labels, "doc_id").where("NOT base_failed")
    good, bad = known.where("quality = 1 AND toxic = 0"), known.where("quality = 0 OR toxic = 1")
    bad = bad.join(docs.where("lang != 'es'"), "doc_id", "left_semi")  # too few labels there to prove a cutoff
    assert good.where("NOT kept").count() <= 0.02 * good.count()
    assert bad.where("NOT kept").count() >= 0.8 * bad.count()
    check(docs.where("doc_id < 1500").select("doc_id", "text").collect(), out.where("doc_id < 1500").collect())


def test_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    out = rule_verdicts(docs, labels.where("doc_id % 4 != 1"))
    known = out.join(labels.where("doc_id % 4 = 1"), "doc_id").where("NOT base_failed")
    good, bad = known.where("quality = 1 AND toxic = 0"), known.where("quality = 0 OR toxic = 1")
    assert good.where("NOT kept").count() <= 0.02 * good.count()
    assert bad.where("NOT kept").count() >= 0.6 * bad.count()


def test_measures_above_a_hundred_differ(spark):
    rows = [("s", k > 500, 200.0 + 300 * (k < 500)) for k in range(5000)]
    found = safe_cutoffs(spark.createDataFrame(rows, "stratum string, good boolean, measure double"), ["measure"], limit=0.01).collect()
    assert [r.cutoff for r in found] == [200.0]


@pytest.mark.parametrize("n", [0, 3, 90, 400, 3000])
def test_binomial_bound(spark, n):
    got = spark.range(1).select(most_rejections(F.lit(n), 0.01, 0.002)).first()[0]
    below = lambda x: sum(comb(n, k) * 0.01**k * 0.99 ** (n - k) for k in range(x + 1))
    assert below(got) <= 0.002 < below(got + 1) or (got == -1 and below(0) > 0.002)


def test_cutoffs_need_proof(spark):
    rows = [("few", k > 5, float(k < 5)) for k in range(50)] + [("many", k > 500, float(k < 500)) for k in range(5000)]
    found = safe_cutoffs(spark.createDataFrame(rows, "stratum string, good boolean, measure double"), ["measure"], limit=0.01).collect()
    assert [(r.stratum, r.cutoff) for r in found] == [("many", 0.0)]
