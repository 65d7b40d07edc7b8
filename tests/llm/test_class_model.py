"""The class model: its counts against plain Python, its probabilities, and held-out texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import isclose, log10

from tessera.llm import class_model
from tessera.llm.class_model import score_documents


def tokens(text):
    return [w.lower() for w in (text or "").encode().split()] + ["end"]


def check(docs, rows):
    held = lambda d: zlib.crc32(str(d["doc_id"]).encode()) % 7 == 2
    counts = Counter(t for d in docs if not held(d) for t in tokens(d["text"]))
    n, texts = sum(counts.values()), {d["doc_id"]: d for d in docs}
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens(texts[r.doc_id]["text"])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(texts[r.doc_id]), len(own), sum(t in counts for t in own), n)
        assert isclose(r.base_score, sum(log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0


def test_odd_documents(odd_docs, no_docs):
    check(odd_docs.collect(), score_documents(odd_docs).collect())
    assert score_documents(no_docs).count() == 0


def test_held_out_texts_are_likelier(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = score_documents(docs).collect()
    check(docs.collect(), rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_probabilities_sum_to_one(spark):
    """All texts of one word, and the rest that unseen words share, have a probability below one in sum."""
    words = [f"w{k}" for k in range(30)]
    docs = spark.createDataFrame([(k, words[k % 30]) for k in range(300)], "doc_id long, text string")
    scores = {r.doc_id % 30: r.score for r in score_documents(docs).collect()}
    assert 0.5 < sum(10**s for s in scores.values()) <= 1


def test_every_word_chooses_a_class(spark):
    """Two kinds of words alternate. There are 4000 of each, equally frequent and alike in their endings."""
    rng = random.Random(1)
    texts = [" ".join(f"{rng.randrange(4000) * 2 + k % 2}ing" for k in range(100)) for _ in range(1200)]
    rows = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score - r.base_score for r in rows) > 0.2 * sum(r.n_tokens for r in rows)


def test_classes_met_in_a_join_score_alike(spark, odd_docs, monkeypatch):
    """Words whose counts and classes aren't sent to every task give the same scores."""
    sent = {(r.doc_id, r.n_tokens): r.score for r in score_documents(odd_docs).collect()}
    monkeypatch.setattr(class_model, "KNOWN_WORDS", 5)
    joined = {(r.doc_id, r.n_tokens): r.score for r in score_documents(odd_docs).collect()}
    assert sent.keys() == joined.keys() and all(isclose(sent[k], joined[k], rel_tol=1e-9) for k in sent)
