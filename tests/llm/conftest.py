"""Small documents for the corpus operators, odd ones among them."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo") for b in ("dan", "fer", "gol", "hin", "jup", "lax", "mor")]


@pytest.fixture(scope="session")
def make_text():
    """``make_text(seed, n)``: n words drawn from a small vocabulary."""
    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n))


def corpus(make_text):
    """Documents made up for the tests: copies, near copies, shared passages, blanks and nulls."""
    base = make_text(1, 120).split(" ")
    texts = [" ".join(base), " ".join(base).upper(), "\n".join(base)]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (3, 40, 80, 117)]
    texts += [" ".join(base[:60]) + " " + make_text(2, 60), make_text(3, 400), make_text(4, 7), make_text(4, 7), "one two", "one  two", "One two three"]
    texts += [None, None, "", " \t\n", " ", "Straße Été " + make_text(5, 20), "x" * 50_000]
    texts += [make_text(6, 200) + " " + make_text(7, k) for k in range(5, 60, 6)]
    return [(k * 3 % 101, t, f"s{k % 3}" if k % 7 else None) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, make_text):
    """The same as a table with a column more than documents have, over several partitions."""
    return spark.createDataFrame(corpus(make_text), "doc_id long, text string, source string").selectExpr("*", "1 AS id", "'x' AS token").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
