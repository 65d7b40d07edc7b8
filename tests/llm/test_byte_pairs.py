"""Byte-level BPE: the same ids as a reference encoder, and texts back from them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm.byte_pairs import PIECE, Coder, decode, encode, read_ranks


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(vocabulary):
    with open(vocabulary, "rb") as file:
        return read_ranks(file.read())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_pieces_of_every_kind(ranks, reference):
    rng = random.Random(5)
    texts = ["", " ", "\n \n", "it's  we'll\tgo 'tis", "x" * 20_000, "ab" * 5_000, "\x1c\x85 ​", "naïve Straße 東京都の天気は晴れ 👩‍💻", "<|endoftext|>"]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (255, 256, 257, 5_000)]
    texts += ["".join(rng.choices(letters, k=3_000)) for letters in ("ab", "aab ", "abc", "eéè", "0123", "=-_", "the ")]
    texts += ["".join(chr(rng.choice((rng.randrange(32, 0x250), rng.randrange(0x370, 0xD000)))) for _ in range(500)) for _ in range(20)]
    coder = Coder(ranks)
    ids = coder.encode([t.encode() for t in texts])
    assert [unpack(x) for x in ids] == [reference.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_long_texts_are_cut_where_pieces_end(ranks, reference, monkeypatch, make_text):
    monkeypatch.setattr("tessera.llm.byte_pairs.SLICE", 50)
    monkeypatch.setattr("tessera.llm.byte_pairs.REMEMBERED", 10)
    monkeypatch.setattr("tessera.llm.byte_pairs.QUERY_BYTES", 100)
    texts = [make_text(k, 200).replace("fer", " \n  ") for k in range(5)] + [" " * 300, "a\n\n\n b"]
    coder = Coder(ranks)
    ids = coder.encode([t.encode() for t in texts])
    assert [unpack(x) for x in ids] == [reference.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_odd_documents(odd_docs, no_docs, vocabulary, reference):
    tokens = encode(odd_docs, vocabulary)
    assert tokens.columns == ["doc_id", "source", "id", "token", "ids"]
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {r.doc_id: unpack(r.ids) for r in tokens.collect()} == {k: reference.encode_ordinary(t) for k, t in texts.items()}
    assert {r.doc_id: bytes(r.text) for r in decode(tokens, vocabulary).collect()} == {k: t.encode() for k, t in texts.items()}
    assert encode(no_docs, vocabulary).count() == 0
    repeated = odd_docs.selectExpr("CAST(NULL AS long) AS doc_id", "text", "1 AS ids").unionByName(odd_docs.selectExpr("doc_id", "text", "2 AS ids"))
    assert encode(repeated, vocabulary).count() == 2 * len(texts)
