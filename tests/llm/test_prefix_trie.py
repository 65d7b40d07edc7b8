"""The trie of conversations against one built in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie
from tessera.llm.prefix_trie import ordered_turns


def plain_trie(conversations):
    """The same nodes from ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:len(node) + 1] for n in below if len(n) > len(node)}
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), sum(n not in parents for n in below), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("skeleton", [prefix_trie.SKELETON, 16])
def test_copies_and_common_beginnings(spark, monkeypatch, skeleton):
    monkeypatch.setattr(prefix_trie, "SKELETON", skeleton)
    monkeypatch.setattr(prefix_trie, "_IDS", 7)
    # Conversations made up for the test: a third are equal, many begin alike, some have no turns.
    rng, turns = random.Random(4), [("user", "hello there"), ("assistant", "hello  there"), ("user", ""), ("", "a\tb c"), ("u:", "x"), ("u", ":x")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(5))] for c in range(0, 400, 2)}
    conversations |= {c: turns[:4] for c in range(1, 300, 2)} | {1000: turns * 3}
    table = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role string, text string>>").repartition(4)
    assert sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=str) == plain_trie(conversations)
    assert prefix_trie.prefix_trie(table.where("false")).count() == 0


def test_turns_are_ordered(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "first"), (1, 1, "user", None), (1, 2, "assistant", "z"), (1, 2, "user", "b"), (None, 0, "user", "lost"), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS turns").repartition(3)
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(table).collect()}
    assert found == {1: [("", "first"), ("user", ""), ("assistant", "z"), ("user", "b"), ("user", "b")], 2: [("", "")]}
