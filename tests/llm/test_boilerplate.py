"""Shared lines against exact counts of sites."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tessera.llm.boilerplate import remove_boilerplate

BLANK = " \t\n\x0b\x0c\r"


def plain(docs, min_sites):
    sites = defaultdict(set)
    for d in docs:
        for line in (d["text"] or "").split("\n"):
            sites[line.strip(BLANK)] |= {d["source"]} - {None}
    out = []
    for d in docs:
        lines = None if d["text"] is None else d["text"].split("\n")
        kept = [x for x in lines or [] if not x.strip(BLANK) or len(sites[x.strip(BLANK)]) < min_sites]
        out.append((d["doc_id"], len(lines or []), len(lines or []) - len(kept), None if lines is None else "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_sites", [2, 5, 30])
def test_shared_lines(spark, min_sites):
    docs = [(k, "\n".join([f"own {k}", " all rights ", "", f"group {k % 40}", f"pair {k // 2}", f"decade {k // 10}"]), f"site{k % 37}") for k in range(400)]
    docs += [(1, None, "site1"), (2, "", None), (3, "all rights", None), (None, "all rights\nx", "site2"), (1, "own 1\nall rights", "site1")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS line", "2 AS at").repartition(4)
    assert sorted(map(tuple, remove_boilerplate(table, min_sites=min_sites).collect()), key=str) == plain(table.collect(), min_sites)
    assert remove_boilerplate(table.where("false")).count() == 0


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = sorted(map(tuple, remove_boilerplate(docs).collect()), key=str)
    assert found == plain(docs.collect(), 5) and sum(r[2] for r in found) > 0
