"""Document histories against a replay of the changes one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators import history

START, AS_OF, END = dt.datetime(1970, 1, 1), dt.datetime(2026, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)


def test_a_row_with_most_changes_is_spread(spark, monkeypatch):
    monkeypatch.setattr(history, "work_partitions", lambda _: 12)
    changes = spark.range(3000).selectExpr("IF(id % 10 = 0, id, 1) AS doc_id", "'UPDATE' AS operation", "timestamp_seconds(id) AS op_ts", "id AS commit_seq",
                                           "IF(id % 700 = 1, concat('t', id), NULL) AS title", "CAST(NULL AS string) AS body")
    target = spark.createDataFrame([(1, "first", "text")], "doc_id long, title string, body string")
    rows = history.patch_history(target, changes, ["doc_id"], ["title", "body"], AS_OF, START).orderBy("effective_from").collect()
    assert {r.doc_id for r in rows} == {1} and {r.body for r in rows} == {"text"}
    assert [r.title for r in rows][-1] == "t2801" and sum(r.is_current for r in rows) == 1
    assert len({r.title for r in rows}) == 6 and [r.effective_to for r in rows[:-1]] == [r.effective_from for r in rows[1:]]
    assert history.patch_history(target.where("false"), changes, ["doc_id"], ["title", "body"], AS_OF, START).count() == 0
