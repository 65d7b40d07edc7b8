"""Readers and writers: error cases and exact round trips."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tessera.sources.catalog import run_sql


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sql_restores_database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS tessera_sql_test")
    before = spark.catalog.currentDatabase()
    out = run_sql(spark, "SELECT :x AS v", "tessera_sql_test", {"x": 5})
    assert out.first().v == 5 and spark.catalog.currentDatabase() == before
    with pytest.raises(Exception):
        run_sql(spark, "SELECT * FROM no_such_table", "tessera_sql_test")
    assert spark.catalog.currentDatabase() == before


def files_in(path):
    return {f: f.stat().st_mtime_ns for f in Path(path.removeprefix("file:")).rglob("*.parquet")}


class _FileClient:
    """A stand-in store client that appends each batch's ids to a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def upsert(self, batch):
        import uuid as _uuid

        with open(os.path.join(self.folder, _uuid.uuid4().hex), "w") as fh:
            fh.write(" ".join(row["id"] for row in batch))
