"""Versions of page texts against a walk through each url's fetches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.html import html_text
from tessera.plans.pages import merge_pages


def walked(pages):
    fetches = {}
    for r in pages.where("http_status = 200").select("url", "page_id", "fetched_at", html_text("html").alias("text")).collect():
        if r.text:
            known = fetches.setdefault(r.url, {})
            if r.fetched_at not in known or known[r.fetched_at].page_id < r.page_id:
                known[r.fetched_at] = r
    versions = []
    for url, known in fetches.items():
        kept = []
        for at in sorted(known):
            if not kept or kept[-1].text != known[at].text:
                kept.append(known[at])
        for version, following in zip(kept, [*kept[1:], None]):
            versions.append((url, version.page_id, version.text, version.fetched_at, following.fetched_at if following else None, following is None))
    return sorted(versions, key=lambda v: (v[0], v[3]))


def stored(history):
    ends = F.when(~F.col("is_current"), F.col("effective_to")).alias("effective_to")
    rows = history.select("url", "page_id", "text", "effective_from", ends, "is_current").collect()
    return sorted(map(tuple, rows), key=lambda v: (v[0], v[3]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_at_once_in_parts_and_again(spark, data_dir, tmp_path, folder):
    pages = spark.read.parquet(f"{data_dir}/{folder}/web_pages.parquet")
    want = walked(pages)
    assert want and stored(merge_pages(pages, f"{tmp_path}/whole")) == want
    middle = F.lit("2025-01-01").cast("timestamp")
    for part in (pages.where(F.col("fetched_at") < middle), pages.where(F.col("fetched_at") >= middle)):
        if not part.isEmpty():
            found = merge_pages(part, f"{tmp_path}/parts")
    assert stored(found) == want
    files = sorted(os.listdir(tmp_path / "parts"))
    assert stored(merge_pages(pages, f"{tmp_path}/parts")) == want
    assert sorted(os.listdir(tmp_path / "parts")) == files
