"""History of the text of crawled pages, kept in a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.html import html_text
from tessera.operators import loads as L
from tessera.session import checkpointed, read_table, scratch_path, spread
from tessera.sinks.collections import collection_exists, merge_into_collection, read_collection

PAGE_VERSION = ["url", "page_id", "text", "effective_from", "effective_to", "is_current"]


def merge_pages(pages: DataFrame, collection: str) -> DataFrame:
    """Merge fetched ``pages`` into the type-2 history of their texts; returns the history.

    A fetch opens a version if its text differs from the one in force. Failed fetches and those
    without text change nothing. Of several fetches of a url at one moment the one with the largest
    ``page_id`` counts. Only urls that gain a version are written, so a repeated load writes none.
    """
    spark = pages.sparkSession
    fetches = spread(pages.where("http_status = 200")).select("url", "page_id", html_text("html").alias("text"), F.col("fetched_at").alias("effective_from"))
    # Texts are compared by their hashes, which are short enough to pass from one task to the next.
    digest = F.sha2("text", 256).alias("digest")
    fetches = checkpointed(fetches.where("text <> ''").select("*", digest))
    exists = collection_exists(spark, collection)
    if exists:
        old = read_collection(spark, collection, ["url"], fetches).select(*PAGE_VERSION)
    else:
        old = fetches.where("false").select("*", L.open_end().alias("effective_to"), F.lit(True).alias("is_current")).select(*PAGE_VERSION)
    new = checkpointed(L.scd2_merge(old.select("*", digest), fetches, ["url"], tie_col="page_id", drop=(), track_columns=["digest"]))
    if exists:
        gained = new.join(old, ["url", "effective_from"], "left_anti").select("url").distinct()
        new = new.join(gained, "url", "left_semi")
        if new.isEmpty():
            return read_collection(spark, collection, ["url"]).select(*PAGE_VERSION)
    return merge_into_collection(new.select(*PAGE_VERSION), collection, ["url"])


def web_pages_history_job(spark, base_dir: str, collection: str | None = None) -> DataFrame:
    """Every version that the text of each intranet page has had."""
    return merge_pages(read_table(spark, base_dir, "web_pages"), collection or scratch_path(spark, "page_history"))
