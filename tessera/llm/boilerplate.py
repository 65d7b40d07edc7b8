"""Removes lines that many sites share, such as notices, menus and footers.

How many distinct sites have a line is estimated by a HyperLogLog sketch for each line's
hash. Spark merges the sketches as it aggregates, so a line on every page costs no more
than a rare one. Lines whose estimate is near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

SKETCH_LOG_SIZE = 10
# Estimates within this share of the limit are checked; six standard errors of the sketch.
_NEAR = 6 * 1.04 / 2 ** (SKETCH_LOG_SIZE / 2)
_TRIMMED = "^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$"


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes found on ``min_sites`` sites or more; ``lines`` has ``line`` and ``site``. Null sites don't count."""
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE)).alias("sites"))
    sketched = checkpointed(sketched.where(F.col("sites") >= min_sites * (1 - _NEAR)))
    sure = F.col("sites") > min_sites * (1 + _NEAR)
    near = lines.join(sketched.where(~sure).select("line"), "line", "left_semi")
    exact = near.groupBy("line").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return sketched.where(sure).select("line").unionByName(exact.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)``: texts without the lines that ``min_sites`` sites or more share.

    ``docs`` has ``doc_id``, ``text`` and the column that names the site. Lines end at a line feed and are
    compared without white space around them; blank lines always stay. A null text stays null, with no lines.
    Rows with a repeated or null id keep one row each; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.col(site).alias("site"), F.xxhash64("doc_id", "text").alias("row"))
    split = F.transform(F.split("text", "\n"), lambda x: F.regexp_replace(x, _TRIMMED, ""))
    lines = texts.select("row", "site", F.posexplode(split).alias("at", "words")).where("words != ''")
    lines = checkpointed(lines.select("row", "site", "at", F.xxhash64("words").alias("line")))
    found = lines.join(shared_lines(lines, min_sites), "line", "left_semi").groupBy("row").agg(F.collect_set("at").alias("removed"))
    marked = texts.join(found, "row", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    kept = F.filter(F.split("text", "\n"), lambda x, k: ~F.array_contains("removed", k))
    return marked.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                         F.size("removed").cast("long").alias("n_removed"),
                         F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
