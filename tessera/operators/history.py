"""The full type-2 history of a table, from its first rows and all changes since."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.operators.loads import open_end
from tessera.session import checkpointed, work_partitions


def _running_state(events: DataFrame, group: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """``events`` with the state after each in place of its payload.

    ``_present`` tells whether the row exists, null before the group's first INSERT or DELETE.
    ``_base`` numbers these. An INSERT sets all columns, an UPDATE those it has a value for.
    """
    so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    base = F.col("_op") != "UPDATE"
    known = events.withColumns({"_base": F.count(F.when(base, 1)).over(so_far),
                                "_present": F.last(F.when(base, F.col("_op") == "INSERT"), ignorenulls=True).over(so_far)})
    since_base = Window.partitionBy(*group, "_base").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return known.withColumns({c: F.last(c, ignorenulls=True).over(since_base) for c in payload})


def patch_history(target: DataFrame, changes: DataFrame, keys: Sequence[str], payload: Sequence[str], as_of: datetime,
                  start: datetime, op_col: str = "operation", ts_col: str = "op_ts", seq_col: str = "commit_seq") -> DataFrame:
    """``(keys, payload, effective_from, effective_to, is_current)``: all versions that rows have had.

    The rows of ``target`` are versions from ``start`` on. ``changes``, applicable ones only (see
    ``split_changes``), follow in the order of (``ts_col``, ``seq_col``); one without a time happens
    at ``as_of``. An INSERT sets the whole row, an UPDATE of an existing row its non-null values, a
    DELETE ends it. Changes of a row at the same time are one step. Changes delivered twice, and
    repeated target rows, count once.

    A key may have any number of changes. They are sorted and cut into ranges of equal size, each
    of which finds its states alone. What a range leaves of its last key is one row; those of
    earlier ranges, added up, complete the rows of the next.
    """
    spark = target.sparkSession
    events = target.select(*keys, F.lit(start).cast("timestamp").alias("_ts"), F.lit(None).cast("long").alias("_seq"), F.lit("INSERT").alias("_op"), *payload)
    events = events.unionByName(changes.select(*keys, F.coalesce(F.col(ts_col), F.lit(as_of).cast("timestamp")).alias("_ts"),
                                               F.col(seq_col).cast("long").alias("_seq"), F.col(op_col).alias("_op"), *payload))
    ranged = events.repartitionByRange(work_partitions(spark), *keys, "_ts", "_seq").withColumn("_range", F.spark_partition_id())
    ranged = checkpointed(ranged)

    # For each range, where the next one begins: one row of keys a range.
    heads = sorted(ranged.groupBy("_range").agg(F.min(F.struct(*keys, "_ts")).alias("head")).collect())
    kinds = [StructField("_range", IntegerType()), StructField("_next_range", IntegerType()), StructField("_head_ts", ranged.schema["_ts"].dataType)]
    kinds += [StructField(f"_head_{c}", ranged.schema[c].dataType) for c in keys]
    following = [(a["_range"], b["_range"], b["head"]["_ts"], *[b["head"][c] for c in keys]) for a, b in zip(heads, heads[1:], strict=False)]
    continued = F.lit(True)
    for c in keys:
        continued = continued & F.col(f"_head_{c}").eqNullSafe(F.col(c))

    local = _running_state(ranged, ["_range", *keys], ["_ts", "_seq"], payload)
    later = F.lead("_ts").over(Window.partitionBy("_range", *keys).orderBy("_ts", "_seq"))
    local = local.withColumn("_later", later).join(F.broadcast(spark.createDataFrame(following, StructType(kinds))), "_range", "left")
    local = local.withColumn("_cut", F.col("_later").isNull() & F.coalesce(continued & F.col("_next_range").isNotNull(), F.lit(False)))

    kind = F.when(F.col("_present").isNull(), "UPDATE").when(F.col("_present"), "INSERT").otherwise("DELETE")
    left = local.where("_cut").select(*keys, "_range", "_next_range", kind.alias("_op"), *payload)
    before = _running_state(left, keys, ["_range"], payload)
    before = before.select(*keys, F.col("_next_range").alias("_range"), F.col("_present").alias("_was"), *[F.col(c).alias(f"_was_{c}") for c in payload])

    whole = local.join(before, ["_range", *keys], "left")
    following_ts = F.coalesce("_later", F.when(F.col("_cut"), F.col("_head_ts")))
    values = [F.when(F.col("_base") == 0, F.coalesce(F.col(c), F.col(f"_was_{c}"))).otherwise(F.col(c)).alias(c) for c in payload]
    steps = whole.where(F.coalesce("_present", "_was", F.lit(False))).select(*keys, *values, F.col("_ts").alias("effective_from"), following_ts.alias("_until"))
    steps = steps.where("_until IS NULL OR _until > effective_from")
    return steps.select(*keys, *payload, "effective_from", F.coalesce("_until", open_end()).alias("effective_to"), F.col("_until").isNull().alias("is_current"))
