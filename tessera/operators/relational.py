"""Relational helpers: n-way joins, nested-field filters, string folding of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")


def join_tables(frames: Sequence[DataFrame], on: Sequence[str] | str | None, how: str = "inner") -> DataFrame:
    """Left-deep equi-join of ``frames`` in order on shared key columns.

    With semi and anti joins only the first frame's columns remain. A call with
    several frames and no join columns is an error: inputs are never dropped.
    """
    if not frames:
        raise ValueError("no inputs to join")
    if len(frames) > 1 and not on:
        raise ValueError("several inputs need join columns (or a union); none given")
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    on = [on] if isinstance(on, str) else list(on or [])
    spark_how = {"semi": "left_semi", "anti": "left_anti", "full": "full_outer"}.get(how, how)
    return reduce(lambda acc, nxt: acc.join(nxt, on, spark_how), frames[1:], frames[0])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL matching columns by name; a column missing from an input is null there."""
    if not frames:
        raise ValueError("no inputs to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames[1:], frames[0])


def field_condition(path: str, value) -> Column:
    """``path`` (dotted, into nested structs) exists, is non-null and equals ``value`` exactly."""
    col = F.col(path.split(".")[0])
    for part in path.split(".")[1:]:
        col = col.getField(part)
    return F.coalesce(col.isNotNull() & (col == F.lit(value)), F.lit(False))


def filter_collection(df: DataFrame, conditions: Mapping[str, object] | Column) -> DataFrame:
    """Keep rows matching all ``{dotted.path: value}`` conditions (or any Column predicate)."""
    if isinstance(conditions, Column):
        return df.where(conditions)
    pred = F.lit(True)
    for path, value in conditions.items():
        pred = pred & field_condition(path, value)
    return df.where(pred)


def lower_trim_columns(df: DataFrame) -> DataFrame:
    """Lowercase every string column and remove leading and trailing U+0020."""
    return df.select(*[
        F.btrim(F.lower(F.col(f.name)), F.lit(" ")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
