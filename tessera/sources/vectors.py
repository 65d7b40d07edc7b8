"""Vector stores read into one table of ``id``, ``embedding``, ``document``, ``metadata``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import union_by_name


def normalize_vectors(df: DataFrame, id_col: str, vector_col: str, document_col: str,
                      metadata_cols: Sequence[str], vector_as_text: bool = False) -> DataFrame:
    """One store's records in the common layout.

    ``vector_as_text`` parses vectors stored as text such as ``[0.1, -0.2]``.
    Metadata keeps the non-null values of ``metadata_cols`` (dotted paths allowed),
    keyed by their last path component.
    """
    vec = F.from_json(F.col(vector_col), "array<float>") if vector_as_text \
        else F.col(vector_col).cast("array<float>")
    pairs = []
    for name in metadata_cols:
        pairs += [F.lit(name.split(".")[-1]), F.col(name).cast("string")]
    meta = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(F.col(id_col).alias("id"), vec.alias("embedding"),
                     F.col(document_col).alias("document"), meta.alias("metadata"))


def union_vector_stores(frames: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(frames)
