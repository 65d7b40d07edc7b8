"""Graph nodes as rows: a node table with a ``labels`` array, read by label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nodes_with_label(nodes: DataFrame, label: str = "Document") -> DataFrame:
    """Nodes whose labels contain ``label`` (exact, case-sensitive)."""
    return nodes.where(F.coalesce(F.array_contains("labels", label), F.lit(False)))
