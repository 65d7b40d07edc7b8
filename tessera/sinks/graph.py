"""Graph node targets: labelled nodes with properties, stored as a node table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpointed
from tessera.sources.graph import nodes_with_label


def write_nodes(nodes: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store nodes (key, ``labels`` array and properties) as Parquet from the executors.

    A node with several labels is stored once; reading by label filters on the
    labels array (see ``tessera.sources.graph``).
    """
    nodes.write.mode(mode).parquet(path)


@dataclass(frozen=True)
class NodeStore:
    """A graph store that Spark reaches by a data source ``file_format``.

    The options are the store's own and reach its reader and writer unchanged. Those of the writer
    must limit an overwrite to the nodes being written, as a connector does by label and key, or a
    folder of their own does in a node table of files.
    """

    file_format: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def nodes(self, spark: SparkSession, label: str) -> DataFrame:
        """The store's nodes that carry ``label``."""
        return nodes_with_label(spark.read.format(self.file_format).options(**self.read_options).load(), label)

    def replace(self, nodes: DataFrame) -> None:
        """Write ``nodes`` in place of those an earlier call wrote with these options; other nodes stay."""
        checkpointed(nodes).write.format(self.file_format).mode("overwrite").options(**self.write_options).save()
