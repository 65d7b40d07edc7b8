"""Session-level helpers: table access, scratch locations and column checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own, which is
    then registered as the session's checkpoint folder too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def require_columns(df: DataFrame, columns) -> None:
    """Raise ``ValueError`` when any configured column is missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing configured column(s) {missing}; have {df.columns}")


def work_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy text work: at least two per core of the cluster.

    Text stages (regular expressions, chunking, parsing, encoding) cost far more
    per byte than a scan, so they are spread by core count rather than left to
    adaptive coalescing, which packs a small-but-expensive input into one task.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * 2, shuffle)


def distinct_by(df: DataFrame, keys) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    The rows are hash-partitioned by key into ``work_partitions`` first; the
    de-duplication reuses that partitioning, so it is a single shuffle and the
    result stays clustered by key for later per-key work.
    """
    keys = list(keys)
    return df.repartition(work_partitions(df.sparkSession), *keys).dropDuplicates(keys)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``work_partitions`` when its scan yields fewer partitions."""
    n = work_partitions(df.sparkSession)
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, cutting its lineage (eager)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
