"""Catalog tables and user SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``database.table`` from the session catalog."""
    return spark.read.options(**dict(options or {})).table(name)


def run_sql(spark: SparkSession, query: str, database: str | None = None,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``query`` with ``database`` as the current database and named ``args`` bound.

    The session's current database is restored afterwards, also when the query
    fails. The result is resolved while the chosen database is current.
    """
    previous = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        df = spark.sql(query, args=dict(args or {}))
        df.schema
        return df
    finally:
        spark.catalog.setCurrentDatabase(previous)
