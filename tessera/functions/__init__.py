"""Column-level functions: each takes and returns ``pyspark.sql.Column``."""
