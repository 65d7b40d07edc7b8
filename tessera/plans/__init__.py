"""End-to-end jobs. Each registered job takes ``(spark, base_dir)``: the folder
that holds the input tables as ``<name>.parquet``."""
