"""Readers: files of any Spark format, text and HTML files, catalog tables and SQL,
JDBC tables and pushed-down queries, document collections, vector stores and
graph node tables."""
