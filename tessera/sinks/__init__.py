"""Writers: files, HTML fragments, catalog tables, JDBC, document and vector collections."""
