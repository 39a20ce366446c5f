"""Connectors: landed topic tables, the stock table, posted JSON bodies, Avro
record files, JDBC stock loading, file-backed stream sources and sinks."""
