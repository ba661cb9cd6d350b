"""Sinks: idempotent partitioned tables, versioned cells, text and JDBC tables."""
