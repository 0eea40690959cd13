"""Sinks: result tables, JDBC, text lines and an idempotent key-value store."""
