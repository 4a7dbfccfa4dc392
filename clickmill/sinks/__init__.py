"""Output sinks: plain Parquet tables and helpers for idempotent writes."""
