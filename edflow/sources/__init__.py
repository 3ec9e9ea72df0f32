"""Scans and sinks: Parquet and CSV inputs, partitioned tables, serving tables."""
