"""Data sources and sinks: text landing zones, Parquet tables and scratch storage."""
