"""Audit unique, not-null, domain and foreign key constraints, which Parquet doesn't enforce."""
