"""Keyed Parquet tables written idempotently."""
