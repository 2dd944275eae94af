"""Ingestion of source data into shared storage: extracts, snapshots and incremental merges."""
