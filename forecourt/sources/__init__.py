"""Readers for Parquet folders, SQL databases, tracker exports and file streams."""
