"""Structured Streaming jobs that update metrics incrementally.

Source rows can arrive months late and still change a result, so no job sets a watermark. Per-key
state is retained indefinitely, in RocksDB rather than on the heap. Each job stores its checkpoint
next to its output and resumes from it with exactly-once semantics.

Sources are append-only: a row that has already been delivered cannot be updated or retracted.
"""
