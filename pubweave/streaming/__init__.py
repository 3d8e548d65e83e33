"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Each job takes streaming DataFrames and a dedicated folder on shared storage for its checkpoint and
tables. When restarted with the same folder, it resumes from the checkpoint without losing or
duplicating rows.

Exports can arrive months late and must still be processed, so no job sets a watermark. State is one
small row per key, stored off-heap in RocksDB unless the session configures another state store.
"""
