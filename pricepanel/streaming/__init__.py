"""Structured Streaming jobs over observations that arrive as Parquet files.

Reports can arrive months late and must still be counted, so no watermarks are used. Running
aggregates are kept in Spark's state store. State that must be looked up by other keys is kept in
plain partitioned Parquet tables, where each batch reads and rewrites only the affected partitions.
"""
