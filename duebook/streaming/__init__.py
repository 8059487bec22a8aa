"""Structured Streaming versions of the jobs, reading Parquet files as they arrive in a directory.

Rows can arrive arbitrarily late and be duplicated any number of times, so no watermark is safe. Aggregates are
kept in Spark's state store, one entry per result row. Deduplication looks up ids in the
stored tables by key range, which avoids state that would grow with every input row.
"""
