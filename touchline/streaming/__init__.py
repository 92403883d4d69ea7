"""Structured Streaming jobs over arriving files.

* `jobs`: ingestion, running counts, match-day windows, deduplication,
  running career totals and keyed upserts.
* `keyed_table`: the batch-partitioned table with one current row per key
  that stores the running results.
"""
