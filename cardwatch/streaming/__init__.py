"""Structured Streaming jobs built on the batch operators.

Every job reads an incremental source, keeps one checkpoint per query, and
writes either through Spark's exactly-once file sink or through
``foreachBatch`` into partitions keyed by the batch id, so a replayed batch
replaces its own output instead of adding to it.
"""
