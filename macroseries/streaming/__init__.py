"""Structured Streaming jobs that incrementally update stored tables.

Late records must never be dropped, so a watermark could never evict state from a state store. The
stored tables hold the state instead: each micro-batch rewrites only the affected partitions, and
the write is idempotent if Spark replays the batch after a restart.
"""
