"""Structured Streaming jobs over arriving raw files.

Sources are Parquet files matched by a path or glob and read in arrival
(file) order; every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off. Sinks are exactly-once: Spark's file
sink for appends, and committed batch tables (``sources.batch_log``) keyed by
the micro-batch id for results written with ``foreachBatch``.
"""
