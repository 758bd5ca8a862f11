"""Structured Streaming jobs.

The clean-table stream merges each micro-batch into a copy-on-write store
through ``foreachBatch``; merging is idempotent, so a batch replayed after a
failure (Spark re-runs the last uncommitted batch on restart) changes
nothing.  The monitors append narrow projections through Spark's
exactly-once file sink.  Progress lives in each stream's checkpoint folder
under the shared store.
"""
