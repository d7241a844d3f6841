"""Structured Streaming jobs: file landing, alerts, and incremental refresh and scoring.

Every job reads files as a stream with a declared schema, keeps its progress (and any
state) in a checkpoint below the shared folder, and writes through an exactly-once sink:
the Parquet file sink, or ``foreachBatch`` writing one folder per batch id so that a
replayed batch overwrites its own output instead of adding to it.
"""
