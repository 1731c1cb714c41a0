"""Structured Streaming jobs: incremental ingest, live totals and late-line alerts.

Every job reads landing folders of Parquet line files with the file source,
keeps its progress and state in a checkpoint folder, and is restartable: run
it with ``availableNow`` to drain what has landed and stop, or continuously
with a processing-time trigger. For large state (the deduplication keeps one
key per distinct cleaned row) use the RocksDB state store.
"""
