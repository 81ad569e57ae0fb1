"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream (in file order), keeps its per-key state in
Spark's state store, and upserts changed keys into a changelog table through
``foreachBatch``. A batch is written to its own ``batch_id`` partition with overwrite, so
replaying an epoch after a failure rewrites the same rows: with the checkpoint, a restart
neither loses nor repeats rows. The current table is the newest changelog row per key.
"""
