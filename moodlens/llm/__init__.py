"""Text operators for training corpora: scoring, packing, deduplication, scans and filters.

Every operator takes a DataFrame of documents (an id and a text column, any others beside
them) and returns a DataFrame. Steps that need Python work on whole Arrow batches inside
Spark tasks; grouping, joins and counts are Spark's. The package must be importable on the
executors (installed there, or sent with ``--py-files``).
"""
