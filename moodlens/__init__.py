"""moodlens: sentiment analytics over labelled text and short-video descriptions on Spark.

The package is a set of DataFrame-to-DataFrame functions and MLlib pipelines:

* ``functions``  column expressions (text normalisation, labels, vectors, statistics)
* ``sources``    declared schemas, table readers and file writers
* ``operators``  relational building blocks (corpus, captions, terms, metrics, models)
* ``plans``      end-to-end jobs that read the raw tables and compose operators
* ``streaming``  Structured Streaming versions of the incremental jobs

The caller owns the SparkSession; nothing here creates one except ``session.local_session``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
