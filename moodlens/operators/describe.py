"""Batch inference of a caller-supplied video-to-text describer.

The caller gives a loader: a function without arguments that returns the describer, a callable
from a media path to ``(object, summary)`` (or a mapping / object with those names). A Python
worker loads it once and keeps it for all its tasks, so a large model isn't loaded per video or
per task. A describer's failure is recorded in ``error`` for that video; a loader's fails the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T


Describer = Callable[[str], object]

_loaded: dict[str, Describer] = {}


def loaded(key: str, load_describer: Callable[[], Describer]) -> Describer:
    """This process's describer for ``key``, loaded at the first call. A new one replaces it, so
    that one model is in memory at a time."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = load_describer()
    return _loaded[key]


def describe_media(videos: DataFrame, load_describer: Callable[[], Describer], path_col: str = "media_path") -> DataFrame:
    """Add ``object``, ``summary`` and ``error`` by describing each media path once.

    A null path is a failure ("no media path"); results are taken by name, never swapped.
    """
    schema = T.StructType(
        videos.schema.fields
        + [T.StructField("object", T.StringType()), T.StructField("summary", T.StringType()),
           T.StructField("error", T.StringType())]
    )

    key = hashlib.sha256(cloudpickle.dumps(load_describer)).hexdigest()

    def fields(result) -> tuple[object, object]:
        """(object, summary) from a pair, a mapping or an object with those attributes."""
        if isinstance(result, dict):
            return result.get("object"), result.get("summary")
        if hasattr(result, "object") and hasattr(result, "summary"):
            return result.object, result.summary
        obj, summary = result
        return obj, summary

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        # Looked up in the worker's own module, which outlives the task.
        from moodlens.operators.describe import loaded

        describer = None
        for pdf in batches:
            objects, summaries, errors = [], [], []
            for path in pdf[path_col]:
                if path is None or (isinstance(path, float) and pd.isna(path)):
                    objects.append(None), summaries.append(None), errors.append("no media path")
                    continue
                describer = describer or loaded(key, load_describer)
                try:
                    obj, summary = fields(describer(path))
                    objects.append(None if obj is None else str(obj))
                    summaries.append(None if summary is None else str(summary))
                    errors.append(None)
                except Exception as exc:  # the describer's failure becomes data
                    objects.append(None), summaries.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(object=objects, summary=summaries, error=errors)

    return videos.mapInPandas(run, schema)
