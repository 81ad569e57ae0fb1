"""Lemma lookups and text cleaning by a small, fixed lexicon, run as Arrow-batched hash lookups.

Spark's map lookup scans keys linearly, and an explode/join/regroup round trip would
shuffle every token of every document. As the lexicon has a proven size bound, each
executor instead receives it once as a broadcast variable and resolves whole Arrow batches
of tokens with hash lookups, keeping the document rows where they are.

The UDF body is a self-contained closure, so executors need only pyarrow and numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.session import bounded

# Upper bound on the lexicon shipped to every executor.
MAX_LEXICON_ROWS = 2_000_000


def broadcast_lexicon(lexicon: DataFrame, max_rows: int = MAX_LEXICON_ROWS) -> Broadcast:
    """The lemma of each form in ``lexicon`` (form, lemma), sent once to every executor."""
    bounded(lexicon, max_rows, "lemma lexicon")
    pairs = lexicon.select("form", "lemma").toArrow()
    lemmas = dict(zip(pairs.column("form").to_pylist(), pairs.column("lemma").to_pylist(), strict=True))
    return lexicon.sparkSession.sparkContext.broadcast(lemmas)


def lemmatizer(lexicon: Broadcast) -> Callable[[Column], Column]:
    """Return a Column function mapping token arrays to lemma arrays.

    Tokens equal to a form become its lemma, other tokens stay. Lemmas are not looked up
    again. Null arrays stay null.
    """

    @F.arrow_udf("array<string>")
    def lemmatize(tokens: pa.Array) -> pa.Array:
        import numpy as np
        import pyarrow as pa

        # Each distinct token of the batch is looked up once, in a table kept by the worker.
        table = lexicon.value
        offsets = np.asarray(tokens.offsets, dtype=np.int64)
        coded = tokens.flatten().dictionary_encode()
        lemmas = pa.array([table.get(t, t) for t in coded.dictionary.to_pylist()], pa.string())
        mapped = lemmas.take(coded.indices)
        return pa.ListArray.from_arrays(
            pa.array(offsets - offsets[0], pa.int32()), mapped, mask=tokens.is_null()
        )

    return _pinned(lemmatize)


def text_cleaner(lexicon: Broadcast, dropped: Iterable[str], junk: Iterable[str], clitic: str, min_tokens: int) -> Callable[[Column], Column]:
    """Return a Column function with the whole cleaning rule (see ``functions.text``) in one step.

    What becomes of a token depends on the token alone, so each distinct one of a batch goes
    through the rule once. ``dropped`` has all clitics that ``clitic`` finds at a token's end.
    """
    # Letters in lower case and apostrophes stay; every other byte becomes a space.
    kept = bytes(b if b in b"'abcdefghijklmnopqrstuvwxyz" else 32 for b in bytes(range(256)).lower())
    dropped, junk = frozenset(dropped), frozenset(junk)

    @F.arrow_udf("string")
    def clean(text: pa.Array) -> pa.Array:
        import re

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        table, ending = lexicon.value, re.compile(clitic)

        def term(token: str) -> str | None:
            """The one term that is left of a token, if any."""
            for part in ending.sub(r"\1 \2", token).split():
                if part not in dropped:
                    lemma = table.get(part, part)
                    return None if lemma in junk else lemma
            return None

        _, offsets, data = text.buffers()
        letters = pa.py_buffer(data.to_pybytes().translate(kept) if data else b"")
        tokens = pc.ascii_split_whitespace(pa.Array.from_buffers(text.type, len(text), [None, offsets, letters], offset=text.offset))
        coded = tokens.flatten().dictionary_encode()
        terms = pa.array([term(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(terms.is_valid().to_numpy(zero_copy_only=False))])
        ends = ends[np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])]
        few = pa.array(np.diff(ends) < min_tokens)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms.drop_null())
        return pc.if_else(pc.or_(few, text.is_null()), None, pc.binary_join(lists, " "))

    return _pinned(clean)


def _pinned(udf) -> Callable[[Column], Column]:
    # Declared non-deterministic only to pin its place in the plan: a filter on the
    # cleaned text must not be pushed below a deduplicating aggregate or a union,
    # which would clean every raw row (twice) instead of each distinct text once.
    pinned = udf.asNondeterministic()

    def apply(values: Column) -> Column:
        return pinned(values)

    return apply
