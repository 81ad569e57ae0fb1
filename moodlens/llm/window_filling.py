"""Packs tokenised documents into full training sequences and cuts few of them.

Every document's tokens past its last full sequence form a rest. Combinations of two or three
lengths that fill a sequence exactly are enumerated, and non-negative least squares finds how
often to repeat each so that together they use up the histogram of rests. The counts are rounded
up while rests last, then the combinations that still can be made are. What is left over is laid
end to end and cut at sequence borders; its last tokens go into sequences as long as powers of
two, so nothing needs padding.

Only the histogram, one count per length, reaches Spark's driver. A rest finds its place from
its rank among the rests of its length.
"""

from __future__ import annotations

import os
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.packing import byte_bpe
from moodlens.session import materialize

SEQUENCE_LENGTH = 2048
END_ID = 1
ITERATIONS = 50


def combinations(present: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to fill ``length`` with one length repeated, alone or with another once, or with
    three different lengths. Returns the lengths and how often each is taken, a row per way;
    unused places have length 0."""
    has = np.zeros(length + 1, bool)
    has[present] = True
    parts, times = [], []

    def add(*ways: tuple) -> None:
        columns = [np.broadcast_to(x, np.shape(ways[0][0])) for way in ways for x in way]
        columns += [np.zeros_like(columns[0])] * (6 - len(columns))
        parts.append(np.stack(columns[::2], 1))
        times.append(np.stack(columns[1::2], 1))

    for one in present:
        repeats = np.arange(1, length // one + 1)
        rest = length - repeats * one
        add((np.full((rest == 0).sum(), one), repeats[rest == 0]))
        pair = has[rest] & (rest > 0) & (rest != one) & ((repeats > 1) | (rest > one))
        add((rest[pair], 1), (one, repeats[pair]))
        two = present[present > one]
        three = length - one - two
        two, three = two[three > two], three[three > two]
        add((two[has[three]], 1), (one, 1), (three[has[three]], 1))
    if not parts:
        return np.zeros((0, 3), np.int64), np.zeros((0, 3), np.int64)
    return np.concatenate(parts).astype(np.int64), np.concatenate(times).astype(np.int64)


def repeat_counts(parts: np.ndarray, times: np.ndarray, histogram: np.ndarray, iterations: int = ITERATIONS) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the lengths used
    come closest to ``histogram``. Multiplicative updates keep the counts from going negative."""
    needed = (times * histogram[parts]).sum(1)
    counts = np.full(len(parts), histogram.sum() / max(1, times.sum()))
    for _ in range(iterations):
        used = np.bincount(parts.ravel(), (times * counts[:, None]).ravel(), len(histogram))
        counts *= needed / np.maximum((times * used[parts]).sum(1), 1e-12)
    return counts


class Plan(NamedTuple):
    """Where rests go. ``runs`` has rows (length, first rank, how many per sequence, first
    sequence, offset); ranks of a length from ``taken`` on are laid end to end, from ``begin``
    on, in sequences from ``stream`` on. ``edges`` are the borders of the short last ones."""

    runs: np.ndarray
    taken: np.ndarray
    begin: np.ndarray
    stream: int
    edges: list[int]

    def cuts(self, size: int, rank: int, length: int) -> list[tuple[int, int, int, int]]:
        """Pieces (start, length, sequence, offset) of a rest that is laid end to end."""
        at, done, pieces = int(self.begin[size]) + (rank - int(self.taken[size])) * size, 0, []
        while done < size:
            if at < self.edges[0]:
                number, begin, end = at // length, at // length * length, (at // length + 1) * length
            else:
                k = int(np.searchsorted(self.edges, at, "right"))
                number, begin, end = self.edges[0] // length + k - 1, self.edges[k - 1], self.edges[k]
            some = min(size - done, end - at)
            pieces.append((done, some, self.stream + number, at - begin))
            done, at = done + some, at + some
        return pieces


def plan_filling(histogram: np.ndarray, length: int) -> Plan:
    """Plan for ``histogram[n]`` rests of ``n`` tokens, ``n`` from 1 to ``length``."""
    rests = histogram.copy()
    rests[length] = 0
    parts, times = combinations(np.flatnonzero(rests), length)
    counts = np.ceil(repeat_counts(parts, times, rests) - 1e-9).astype(np.int64)
    left, taken, sequence = rests.tolist(), np.zeros(length + 1, np.int64), int(histogram[length])
    runs = [(length, 0, 1, 0, 0)]
    order = np.argsort(-counts, kind="stable").tolist()
    most = [*counts[order].tolist(), *[int(rests.sum())] * len(order)]  # the second time all that are left
    for way, at_most in zip(order * 2, most, strict=True):
        used = [(n, each) for n, each in zip(parts[way].tolist(), times[way].tolist(), strict=True) if each]
        count = min(at_most, *(left[n] // each for n, each in used))
        if count <= 0:
            continue
        offset = 0
        for n, each in used:
            runs.append((n, int(taken[n]), each, sequence, offset))
            taken[n] += count * each
            left[n] -= count * each
            offset += n * each
        sequence += count
    taken[length] = histogram[length]
    over = np.array(left, np.int64) * np.arange(length + 1)
    total = int(over.sum())
    edges = [total - total % length]
    for bit in reversed(range(length.bit_length())):
        if total % length >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    return Plan(np.array(sorted(runs), np.int64), taken, np.cumsum(over) - over, sequence, edges)


def _tokenise(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """A row per full sequence of a document and one for its rest. ``nth`` numbers the rows of
    one length in a task. ``ids`` are kept where the row may be cut, or always if asked for."""
    fields = [docs.schema[id_col]] + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "task", "nth")]
    fields.append(T.StructField("ids", T.BinaryType()))

    def encode(batches):
        encoder, task, seen = byte_bpe(tokenizer), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.slice(at, 256), []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encoder.encode(text or "", allowed_special="all"), end_id], "<u4")
                    for start in range(0, len(tokens), length):
                        piece = tokens[start : start + length].tobytes()
                        size = len(piece) // 4
                        rows.append((row, start, size, zlib.crc32(piece), len(tokens), task, seen[size], piece if with_ids or size < length else None))
                        seen[size] += 1
                row, *columns, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), *[pa.array(c, pa.int64()) for c in columns], pa.array(ids, pa.binary())], [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(encode, T.StructType(fields))


def fill_sequences(
    docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Place every token of the documents in sequences of ``length`` without padding.

    ``tokenizer`` is a tokenizers JSON file with a byte-level BPE vocabulary that every executor
    can open (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``). A document is its ids and
    then ``end_id``. All sequences are full, except that the last tokens go into at most one
    sequence for each smaller power of two.

    Returns a row per piece of a document: the id, ``start`` (its ids before the piece),
    ``length``, ``ids_crc32`` of the piece's little-endian 32-bit ids, ``doc_tokens`` (ids of the
    document), ``sequence_id``, ``offset`` there and, with ``with_ids``, the ``ids``. Null and
    empty texts are a lone ``end_id``. Rows with null or repeated ids are packed like any other;
    further columns are left out; an empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rests = materialize(_tokenise(docs, path, length, end_id, id_col, text_col, with_ids), "token-rests")
    by_task = rests.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = np.zeros(length + 1, np.int64)
    for r in rests.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    plan = plan_filling(histogram, length)

    fields = [docs.schema[id_col]] + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType(), False))] * with_ids

    def place(batches):
        keys = (plan.runs[:, 0] << 48) + plan.runs[:, 1]
        for batch in batches:
            start, size, crc, tokens, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("start", "length", "ids_crc32", "doc_tokens", "rank"))
            run = plan.runs[np.searchsorted(keys, (size << 48) + rank, "right") - 1]
            nth, whole = rank - run[:, 1], rank < plan.taken[size]
            sequence, offset, ids = run[:, 3] + nth // run[:, 2], run[:, 4] + nth % run[:, 2] * size, batch.column("ids")
            rows = [(k, start[k], size[k], crc[k], tokens[k], sequence[k], offset[k], ids[k].as_py() if with_ids else None) for k in np.flatnonzero(whole)]
            for k in np.flatnonzero(~whole):
                own = ids[k].as_py()
                for done, some, into, at in plan.cuts(int(size[k]), int(rank[k]), length):
                    piece = own[4 * done : 4 * (done + some)]
                    rows.append((k, start[k] + done, some, zlib.crc32(piece), tokens[k], into, at, piece))
            if rows:
                row, *columns, ids = zip(*rows, strict=True)
                out = [batch.column(0).take(pa.array(row)), *[pa.array(np.array(c, np.int64)) for c in columns]]
                out += [pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32()))] * with_ids if with_ids else []
                yield pa.RecordBatch.from_arrays(out, [f.name for f in fields])

    ranked = rests.join(ranks, ["task", "length"]).select(
        F.col(id_col), "start", "length", "ids_crc32", "doc_tokens", (F.col("nth") + F.col("earlier")).alias("rank"), "ids")
    return ranked.mapInArrow(place, T.StructType(fields))
