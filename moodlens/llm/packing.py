"""Packs tokenised documents into training sequences of a fixed length, best fit first.

Best-fit decreasing needs only how many pieces there are of each length, and lengths are
whole numbers up to the sequence length. So Spark counts the pieces per length, the packing
is planned over those counts (equal open sequences are handled together), and every piece
finds its place from its rank among the pieces of its length. The plan is that of packing
all pieces one by one, but no task ever holds them.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.session import materialize

SEQUENCE_LENGTH = 1024
END_ID = 2
# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """An encoder for the byte-level BPE vocabulary of a tokenizers JSON file.

    The same ids as the tokenizers library gives, several times faster; added tokens such as
    ``<|endoftext|>`` keep their own ids in a text. Vocabularies of this kind write bytes as
    printable characters.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    vocabulary, added = saved["model"]["vocab"], {t["content"]: t["id"] for t in saved.get("added_tokens") or ()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added and all(c in byte_of for c in token)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


class Run(NamedTuple):
    """The pieces of one length from rank ``first`` on: ``each`` in a row per sequence,
    from sequence ``sequence`` and offset ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class OpenSequences:
    """Open sequences by room left, with a segment tree over the possible rooms that finds
    the tightest one for a piece in logarithmic time."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.some = [False] * (2 * self.size)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]

    def _mark(self, room: int) -> None:
        at = room + self.size
        self.some[at] = bool(self.groups[room])
        while at > 1:
            at //= 2
            self.some[at] = self.some[2 * at] or self.some[2 * at + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.groups[room].append((first, count))
            self._mark(room)

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least ``need`` that an open sequence has."""
        at = need + self.size
        while not self.some[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.some[2 * at] else 2 * at + 1
        return at - self.size

    def take(self, room: int) -> tuple[int, int]:
        group = self.groups[room].pop()
        self._mark(room)
        return group


def plan_packing(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[Run]:
    """Best-fit decreasing over ``counts`` pieces per length; runs in order of length and rank."""
    sequences, used, runs = OpenSequences(length), 0, []
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = sequences.tightest(size)
            if room is None:
                room, first, count = length, used, -(-left // (length // size))
                used += count
            else:
                first, count = sequences.take(room)
            each = room // size
            full = min(count, left // each)
            runs.append(Run(size, rank, each, first, length - room))
            sequences.add(room - each * size, first, full)
            rest = left - full * each if full < count else 0
            if rest:
                sequences.add(room - rest * size, first + full, 1)
            untouched = count - full - bool(rest)
            sequences.add(room, first + full + bool(rest), untouched)
            rank += full * each + rest
            left -= full * each + rest
    return sorted(runs)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Each document's ids, cut into pieces; ``nth`` numbers a task's pieces of one length."""
    fields = [
        docs.schema[id_col], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType()),
    ] + [T.StructField("ids", T.ArrayType(T.IntegerType(), False))] * with_ids

    def encode(batches):
        encoder, task, seen = byte_bpe(tokenizer), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, ids = [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encoder.encode(text or "", allowed_special="all"), end_id], "<u4")
                    start, end = 0, (len(tokens) - 1) % length + 1
                    while start < len(tokens):
                        cut = tokens[start:end]
                        rows.append((row, -(-start // length), start, len(cut), zlib.crc32(cut.tobytes()), seen[len(cut)]))
                        ids.append(cut)
                        seen[len(cut)] += 1
                        start, end = end, end + length
                row, piece, start, size, crc, nth = (np.array(x, np.int64) for x in zip(*rows, strict=True))
                out = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), start, size, crc, pa.array(np.full(len(row), task), pa.int32()), nth]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(size)])
                    out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))))
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out], [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(encode, T.StructType(fields))


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Place every document in as few sequences of ``length`` tokens as best fit finds.

    ``tokenizer`` is a tokenizers JSON file with a byte-level BPE vocabulary that every
    executor can open (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``). A document is
    its ids and then ``end_id``; a longer one is cut so that only its first piece is short.

    Returns a row per piece: the id, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``sequence_id``, ``offset``
    there and, with ``with_ids``, the ``ids``. Null and empty texts are a lone ``end_id``.
    Rows with null or repeated ids are packed like any other; further columns are left out;
    an empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(token_pieces(docs, path, length, end_id, id_col, text_col, with_ids), "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_task.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(plan_packing(counts, length), np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = runs[np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (size << 48) + rank, "right") - 1]
        nth = rank - run[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + nth // run[:, 2]), pa.array(run[:, 4] + nth % run[:, 2] * size)], ["sequence_id", "offset"]
        )

    placed = pieces.join(ranked.drop("n"), ["task", "length"]).withColumn("at", place("length", F.col("nth") + F.col("earlier")))
    columns = [id_col, "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"] + ["ids"] * with_ids
    return placed.select(*columns)
