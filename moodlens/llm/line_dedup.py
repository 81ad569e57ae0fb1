"""Drops lines that an earlier document already has.

Every distinct line gets a slot in an index of shards. A shard is a minimal perfect hash
over its line hashes with compact arrays beside it: fingerprint, number of documents, and
the first document. Documents send their line hashes to the shards and get back those to
drop, so texts of lines are never joined. Lines that a large share of documents repeat are
few by arithmetic; their slots go to every task instead, which keeps the shards even.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.words import BLANKS, scramble
from moodlens.session import materialize

MIN_CHARACTERS = 10
# Lines in more than this share of all (document, line) pairs are looked up in every task:
# at most 1 / HOT_SHARE lines.
HOT_SHARE = 1e-4
SHARD_LINES = 100_000


def line_key(line: bytes, least: int = MIN_CHARACTERS) -> int | None:
    """Hash of the line without outer blanks and in lower case; None for short lines."""
    key = line.strip(BLANKS).lower()
    if len(key) < least or len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least:
        return None
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


class LineIndex:
    """A minimal perfect hash: each level is a bit array in which keys that meet no other
    take their bit, and the rest try the next level. A key's slot is the number of bits
    before its own."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0] + [int(x.sum()) for x in levels])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scramble(keys.view(np.uint64) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> LineIndex:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 where the key is surely not in the index."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = self._place(keys[left], level, len(bits))
            here = bits[place]
            out[left[here]] = self.before[level] + self.ranks[level][place[here]]
            left = left[~here]
        return out

    def pack(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def unpack(cls, levels: list[bytes]) -> LineIndex:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8))[: int.from_bytes(x[:8], "little")].astype(bool) for x in levels])


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (scramble(~keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def document_lines(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """A row per document and distinct line key."""
    schema = T.StructType([docs.schema[id_col], T.StructField("key", T.LongType())])

    def keys(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = {line_key(line, least) for line in (text or b"").split(b"\n")} - {None}
                rows.append(len(own))
                found += own
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), rows))), pa.array(found, pa.int64())], [id_col, "key"])

    return docs.where(F.col(id_col).isNotNull()).select(id_col, F.col(text_col).cast("binary")).mapInArrow(keys, schema)


def build_index(lines: DataFrame, id_col: str, n_shards: int) -> DataFrame:
    """The shards; ``lines`` has a row per distinct key with its documents and the first one."""
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("levels", T.ArrayType(T.BinaryType())),
        T.StructField("fingerprints", T.BinaryType()), T.StructField("counts", T.BinaryType()),
        T.StructField("owners", T.ArrayType(lines.schema["owner"].dataType)),
    ])

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        index = LineIndex.build(keys)
        order = np.argsort(index.slots(keys))
        counts = np.minimum(table["n_docs"].to_numpy()[order], 255).astype(np.uint8)
        return pa.Table.from_pydict({
            "shard": [table["shard"][0].as_py()], "levels": [index.pack()], "fingerprints": [_fingerprints(keys[order]).tobytes()],
            "counts": [counts.tobytes()], "owners": [table["owner"].take(pa.array(order)).combine_chunks()],
        }, schema=pa.schema([("shard", pa.int64()), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("counts", pa.binary()), ("owners", pa.list_(table["owner"].type))]))

    return lines.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy("shard").applyInArrow(build, schema)


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, least: int) -> tuple[DataFrame, dict]:
    """The keys each document has to drop, and the first document of the most common ones."""
    pairs = document_lines(docs, id_col, text_col, least)
    lines = materialize(pairs.groupBy("key").agg(F.min(id_col).alias("owner"), F.max(id_col).alias("last"), F.count("*").alias("n")), "lines")
    n_lines, n_pairs = lines.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    repeated = F.col("owner") != F.col("last")
    hot = {r["key"]: r["owner"] for r in lines.where((F.col("n") > HOT_SHARE * n_pairs) & (F.col("n") > 100) & repeated).collect()}
    n_shards = n_pairs // SHARD_LINES + 1
    counted = lines.select("key", "owner", F.when(repeated, F.greatest("n", F.lit(2))).otherwise(1).alias("n_docs"))
    index = build_index(counted, id_col, n_shards)
    known = np.array(sorted(hot), np.int64)

    @F.arrow_udf("boolean")
    def is_hot(key: pa.Array) -> pa.Array:
        return pa.array(np.isin(key.to_numpy(), known))

    probes = pairs.where(~is_hot("key")).withColumn("shard", F.pmod("key", F.lit(n_shards)))
    schema = T.StructType([docs.schema[id_col], T.StructField("key", T.LongType())])

    def probe(shard: pa.Table, asked: pa.Table) -> pa.Table:
        asked = asked.select([id_col, "key"])
        if not len(shard) or not len(asked):
            return asked.slice(0, 0)
        row, keys = shard.slice(0, 1), asked["key"].to_numpy()
        slots = LineIndex.unpack(row["levels"][0].as_py()).slots(keys)
        prints, counts = np.frombuffer(row["fingerprints"][0].as_py(), np.uint32), np.frombuffer(row["counts"][0].as_py(), np.uint8)
        found = (slots >= 0) & (prints[slots] == _fingerprints(keys)) & (counts[slots] > 1)
        asked, owners = asked.filter(pa.array(found)), row["owners"].combine_chunks().flatten().take(pa.array(slots[found]))
        return asked.filter(pc.not_equal(asked[id_col], pa.chunked_array([owners])))

    dropped = index.groupBy("shard").cogroup(probes.groupBy("shard")).applyInArrow(probe, schema)
    return dropped.groupBy(id_col).agg(F.collect_list("key").alias("keys")), hot


def drop_repeated_lines(docs: DataFrame, least: int = MIN_CHARACTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines whose key an earlier document (by id) has too.

    A line's key is the line without outer blanks, A-Z in lower case; keys under ``least``
    characters never count. The first document keeps all its lines, repeats included.

    Returns the documents with the lines left in the text column, and ``n_lines`` (before)
    and ``n_dropped``; columns of these names are replaced. A null or empty text is one
    empty line and stays as it is. Rows without an id neither drop lines nor own them; rows
    that share an id count as one document. Lines are told apart by 64-bit hashes.
    """
    dropped, hot = repeated_lines(docs, id_col, text_col, least)
    docs = docs.drop("n_lines", "n_dropped")

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def rewrite(doc: pa.Array, text: pa.Array, keys: pa.Array) -> pa.Array:
        out = []
        for own, whole, drop in zip(doc.to_pylist(), text.to_pylist(), keys.to_pylist(), strict=True):
            lines, drop = (whole or b"").split(b"\n"), set(drop or ())
            if own is not None and hot:
                drop.update(k for k in map(lambda x: line_key(x, least), lines) if k in hot and hot[k] != own)
            kept = [x for x in lines if line_key(x, least) not in drop] if drop else lines
            out.append({"text": None if whole is None else b"\n".join(kept).decode("utf-8", "replace"), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    rows = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("doc"))
    joined = rows.join(dropped.withColumnRenamed(id_col, "owner"), F.col("id") == F.col("owner"), "left")
    done = joined.withColumn("kept", rewrite("id", F.col("doc")[text_col].cast("binary"), "keys"))
    columns = [F.col("kept.text" if c == text_col else f"doc.{c}").alias(c) for c in docs.columns]
    return done.select(*columns, "kept.n_lines", "kept.n_dropped")
