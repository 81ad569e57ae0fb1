"""Finds passages of benchmark items in documents by winnowing.

Both sides keep the smallest hash of every few neighbouring word 5-grams. A shared run of
``WINDOW`` words always keeps a common hash, so joining the kept hashes misses none; each
match is then extended word by word, which leaves only true passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.words import ALPHANUMERIC, Words, find_words, hash_words, ngram_hashes, text_slices
from moodlens.session import materialize

WINDOW = 10
GRAM = 5
# Documents send only hashes whose bit is set in a filter of this many bits (2 MB).
FILTER_BITS = 1 << 24
_BLOCK_BITS = 32_768


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest hash (the last of equal ones) in every ``span`` neighbours."""
    if len(grams) < span:
        return np.zeros(0, np.int64)
    best, value = np.arange(len(grams) - span + 1), grams[: len(grams) - span + 1]
    for k in range(1, span):
        other = grams[k : len(grams) - span + 1 + k]
        best, value = np.where(other <= value, np.arange(len(best)) + k, best), np.minimum(value, other)
    return np.unique(best)


_MARK = {"gram": pa.int64(), "at": pa.int64(), "words": pa.int32(), "around": pa.binary()}
_MARKS = T.ArrayType(T.StructType([
    T.StructField("gram", T.LongType()), T.StructField("at", T.LongType()),
    T.StructField("words", T.IntegerType()), T.StructField("around", T.BinaryType()),
]))


def _marks(words: Words, hashes: np.ndarray, size: int, reach: int, outside: int, bits: np.ndarray | None) -> tuple:
    """Text, hash, start and surroundings of the runs of ``size`` words that stand for a text.

    With ``reach`` these are the winnowed ones, and their surroundings are the hashes of
    ``reach`` more words on both sides (``outside`` beyond the text); else all of them.
    """
    grams = ngram_hashes(hashes, size)
    at = winnow(grams, reach + 1) if reach else np.arange(len(grams))
    if bits is not None:
        at = at[bits[(grams[at] % np.uint64(FILTER_BITS)).astype(np.int64)]]
    text = np.searchsorted(words.first, at, "right") - 1
    whole = at + size <= words.first[text + 1]
    at, text = at[whole], text[whole]
    around = [b""] * len(at)
    if reach and len(at):
        near = at[:, None] + np.arange(-reach, size + reach)
        inside = (near >= words.first[text][:, None]) & (near < words.first[text + 1][:, None])
        around = [x.tobytes() for x in np.where(inside, hashes[np.clip(near, 0, len(hashes) - 1)], np.uint64(outside))]
    return text, grams[at].view(np.int64), at - words.first[text], np.full(len(at), size), around


def _as_lists(found: list[tuple], n_texts: int) -> pa.Array:
    """The marks as one list per text."""
    text = np.concatenate([f[0] for f in found])
    order = np.argsort(text, kind="stable")
    fields = [np.concatenate([f[k] for f in found])[order] for k in (1, 2, 3)]
    around = [x for f in found for x in f[4]]
    columns = [*fields, [around[i] for i in order]]
    marks = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _MARK.values(), strict=True)], list(_MARK))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(n_texts + 1)), pa.int32()), marks)


def mark_items(items: DataFrame, id_col: str, text_col: str, window: int, gram: int) -> DataFrame:
    """A row per kept hash of each item; an item shorter than a window is one run."""
    reach = window - gram

    def mark(batches):
        for batch in batches:
            for part, texts in text_slices(batch, text_col):
                words = find_words(texts, ALPHANUMERIC)
                hashes, counts = hash_words(words), words.counts()
                found = [_marks(words, hashes, gram, reach, 1, None)]
                found[0] = _chosen(found[0], counts[found[0][0]] >= window)
                for size in {*counts[counts < window].tolist()} - {0}:
                    short = _marks(words, hashes, size, 0, 1, None)
                    found.append(_chosen(short, counts[short[0]] == size))
                yield pa.RecordBatch.from_arrays([part.column(0), _as_lists(found, len(texts))], [id_col, "marks"])

    schema = T.StructType([items.schema[id_col]]).add("marks", _MARKS)
    marked = items.select(id_col, F.col(text_col).cast("binary").alias(text_col)).mapInArrow(mark, schema)
    return marked.select(F.col(id_col).alias("item"), F.explode("marks").alias("m")).select("item", "m.*").distinct()


def _chosen(found: tuple, which: np.ndarray) -> tuple:
    return (*(x[which] for x in found[:4]), [x for x, yes in zip(found[4], which, strict=True) if yes])


def mark_documents(docs: DataFrame, id_col: str, text_col: str, window: int, gram: int, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """Number of words and the kept hashes that may occur in an item, for each document."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def mark(batches):
        where = np.unpackbits(sent.value).astype(bool)
        for batch in batches:
            for part, texts in text_slices(batch, text_col):
                words = find_words(texts, ALPHANUMERIC)
                hashes = hash_words(words)
                found = [_marks(words, hashes, gram, window - gram, 0, where)] + [_marks(words, hashes, n, 0, 0, where) for n in sizes]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words.counts(), pa.int64()), _as_lists(found, len(texts))], [id_col, "n_words", "marks"])

    schema = T.StructType([docs.schema[id_col]]).add("n_words", T.LongType()).add("marks", _MARKS)
    return docs.select(id_col, F.col(text_col).cast("binary").alias(text_col)).mapInArrow(mark, schema)


def gram_filter(grams: DataFrame) -> np.ndarray:
    """Which of ``FILTER_BITS`` remainders occur among the grams: 2 MB however many there are."""
    bit = grams.select((F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit"))
    blocks = bit.groupBy(F.expr("bitmap_bucket_number(bit)").alias("block")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    out = np.zeros(FILTER_BITS, bool)
    for r in blocks.collect():
        first = (r["block"] - 1) * _BLOCK_BITS
        out[first : first + _BLOCK_BITS] = np.unpackbits(np.frombuffer(bytes(r["bits"]), np.uint8), bitorder="little")
    return np.packbits(out)


def _extension(window: int, gram: int):
    """Words that agree before and after a shared gram; null when no window fits."""
    reach = window - gram

    @F.arrow_udf("struct<before: int, after: int>")
    def extend(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        sides = [np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (ours, theirs)]
        same = sides[0] == sides[1]
        before = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
        after = np.cumprod(same[:, reach + gram :], axis=1).sum(axis=1)
        fits = (before + after + gram >= window) & same[:, reach : reach + gram].all(axis=1)
        return pa.StructArray.from_arrays([pa.array(before, pa.int32()), pa.array(after, pa.int32())], ["before", "after"], mask=pa.array(~fits))

    return extend


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Passages of ``window`` or more words that documents share with benchmark items.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. An item
    with fewer words than a window is found where all its words stand in a row.

    Returns a row per document: the id, ``n_words``, ``n_hit`` (words inside any passage),
    ``items`` (distinct ids of the items found) and ``spans`` (start and end word, end
    exclusive, overlaps merged). Null and empty texts have no words. Rows that share an id
    each get the passages of all of them; further columns are left out.
    """
    keys = materialize(mark_items(items, item_col, item_text_col, window, gram), "item-marks")
    sizes = [r["words"] for r in keys.where(F.length("around") == 0).select("words").distinct().collect()]
    docs = materialize(mark_documents(docs, id_col, text_col, window, gram, gram_filter(keys), sizes), "document-marks")

    ours = docs.select(F.col(id_col).alias("doc"), F.explode("marks").alias("m")).select("doc", F.col("m.at").alias("start"), "m.gram", "m.words", F.col("m.around").alias("ours"))
    met = ours.join(keys.drop("at"), ["gram", "words"])
    short = met.where(F.length("ours") == 0).select("doc", "item", "start", (F.col("start") + F.col("words")).alias("end"))
    grown = met.where((F.length("ours") > 0) & (F.length("around") > 0)).withColumn("more", _extension(window, gram)("ours", "around")).where("more is not null")
    long = grown.select("doc", "item", (F.col("start") - F.col("more.before")).alias("start"), (F.col("start") + F.col("words") + F.col("more.after")).alias("end"))
    found = long.union(short).groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"), F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    merged = F.expr("""
        aggregate(spans, cast(array() as array<struct<start: bigint, end: bigint>>), (done, x) ->
          if(size(done) > 0 and x.start <= element_at(done, -1).end,
             concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(x.end, element_at(done, -1).end)))),
             concat(done, array(named_struct('start', x.start, 'end', x.end)))))""")
    found = found.select("doc", "items", merged.alias("spans"))
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.start)")
    return docs.join(found, docs[id_col].eqNullSafe(found["doc"]), "left").select(
        docs[id_col], "n_words", F.when(F.col("spans").isNull(), 0).otherwise(n_hit).cast("long").alias("n_hit"),
        F.coalesce("items", F.expr("array()").cast(found.schema["items"].dataType)).alias("items"),
        F.coalesce("spans", F.expr("array()").cast(found.schema["spans"].dataType)).alias("spans"),
    )
