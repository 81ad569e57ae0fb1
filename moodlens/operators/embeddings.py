"""Sums of word vectors per text, for vector tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from moodlens.functions import text as T
from moodlens.session import materialize

ROW = "_row"
# Groups have at most 2 to this power neighbouring rows.
GROUP_BITS = 14


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once with a number for each row, for joins back to the row."""
    return materialize(df.withColumn(ROW, F.monotonically_increasing_id()), name, "zstd")


def add_vector_sum(rows: DataFrame, tokens: Column, vectors: DataFrame, name: str, spent: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: struct of ``sum``, the vectors of a numbered row's tokens added up, and
    ``n_known``, how many tokens have a vector.

    ``tokens`` is an array, or a cleaned text with single spaces between them, which travels lighter.
    Repeated tokens count each time and unknown ones add nothing; with none known the sum is
    zeros. Null tokens give null. A word listed twice in ``vectors`` (word, vector) has its
    smallest vector. Each group of neighbouring rows gets the vector of every word in it once,
    so that vectors don't travel for each token. Columns in ``spent`` are needed for the tokens only:
    they don't travel and are left out of the result.
    """
    known = vectors.where(F.col("word").isNotNull() & F.col("vector").isNotNull())
    first = known.select(F.size("vector")).first()
    width = first[0] if first else 0
    table = known.groupBy("word").agg(F.min("vector").alias("_v"))
    group = F.shiftright(ROW, GROUP_BITS)
    joined = rows.select(tokens.alias("_tokens")).schema["_tokens"].dataType == StringType()
    grouped = rows.withColumns({"_group": group, "_tokens": tokens}).drop(*spent)
    words = rows.select(group.alias("_near"), F.explode(T.split_clean(tokens) if joined else tokens).alias("word")).distinct()

    def add(texts: pa.Table, found: pa.Table) -> pa.Table:
        lists = pa.concat_arrays(texts.column("_tokens").chunks)
        lists = pc.split_pattern(lists, " ") if joined else lists
        coded = lists.flatten().dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=found.column("word")).fill_null(len(found)).to_numpy()
        at = place[coded.indices.to_numpy()]
        row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).fill_null(0).to_numpy())
        # The last vector, zeros, is that of unknown words.
        table = np.zeros((len(found) + 1, width))
        table[:-1] = found.column("_v").combine_chunks().flatten().to_numpy().reshape(len(found), width)
        sums = np.zeros((len(texts), width))
        for k in range(0, len(at), 8192):
            own = row[k : k + 8192]
            begins = np.flatnonzero(np.diff(own, prepend=-1))
            sums[own[begins]] += np.add.reduceat(table[at[k : k + 8192]], begins)
        n_known = np.bincount(row[at < len(found)], minlength=len(texts))
        offsets = pa.array(np.arange(len(texts) + 1) * width, pa.int32())
        out = texts.drop_columns(["_group", "_tokens"]).append_column("_sum", pa.ListArray.from_arrays(offsets, pa.array(sums.ravel())))
        return out.append_column("_known", pa.array(n_known, pa.int32(), mask=lists.is_null().to_numpy(zero_copy_only=False)))

    schema = StructType([*rows.drop(*spent).schema, *rows.sparkSession.createDataFrame([], "_sum array<double>, _known int").schema])
    summed = grouped.groupBy("_group").cogroup(words.join(table, "word").groupBy("_near")).applyInArrow(add, schema)
    return summed.withColumn(name, F.when(F.col("_known").isNotNull(), F.struct(F.col("_sum").alias("sum"), F.col("_known").alias("n_known")))).drop("_sum", "_known")
