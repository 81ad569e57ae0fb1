"""Groups near-duplicate documents whose SimHash fingerprints differ in a few bits.

Distinct fingerprints are dealt to shards by a vantage-point tree: each node splits them by
their Hamming distance from one fingerprint. By the triangle inequality two fingerprints
within ``max_bits`` of each other lie on different sides only near the boundary, so only
those near it are sent to both. Each shard finds its exact pairs the same way and returns
them as stars, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.components import connected_components
from moodlens.llm.words import BETWEEN_BLANKS, find_words, text_slices
from moodlens.session import materialize

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Small shards spread the work, but every level of the tree sends more fingerprints to both
# sides. So past 2 ** SPREAD_DEPTH shards they first grow to FULL_SHARD fingerprints.
SMALL_SHARD, FULL_SHARD = 20_000, 1_000_000
SPREAD_DEPTH = 8
# How many fingerprints of each shard the tree is fitted on.
SAMPLE_PER_SHARD = 32
# Below this many fingerprints all pairs are compared.
LEAF = 1_500
_LANES = np.uint64(0x0101010101010101)


def fingerprints_of(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """A 64-bit SimHash of each text: a bit is set if over half its shingles' hashes have it."""
    words = find_words([b" ".join(t.split()) for t in texts], BETWEEN_BLANKS)
    counts = words.counts()
    n = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    begin = np.cumsum(n) - n
    first = np.repeat(words.first[:-1] - begin, n) + np.arange(n.sum())
    last = np.minimum(first + shingle, np.repeat(words.first[1:], n)) - 1
    data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)], np.uint64)
    # Bits are counted eight at a time, each in a byte of its own, in runs of at most 255.
    runs = [np.arange(a, a + k, 255) for a, k in zip(begin, n, strict=True) if k]
    out = np.zeros(len(texts), np.uint64)
    if not runs:
        return out
    some, at = np.flatnonzero(n), np.concatenate(runs)
    of_text = np.cumsum([0] + [len(r) for r in runs[:-1]])
    for low in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(low)) & _LANES, at).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(lanes.astype(np.int64), of_text)
        for byte in range(8):
            out[some] |= (2 * ones[:, byte] > n[some]).astype(np.uint64) << np.uint64(8 * byte + low)
    return out


class Tree:
    """A vantage-point tree whose nodes lie in level order: children of i at 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, groups = depth, [np.unique(sample)]
        self.points, self.radii = np.zeros((1 << depth) - 1, np.uint64), np.zeros((1 << depth) - 1, np.int64)
        for node in range(len(self.points)):
            group = groups[node]
            if len(group):
                self.points[node] = group[len(group) // 2]
                far = np.bitwise_count(group ^ self.points[node]).astype(np.int64)
                self.radii[node] = np.median(far)
            inner = far <= self.radii[node] if len(group) else np.zeros(0, bool)
            groups += [group[inner], group[~inner]]

    def deal(self, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, shard and whether it is a guest there, for each fingerprint and shard."""
        index, node, guest = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), bool)
        for _ in range(self.depth):
            far = np.bitwise_count(prints[index] ^ self.points[node]).astype(np.int64) - self.radii[node]
            # Outer fingerprints visit the inner side near the boundary; guests go wherever a match may be.
            inner = (far <= 0) | (far <= max_bits)
            outer = (far > 0) | guest & (far > -max_bits)
            index, node, guest = (
                np.concatenate([index[inner], index[outer]]), np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2]),
                np.concatenate([(guest | (far > 0))[inner], guest[outer]]),
            )
        return index, node - len(self.points), guest


def close_pairs(own: np.ndarray, guests: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within ``max_bits`` that have at least one fingerprint of ``own``, in blocks."""
    if not len(own):
        return
    if len(own) > LEAF:
        point = own[len(own) // 2]
        far, guest_far = (np.bitwise_count(x ^ point).astype(np.int64) for x in (own, guests))
        radius = np.median(far)
        inner = far <= radius
        if 0 < inner.sum() < len(own):
            near = ~inner & (far <= radius + max_bits)
            yield from close_pairs(own[inner], np.concatenate([guests[guest_far <= radius + max_bits], own[near]]), max_bits)
            yield from close_pairs(own[~inner], guests[guest_far > radius - max_bits], max_bits)
            return
    others = np.concatenate([own, guests])
    for at in range(0, len(own), 64):
        rows = own[at : at + 64]
        a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ others[None, at:]) <= max_bits)
        if len(a) > len(rows):
            yield rows[a], others[at:][b]


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair in place; ``roots`` gives every element's smallest member."""
    while True:
        one, two = roots[a], roots[b]
        apart = one != two
        if not apart.any():
            return
        np.minimum.at(roots, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def tree_depth(n: int) -> int:
    """Levels of the tree that deals ``n`` fingerprints to shards."""
    levels = lambda size: max(0, int(np.ceil(np.log2(max(n, 1) / size))))
    return max(min(SPREAD_DEPTH, levels(SMALL_SHARD)), levels(FULL_SHARD))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (print, root) that connect all of the distinct ``print`` within ``max_bits``."""
    n = prints.count()
    depth = tree_depth(n)
    wanted = SAMPLE_PER_SHARD << depth
    sample = prints.where(F.pmod(F.xxhash64("print"), F.lit(max(1, n // wanted))) == 0).limit(4 * wanted)
    tree = Tree(np.array([r["print"] for r in sample.collect()], np.int64).view(np.uint64), depth)

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            index, shard, guest = tree.deal(own.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[index]), pa.array(guest)], ["shard", "print", "guest"])

    def link(table: pa.Table) -> pa.Table:
        all_prints, guest = table["print"].to_numpy().view(np.uint64), table["guest"].to_numpy()
        values = np.unique(all_prints)
        roots = np.arange(len(values))
        for a, b in close_pairs(all_prints[~guest], all_prints[guest], max_bits):
            merge(roots, np.searchsorted(values, a), np.searchsorted(values, b))
        linked = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"print": values[linked].view(np.int64), "root": values[roots[linked]].view(np.int64)})

    dealt = prints.select("print").mapInArrow(deal, "shard bigint, print bigint, guest boolean")
    return dealt.groupBy("shard").applyInArrow(link, "print bigint, root bigint")


def group_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Words stand between blanks, A-Z in lower case. Shingles are ``shingle`` words joined by
    spaces and hashed by XXH64; repeats count, and a shorter text is a single shingle.

    Returns a row per document: the id, ``fingerprint`` (a signed 64-bit number) and
    ``component_id``, the smallest id of its group (its own if it is alone). Null, empty and
    blank texts have fingerprint zero and are grouped like any other. Rows without an id are
    grouped too, with a null ``component_id`` if no row of the group has an id; further
    columns are left out.
    """
    schema = T.StructType([docs.schema[id_col]]).add("fingerprint", T.LongType())

    def fingerprint(batches):
        for batch in batches:
            for part, texts in text_slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fingerprints_of(texts, shingle).view(np.int64))], [id_col, "fingerprint"])

    printed = materialize(docs.select(id_col, F.col(text_col).cast("binary").alias(text_col)).mapInArrow(fingerprint, schema), "fingerprints")
    prints = materialize(printed.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    groups = connected_components(materialize(link_fingerprints(prints, max_bits), "fingerprint-links"))
    member = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = member.join(least, "component").select("print", "component_id")
    return printed.join(ids, printed["fingerprint"] == ids["print"]).select(id_col, "fingerprint", "component_id")
