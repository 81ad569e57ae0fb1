"""A trie of the turns that conversations begin with, to see what a prefix cache would save.

Each task builds z-fast tries over batches of conversations. Nodes with a single way on are merged
into edges. An edge is hashed by the prefix at its two-fattest depth, the depth on it that the
highest power of two divides. So the place where a new conversation leaves the trie is found
by a binary search over depths, with one hash lookup each. When a batch is done, its edges are
expanded to a row per prefix; Spark adds up the rows of all batches.

Prefixes are known by a digest that continues that of the prefix before. A conversation is dealt
with in segments of bounded length, each starting from the digest before it.
"""

from __future__ import annotations

import hashlib
import itertools
from bisect import bisect_left
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from moodlens.llm.streams import batches_of, rows_of
from moodlens.session import materialize

SEGMENT = 1024
TRIE_SIZE = 300_000
ROOT = b""


class Edge:
    """Prefixes of depths ``top + 1`` to ``top + len(digests)``, all with the same conversations.
    ``ends`` inserted sequences end at the last of them, ``least`` is the smallest of these."""

    __slots__ = ("parent", "top", "digests", "words", "ends", "least")

    def __init__(self, parent: Edge | None, top: int, digests: list[bytes], words: list[int]):
        self.parent, self.top, self.digests, self.words, self.ends, self.least = parent, top, digests, words, 0, None

    @property
    def bottom(self) -> int:
        return self.top + len(self.digests)


def two_fattest(low: int, high: int) -> int:
    """The number in ``low + 1`` to ``high`` that the highest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class ZFastTrie:
    """Edges by the prefix at their two-fattest depth (``handles``) and by their first prefix."""

    def __init__(self) -> None:
        self.handles: dict[bytes, Edge] = {}
        self.firsts: dict[bytes, Edge] = {}
        self.roots: dict[bytes, Edge] = {}
        self.size = 0

    def _hash(self, edge: Edge) -> None:
        self.handles[edge.digests[two_fattest(edge.top, edge.bottom) - edge.top - 1]] = edge
        self.firsts[edge.digests[0]] = edge

    def exit_edge(self, root: Edge, digests: list[bytes]) -> Edge:
        """The last edge that the sequence ``digests`` after ``root`` goes along, wholly or not."""
        start, edge = root.bottom, root
        low, high = start, start + len(digests)
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(digests[depth - start - 1])
            if found is None:
                high = depth - 1
            elif found.bottom <= start + len(digests) and found.digests[-1] == digests[found.bottom - start - 1]:
                edge, low = found, found.bottom
            else:
                return found
        return self.firsts.get(digests[low - start], edge) if low < start + len(digests) else edge

    def split(self, edge: Edge, depth: int) -> Edge:
        """Cut an edge below ``depth``; returns the upper part."""
        cut = depth - edge.top
        del self.handles[edge.digests[two_fattest(edge.top, edge.bottom) - edge.top - 1]]
        upper = Edge(edge.parent, edge.top, edge.digests[:cut], edge.words[:cut])
        edge.parent, edge.top, edge.digests, edge.words = upper, depth, edge.digests[cut:], edge.words[cut:]
        self._hash(upper)
        self._hash(edge)
        return upper

    def insert(self, name, before: bytes, start: int, digests: list[bytes], words: list[int]) -> None:
        """Add a sequence that follows the prefix ``before`` of depth ``start``."""
        root = self.roots.get(before) or self.roots.setdefault(before, Edge(None, start, [], []))
        edge = self.exit_edge(root, digests)
        end = start + len(digests)
        # Prefixes stay different from where the sequence leaves the edge.
        shared = bisect_left(range(edge.top + 1, min(edge.bottom, end) + 1), True, key=lambda d: edge.digests[d - edge.top - 1] != digests[d - start - 1])
        if edge.top + shared < edge.bottom:
            edge = self.split(edge, edge.top + shared)
        if edge.bottom < end:
            done = edge.bottom - start
            edge = Edge(edge, edge.bottom, digests[done:], words[done:])
            self._hash(edge)
            self.size += len(edge.digests)
        edge.ends += 1
        edge.least = name if edge.least is None else min(edge.least, name)

    def expanded(self):
        """A row (digest, parent's digest, depth, words, conversations, smallest one) per prefix."""
        edges = sorted(self.firsts.values(), key=lambda e: -e.top)
        for edge in edges:
            if edge.parent.digests:
                edge.parent.ends += edge.ends
                edge.parent.least = edge.least if edge.parent.least is None else min(edge.least, edge.parent.least)
        before = {id(root): digest for digest, root in self.roots.items()}
        for edge in edges:
            parent = edge.parent.digests[-1] if edge.parent.digests else before[id(edge.parent)]
            for depth, (digest, words) in enumerate(zip(edge.digests, edge.words, strict=True), edge.top + 1):
                yield digest, parent, depth, words, edge.ends, edge.least
                parent = digest


def _segments(batches):
    """Turns (conversation, role, text) come in order; gives digests of all prefixes."""
    for conversation, turns in itertools.groupby(rows_of(batches), itemgetter(0)):
        before, start = ROOT, 0
        while some := list(itertools.islice(turns, SEGMENT)):
            digests, words, digest = [], [], before
            for _, role, text in some:
                role, text = role.encode(), text.encode()
                digest = hashlib.blake2b(b"%b%d %b%b" % (digest, len(role), role, text), digest_size=16).digest()
                digests.append(digest)
                words.append(len(text.split()))
            yield conversation, before, start, digests, words
            before, start = digest, start + len(some)


def _digest_lists(batches):
    """(key, part) rows come in order; gives the SHA-256 of each key's parts, comma-joined."""
    for key, parts in itertools.groupby(rows_of(batches), itemgetter(0)):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, part in parts:
            digest.update(b"," + part.encode())
        yield key, digest.hexdigest()


def digest_members(members: DataFrame) -> DataFrame:
    """``members`` has ``digest`` and ``name``; gives ``ends_sha256`` of each digest's names in order.

    Names are first joined piece by piece where a range partitioning puts them, so no task gets
    all rows of a common digest.
    """
    def pieces(batches):
        def joined():
            for key, names in itertools.groupby(rows_of(batches), itemgetter(0)):
                while some := [name for _, name in itertools.islice(names, 10_000)]:
                    yield key, some[0], ",".join(map(str, some))
        yield from batches_of(joined(), pa.schema([("digest", pa.binary()), ("name", to_arrow_type(kind)), ("part", pa.string())]))

    kind = members.schema["name"].dataType
    parts = members.select("digest", "name").repartitionByRange("digest", "name").sortWithinPartitions("digest", "name").mapInArrow(
        pieces, f"digest binary, name {kind.simpleString()}, part string")
    schema = pa.schema([("digest", pa.binary()), ("ends_sha256", pa.string())])
    return parts.repartition("digest").sortWithinPartitions("digest", "name").select("digest", "part").mapInArrow(
        lambda batches: batches_of(_digest_lists(batches), schema), "digest binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The trie of all sequences of turns (role and text) that conversations begin with.

    ``conversations`` lists the ids if some have no turns. Returns a row per node, the empty
    prefix included: the id, the smallest of a conversation that begins so; ``depth``, its number of
    turns; ``parent`` (null for the empty prefix), the id of the prefix one turn shorter;
    ``n_convs``; ``n_children``; ``n_leaves``, prefixes below or here that nothing continues;
    ``saved_tokens``, the words that need not be read again if every prefix below or here is read
    once; and ``ends_sha256``, a digest of the ids that end here, comma-joined in order.

    Null roles and texts are empty. Turns with null numbers come first, and those with equal
    numbers are ordered by role and text. Rows with a null id and further columns are left out;
    an empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("name"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    kind = rows.schema["name"].dataType
    name_type, arrow_name = kind.simpleString(), to_arrow_type(kind)
    names = (turns if conversations is None else conversations).select(F.col(id_col).alias("name")).where("name is not null").distinct()

    segment_schema = pa.schema([("name", arrow_name), ("before", pa.binary()), ("start", pa.int64()), ("digests", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))])
    segments = materialize(
        rows.repartition("name").sortWithinPartitions("name", F.asc_nulls_first("turn"), "role", "text").select("name", "role", "text").mapInArrow(
            lambda batches: batches_of(_segments(batches), segment_schema, 500),
            f"name {name_type}, before binary, start bigint, digests array<binary>, words array<bigint>"),
        "conversation-prefixes")

    node_schema = pa.schema([("digest", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("n_convs", pa.int64()), ("name", arrow_name)])

    def build(batches):
        def prefixes():
            trie = ZFastTrie()
            for segment in rows_of(batches):
                trie.insert(*segment)
                if trie.size >= TRIE_SIZE:
                    yield from trie.expanded()
                    trie = ZFastTrie()
            yield from trie.expanded()
        yield from batches_of(prefixes(), node_schema)

    built = segments.mapInArrow(build, f"digest binary, parent binary, depth bigint, words bigint, n_convs bigint, name {name_type}")
    root = names.agg(F.count("*").alias("n_convs"), F.min("name").alias("name")).where("n_convs > 0").select(
        F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("words"), "n_convs", "name")
    merged = built.unionByName(root).groupBy("digest").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("words").alias("words"), F.sum("n_convs").alias("n_convs"), F.min("name").alias("name"))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    nodes = materialize(
        merged.join(children, "digest", "left").fillna(0, ["n_children"]).withColumns(
            {"saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("bigint")}),
        "prefix-nodes")

    # A conversation owns the nodes that it is the smallest of: the last ones on its path. What
    # these hold counts for all nodes before them on the path too.
    owners = nodes.groupBy("name").agg(F.min("depth").alias("owned_from"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    path = F.when(F.col("start") == 0, F.concat(F.array("before"), "digests")).otherwise(F.col("digests"))
    first = F.when(F.col("start") == 0, 0).otherwise(F.col("start") + 1)
    above = segments.join(owners, "name").select("saved", "leaf", F.explode(F.slice(path, F.lit(1), F.greatest(F.lit(0), F.col("owned_from") - first).cast("int"))).alias("digest"))
    turnless = names.join(segments.where("start = 0"), "name", "left_anti").select("name", F.lit(ROOT).alias("digest"))
    below = above.groupBy("digest").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"))
    rest = Window.partitionBy("name").orderBy(F.desc("depth"))
    sums = nodes.withColumns({"saved": F.sum("saved").over(rest), "leaf": F.sum("leaf").over(rest)})

    last = segments.groupBy("name").agg(F.max_by(F.element_at("digests", -1), "start").alias("digest"))
    ends = digest_members(last.unionByName(turnless))
    parents = nodes.select(F.col("digest").alias("parent"), F.col("name").alias("parent_name"))
    return sums.join(below, "digest", "left").join(ends, "digest", "left").join(parents, "parent", "left").select(
        F.col("name").alias(id_col), "depth", F.col("parent_name").alias("parent"), "n_convs", "n_children",
        (F.col("leaf") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"), (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
