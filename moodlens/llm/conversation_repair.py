"""Repairs the turn structure of conversations with the cheapest edits.

A training conversation is an optional system turn and then user and assistant turns in pairs.
A dynamic program over the turns finds the cheapest way there: keep, delete or relabel a turn, or
insert an empty one. Conversations can be long, so the cost vectors (the least cost from here to
the end, for each state) are not kept for every turn. Turns are gathered in blocks of about the
square root of the longest conversation. One pass from the last block to the first stores a vector
per block, the checkpoint; a second pass from the first to the last recomputes the vectors inside
a block from its checkpoint and emits the edits.

Texts take no part in this: a turn is one small number in its block. Turns are put in order by a
range partitioning, so that a very long conversation lies in many tasks.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from moodlens.llm.streams import batches_of, rows_of
from moodlens.session import materialize

SPACES = " \t\n\x0b\x0c\r"
LEAST_BLOCK = 256

# What was written last: nothing, or a turn of that role.
START, SYSTEM, USER, ASSISTANT = range(4)
# A state's next turn in a pair; only the start may be followed by a system turn too.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
GOOD_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

FINE, TRUNCATED, USELESS = range(3)
DELETE, INSERT, KEEP, RELABEL = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RELABEL: 2}

Costs = tuple[float, float, float, float]


def _with_inserts(own: Costs) -> Costs:
    """The least cost per state when turns may be inserted first."""
    user, assistant = min(own[USER], own[ASSISTANT] + COST[INSERT]), min(own[ASSISTANT], own[USER] + COST[INSERT])
    return min(own[START], user + COST[INSERT]), min(own[SYSTEM], user + COST[INSERT]), user, assistant


# Conversations may end empty or after an assistant turn.
END = _with_inserts((0, math.inf, math.inf, 0))


def _edits(kind: int, state: int, after: Costs) -> dict[str, tuple[float, int]]:
    """Cost up to the end and new state of each edit of a turn; ``kind`` is 3 * role + fault."""
    role, fault = divmod(kind, 3)
    found = {DELETE: (COST[DELETE] + after[state], state)}
    if fault != USELESS:
        if role == NEXT[state] or (state == START and role == SYSTEM):
            found[KEEP] = (fault + after[role], role)
        found[RELABEL] = (COST[RELABEL] + fault + after[NEXT[state]], NEXT[state])
    return found


@lru_cache(maxsize=100_000)
def costs_before(kind: int, after: Costs) -> Costs:
    """The vector before a turn from that after it, less its smallest entry: only differences
    tell which edits are cheapest, and so few different vectors occur."""
    own = tuple(min(cost for cost, _ in _edits(kind, state, after).values()) for state in range(4))
    costs = _with_inserts(own)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=100_000)
def cheapest_edits(kind: int | None, state: int, after: Costs) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """Edits (letter, new role) up to and with those of a turn, and the new state. Of equally
    cheap ones the first in ASCII order is taken. Without a turn, what is missing at the end."""
    done = []
    while True:
        if kind is None:
            if after[state] == 0:
                return tuple(done), state
            options = {}
        else:
            per_state = [_edits(kind, s, after) for s in range(4)]
            costs = _with_inserts(tuple(min(c for c, _ in edits.values()) for edits in per_state))
            options = {edit: new for edit, (cost, new) in per_state[state].items() if cost == costs[state]}
            if COST[INSERT] + costs[NEXT[state]] == costs[state]:
                options[INSERT] = NEXT[state]
        edit = min(options, default=INSERT)
        new = options.get(edit, NEXT[state])
        done.append((edit, ROLES[new] if edit in (INSERT, RELABEL) else None))
        state = new
        if edit != INSERT:
            return tuple(done), state


def _checkpoints(batches):
    """Blocks (conversation, first place, kinds) come from a conversation's last to its first;
    each gets the costs after it."""
    def ends():
        for _, blocks in itertools.groupby(rows_of(batches), itemgetter(0)):
            costs = END
            for conversation, first, kinds in blocks:
                yield conversation, first, kinds, costs
                for kind in reversed(kinds):
                    costs = costs_before(kind, costs)

    first = next(batches := iter(batches), None)
    if first is not None:
        batches = itertools.chain([first], batches)
        yield from batches_of(ends(), first.schema.append(pa.field("costs", pa.list_(pa.float64()))))


EDITS = pa.schema([("place", pa.int64()), ("part", pa.int32()), ("edit", pa.string()), ("new_role", pa.string()), ("misplaced", pa.bool_())])


def _walk(batches):
    """Blocks with their checkpoints come from a conversation's first to its last; gives a row
    per edit."""
    def edits():
        for _, blocks in itertools.groupby(rows_of(batches), itemgetter(0)):
            state, role = START, None
            for _, first, kinds, after in blocks:
                costs = [tuple(after)]
                for kind in reversed(kinds[1:]):
                    costs.append(costs_before(kind, costs[-1]))
                for place, kind in enumerate(kinds, first):
                    done, state = cheapest_edits(kind, state, costs.pop())
                    misplaced = role is not None and (role, kind // 3) not in GOOD_PAIRS
                    role = kind // 3
                    for part, (edit, new_role) in enumerate(done):
                        yield place, part, edit, new_role, misplaced and edit != INSERT
            missing, _ = cheapest_edits(None, state, END)
            for part, (edit, new_role) in enumerate(missing, len(done)):
                yield place, part, edit, new_role, False

    yield from batches_of(edits(), EDITS)


def fault_of(text: Column, is_repeat: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated``; null without one."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(is_repeat, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Edit conversations into the form ``(system)? (user assistant)*``, at the least cost.

    Keeping a turn costs nothing, giving it the role ``user`` or ``assistant`` 2, deleting it 3 and
    inserting an empty turn 2. Blank turns and repeats of an earlier role and text have to go; a
    text that doesn't end in ``.``, ``!`` or ``?`` costs 1 if it stays. Roles count by their first
    letter. Of equally cheap repairs that is taken whose edits come first in ASCII order.

    Returns a row per edit: the id, ``place`` and ``part`` (their order in the conversation),
    ``turn`` (null if inserted), ``edit`` (K, R, D or I), the repaired ``role`` and ``text``, the
    turn's ``fault`` (blank, duplicate, truncated or null), and whether it is ``misplaced``, its role
    not fitting that of the turn before it. Turns with null numbers come first; those with equal numbers are
    ordered by role and text. Null roles and texts are empty, and an empty role is always changed.
    Rows with a null id form one conversation; further columns are left out; an empty table
    gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    order = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    placed = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "placed-turns")

    firsts = placed.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    judged = placed.join(firsts, "place", "left").withColumn("fault", fault_of(F.col("text"), F.col("is_first").isNull()))
    initial, role = F.substring("role", 1, 1), F.lit(START)
    for letter, number in INITIALS.items():
        role = F.when(initial == letter, number).otherwise(role)
    severity = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(USELESS)
    kinds = materialize(judged.select("conversation", "place", "fault", (role * 3 + severity).alias("kind")), "turn-kinds")

    longest = kinds.groupBy("conversation").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    block = F.floor(F.col("place") / max(LEAST_BLOCK, math.isqrt(longest)))
    blocks = kinds.groupBy("conversation", block.alias("block")).agg(
        F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "kind"))).getField("kind").alias("kinds")).drop("block")
    id_type = rows.schema["conversation"].dataType.simpleString()
    ends = blocks.repartition("conversation").sortWithinPartitions("conversation", F.desc("first")).mapInArrow(
        _checkpoints, f"conversation {id_type}, first bigint, kinds array<int>, costs array<double>")
    edits = ends.repartition("conversation").sortWithinPartitions("conversation", "first").mapInArrow(
        _walk, "place bigint, part int, edit string, new_role string, misplaced boolean")

    inserted = F.col("edit") == INSERT
    own = lambda name: F.when(~inserted, F.col(name))
    return placed.join(kinds.select("place", "fault"), "place").join(edits, "place").select(
        F.col("conversation").alias(id_col), "place", "part", own("turn").alias("turn"), "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), own("fault").alias("fault"), "misplaced")


def summarise_repairs(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """A row per conversation of ``repair_conversations``: its faults, and what was done.

    ``gaps`` are the turn numbers missing between the first and the last; ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` count faulty and misplaced turns; ``cost`` is that of
    the edits; ``audit`` has their letters and ``repaired_sha256`` a digest of the repaired turns as
    ``role:text`` lines. A digest needs its text in order, so a conversation streams through one
    task, which keeps none of it.
    """
    id_type = edits.schema[id_col].dataType
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summarise(batches):
        def summaries():
            for conversation, rows in itertools.groupby(rows_of(batches), itemgetter(0)):
                found, audit, digest, separator, first, last, known = dict.fromkeys(counts, 0), [], hashlib.sha256(), "", None, None, 0
                for _, turn, edit, role, text, fault, misplaced in rows:
                    if turn is not None and turn != last:
                        first, last, known = turn if first is None else first, turn, known + 1
                    if fault:
                        found[fault] += 1
                    found["illegal"] += misplaced
                    found["cost"] += COST[edit] + (fault == "truncated" and edit != DELETE)
                    audit.append(edit)
                    if edit != DELETE:
                        digest.update(f"{separator}{role}:{text}".encode())
                        separator = "\n"
                if known:
                    found["gaps"] = last - first + 1 - known
                yield conversation, *found.values(), "".join(audit), digest.hexdigest()

        schema = pa.schema([(id_col, to_arrow_type(id_type)), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from batches_of(summaries(), schema)

    rows = edits.repartition(id_col).sortWithinPartitions(id_col, "place", "part")
    columns = [id_col, "turn", "edit", "role", "text", "fault", "misplaced"]
    return rows.select(*columns).mapInArrow(
        summarise, f"`{id_col}` {id_type.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
