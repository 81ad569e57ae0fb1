"""Cheapest repairs of conversations against a search of all edit sequences; the chat turns are
made up for the test."""

import collections
import hashlib
import heapq
import itertools
import random
import re

import pytest

from moodlens.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit int"
FORM = re.compile("(s?(ua)+)?")


def _plain(turns):
    """Summary of a conversation by trying edit sequences in order of cost, then of letters."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    faults, seen = [], set()
    for _, _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    numbers = [n for known, n, _, _ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[2][:1] + b[2][:1] for a, b in itertools.pairwise(turns)]
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join(r[:1] or "?" for r, _ in out)
        if at == len(turns) and FORM.fullmatch(initials):
            break
        if (at, initials[-1:], len(out) == 0) in done or (initials and not FORM.fullmatch(initials) and not FORM.fullmatch(initials + "a") and not FORM.fullmatch(initials + "ua")):
            continue
        done.add((at, initials[-1:], len(out) == 0))
        options = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            (_, _, role, text), fault = turns[at], faults[at]
            options.append((3, "D", 1, None))
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                options += [(cut, "K", 1, (role, text)), (2 + cut, "R", 1, ("user", text)), (2 + cut, "R", 1, ("assistant", text))]
        for extra, letter, step, turn in options:
            heapq.heappush(queue, (cost + extra, audit + letter, at + step, out + ((turn,) if turn else ())))
    counts = collections.Counter(faults)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(4)
    made = {k: [(r.choice([n, n, n, n + 1, None]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                 r.choice(["Yes.", "No", "Why?\n", " \t\n", "", None, f"So {n}!", f"And {n}", "x" * 30_000 + "."])) for n in range(r.randint(1, 9))] for k in range(150)}
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hi!")]
    made[500] = [(n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(60)]
    return made


@pytest.mark.parametrize("least_block", [2, 256])
def test_repairs_are_the_cheapest(spark, conversations, monkeypatch, least_block):
    monkeypatch.setattr(conversation_repair, "LEAST_BLOCK", least_block)
    rows = [(k, *turn, "p", 1) for k, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    edits = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.summarise_repairs(edits).collect()}
    assert got == {k: _plain(turns) for k, turns in conversations.items()}


def test_empty_table(spark):
    edits = conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert conversation_repair.summarise_repairs(edits).count() == edits.count() == 0
