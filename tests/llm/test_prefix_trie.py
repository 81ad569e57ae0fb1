"""Prefix tries against all prefixes listed one by one; the chat turns are made up for the test."""

import collections
import hashlib
import random

import pytest

from moodlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, depth int"


def _plain(conversations):
    members = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    children, leaves, saved = {}, {}, {}
    for node in members:
        children.setdefault(node[:-1] if node else None, []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[b] for b in below)
    rows = []
    for node, names in members.items():
        ends = ",".join(map(str, sorted(n for n in names if len(conversations[n]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(names), len(node), parent, len(names), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(6)
    turn = lambda: (r.choice(["user", "assistant", ""]), r.choice(["Yes it is.", "No", "", " \n", "a b c"]))
    made = {k: [turn() for _ in range(r.randint(0, 12))] for k in range(200)}
    long = [turn() for _ in range(90)]
    made |= {k: long[: r.randint(0, 90)] + [turn() for _ in range(r.randint(0, 30))] for k in range(200, 260)}
    return made | {k: long for k in range(260, 320)}


@pytest.mark.parametrize("segment,trie_size", [(1024, 300_000), (16, 100)])
def test_nodes_match_all_prefixes(spark, conversations, monkeypatch, segment, trie_size):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "TRIE_SIZE", trie_size)
    rows = [(k, n or None, role or None, text or None, "d", 3) for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    names = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, names).collect()), key=lambda r: r[:2])
    assert got == _plain(conversations)


def test_trie_counts_every_prefix():
    r = random.Random(3)
    for _ in range(40):
        trie, known, counts = prefix_trie.ZFastTrie(), [[]], collections.Counter()
        for name in range(r.randint(0, 60)):
            path = list(r.choice(known)[: r.randint(0, 40)])
            for _ in range(r.randint(0, 9)):
                path.append((path[-1] if path else b"") + bytes([r.randrange(3)]))
            trie.insert(name, b"", 0, path, [1] * len(path))
            known.append(path)
            counts.update(path)
        assert {row[0]: row[4] for row in trie.expanded()} == counts


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
