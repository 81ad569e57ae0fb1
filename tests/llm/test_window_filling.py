"""Exact filling of training sequences, on small made-up documents."""

import collections
import itertools
import os
import random
import zlib

import numpy as np

from moodlens.llm import window_filling

WORDS = "the of and river stone light garden winter paper market silver window bridge évora straße".split()


def test_every_token_lies_in_a_full_sequence(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(2)
    texts = [" ".join(r.choices(WORDS, k=r.randint(1, 90))) for _ in range(150)] + [None, "", " \n", "x" * 9000, "word " * 3000, "one<|endoftext|>"] * 2
    rows = [(k, t, 7, None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, task string").repartition(5)
    out = window_filling.fill_sequences(docs, length=64, with_ids=True).collect()
    ids, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(out, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        ids[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    assert dict(ids) == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in out)
    sizes = []
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        sizes.append(sum(n for _, n in places))
    short = [n for n in sizes if n < 64]
    assert max(sizes) == 64 and all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)
    assert {p.doc_id: p.length for p in window_filling.fill_sequences(docs, length=64).collect()}.keys() == ids.keys()
    assert window_filling.fill_sequences(docs.limit(0)).count() == 0


def test_combinations_are_all_ways_of_up_to_three_lengths():
    present = np.array([1, 2, 3, 5, 7, 8, 12])
    parts, times = window_filling.combinations(present, 12)
    got = [tuple(sorted((n, t) for n, t in zip(p, m) if t)) for p, m in zip(parts.tolist(), times.tolist())]
    want = {((n, 12 // n),) for n in present.tolist() if 12 % n == 0}
    want |= {tuple(sorted([(a, m), (b, 1)])) for a, b in itertools.permutations(present.tolist(), 2) for m in range(1, 12) if a * m + b == 12}
    want |= {((a, 1), (b, 1), (c, 1)) for a, b, c in itertools.combinations(present.tolist(), 3) if a + b + c == 12}
    assert len(got) == len(set(got)) and set(got) == want


def test_matching_lengths_need_no_cut():
    histogram = np.zeros(65, np.int64)
    histogram[[24, 40, 9, 13, 42, 64]] = [500, 500, 70, 70, 70, 9]
    plan = window_filling.plan_filling(histogram, 64)
    assert (plan.taken == histogram).all() and plan.stream == 579
