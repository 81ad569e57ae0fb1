"""Words of whole Arrow batches of text and their hashes, without a Python loop per word.

Texts are UTF-8 bytes. Both word alphabets are decided by single bytes, so multi-byte
characters never need decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
# Bytes worked on at once: bounds the temporary arrays, whatever the batch or text size.
SLICE_BYTES = 1 << 22


def _alphabet(inside) -> np.ndarray:
    return np.array([inside(b) for b in range(256)])


# Words between blanks, punctuation included.
BETWEEN_BLANKS = _alphabet(lambda b: b not in BLANKS)
# Runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _alphabet(lambda b: b >= 128 or chr(b).isalnum())

_FACTOR = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """``data``: the texts with newlines between, A-Z in lower case if folded; a word is
    ``data[starts[i]:ends[i]]``; text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in slices of about ``SLICE_BYTES``, each with its texts (null: empty)."""
    texts = batch.column(column).cast(pa.binary()).fill_null(b"")
    sizes = np.cumsum([len(t) for t in texts.to_pylist()]) if len(batch) else np.zeros(0)
    at = 0
    while at < len(batch):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at).to_pylist()
        at = to


def find_words(texts: list[bytes], alphabet: np.ndarray, fold: bool = True) -> Words:
    joined = b"\n" + b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if fold else joined, np.uint8)
    inside = alphabet[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    begins = 1 + np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, np.searchsorted(starts, begins))


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of unsigned 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 64), _FACTOR, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    powers, out = _power_table(int(lengths.max())), np.empty(len(lengths), np.uint64)
    total, at = np.cumsum(lengths), 0
    while at < len(lengths):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + SLICE_BYTES, "right")))
        size = lengths[at:to]
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        values = words.data[np.repeat(words.starts[at:to], size) + place].astype(np.uint64) + np.uint64(1)
        out[at:to] = np.add.reduceat(values * powers[place], begin)
        at = to
    return scramble(out)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; runs that cross from one text to the next included."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_FACTOR) + hashes[k : len(hashes) - n + 1 + k]
    return scramble(out)
