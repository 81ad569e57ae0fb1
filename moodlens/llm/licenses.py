"""Finds license notices in documents, misspelt ones included.

A notice with up to k errors still has at least one of its k + 1 pieces intact. So exact
search for the pieces finds every candidate, and only there does the regex library look for
the notice with bounded errors.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import ALPHANUMERIC

# Phrases that are looked for word by word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short notices by label, in the words that stand for them. Words marked by a star tell the
# license from its relatives.
NOTICES = {
    "apache-2.0": ("licensed under the *apache license version *2 0",),
    "bsd": ("redistribution and use in source and binary forms",),
    "cc-by-nc": ("licensed under cc by *nc 4 0", "creative commons attribution *noncommercial"),
    "cc-by-sa": ("licensed under cc by *sa 4 0", "creative commons attribution *sharealike"),
    "gpl-3.0": ("licensed under the gnu general public license version *3",),
    "mit": ("released under the *mit license", "permission is hereby granted free of charge to any person"),
    "mpl-2.0": ("subject to the terms of the *mozilla public license",),
    "public-domain": ("released into the public domain",),
    "reserved": ("all rights reserved",),
}
# One error is allowed for this many characters.
CHARACTERS_PER_ERROR = 12
# Starred words have to be right, but long ones may have two errors, as a swap of letters has.
LONG_WORD, LONG_WORD_ERRORS = 6, 2
_WORDS_ONLY = bytes(b if ALPHANUMERIC[b] else 32 for b in range(256))


class Notice(NamedTuple):
    label: str
    text: str
    errors: int
    seeds: tuple[tuple[int, str], ...]
    pattern: regex.Pattern
    telling: tuple[regex.Pattern, ...]


@lru_cache(maxsize=None)
def notice(label: str, marked: str) -> Notice:
    text = marked.replace("*", "")
    telling = tuple(
        regex.compile(f"(?<= )(?:{regex.escape(word[1:])}){{e<={LONG_WORD_ERRORS if len(word) > LONG_WORD else 0}}}(?= )")
        for word in marked.split() if word.startswith("*")
    )
    errors = len(text) // CHARACTERS_PER_ERROR
    cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
    seeds = tuple((a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
    return Notice(label, text, errors, seeds, regex.compile(f"(?b)(?:{regex.escape(text)}){{e<={errors}}}"), telling)


def places(text: str, part: str) -> list[int]:
    found, at = [], text.find(part)
    while at >= 0:
        found.append(at)
        at = text.find(part, at + 1)
    return found


def is_told(text: str, start: int, end: int, wanted: Notice) -> bool:
    """Whether the words that ``text[start:end]`` touches include the notice's starred ones."""
    while start and text[start] != " ":
        start -= 1
    stop = text.find(" ", end - 1)
    words = f" {text[start : stop if stop >= 0 else len(text)].strip()} "
    return all(word.search(words) for word in wanted.telling)


def without_overlaps(found: list[tuple]) -> list[tuple]:
    """Of overlapping (errors, start, end, ...) those with the fewest errors, then the longest; in
    order of their start."""
    kept: list[tuple] = []
    for x in sorted(found, key=lambda x: (x[0], x[1] - x[2], *x[1:])):
        # Those kept don't overlap, so only the neighbours of a new one can.
        at = bisect_left(kept, x[1], key=itemgetter(1))
        if (at == 0 or kept[at - 1][2] <= x[1]) and (at == len(kept) or x[2] <= kept[at][1]):
            kept.insert(at, x)
    return kept


def spaces_before(text: str, places: Iterable[int]) -> dict[int, int]:
    """How many spaces ``text`` has before each place."""
    counts, done, n = {}, 0, 0
    for at in sorted(places):
        n += text.count(" ", done, at)
        counts[at] = n
        done = at
    return counts


def near_matches(text: str, wanted: Notice) -> set[tuple[int, int, int]]:
    """Errors, start and end of the notice wherever it stands in ``text``."""
    found, windows = set(), set()
    for offset, seed in wanted.seeds:
        windows |= {max(0, at - offset - wanted.errors) for at in places(text, seed)}
    for start in windows:
        if m := wanted.pattern.search(text, start, start + len(wanted.text) + 2 * wanted.errors):
            if is_told(text, m.start(), m.end(), wanted):
                found.add((sum(m.fuzzy_counts), m.start(), m.end()))
    return found


def scan(text: bytes, phrases: dict[str, str], notices: list[Notice]) -> dict:
    words = text.lower().translate(_WORDS_ONLY).split()
    joined = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
    exact = [(at, label) for phrase, label in phrases.items() for at in places(joined, f" {phrase} ")]
    near = without_overlaps([(*x, wanted.label, len(wanted.text)) for wanted in notices for x in near_matches(joined, wanted)])
    near = [(errors, start + (joined[start] == " "), end, label, length) for errors, start, end, label, length in near]
    spaces = spaces_before(joined, [at for at, _ in exact] + [start for _, start, *_ in near])
    phrases_found = [{"label": label, "word": spaces[at]} for at, label in exact]
    notices_found = [
        {"label": label, "word": spaces[start] - 1, "errors": errors, "score": 1 - errors / length, "text": joined[start:end].strip()}
        for errors, start, end, label, length in near
    ]
    order = itemgetter("word", "label")
    return {"n_words": len(words), "phrases": sorted(phrases_found, key=order), "notices": sorted(notices_found, key=order)}


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Add a struct ``licenses`` to every document.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    ``phrases`` are places where a phrase's words stand in a row (label and first word);
    ``notices`` are places within a few errors of a known notice (label, first word,
    errors, score, text found); of overlapping ones the best stays. Words marked by a star in
    a notice have to be right, those of six letters and more within two errors. ``n_words``
    counts the words.

    Null and empty texts have no words and no places. An existing ``licenses`` column is
    replaced; all others stay.
    """
    exact = PHRASES if phrases is None else phrases
    wanted = [(label, text) for label, texts in (NOTICES if notices is None else notices).items() for text in texts]
    near = pa.struct([("label", pa.string()), ("word", pa.int64()), ("errors", pa.int64()), ("score", pa.float64()), ("text", pa.string())])
    kind = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))), ("notices", pa.list_(near))])

    @F.arrow_udf("""struct<n_words: bigint, phrases: array<struct<label: string, word: bigint>>,
        notices: array<struct<label: string, word: bigint, errors: bigint, score: double, text: string>>>""")
    def scanned(texts: pa.Array) -> pa.Array:
        known = [notice(*w) for w in wanted]
        return pa.array([scan(t.as_py() or b"", exact, known) for t in texts], kind)

    return docs.drop("licenses").withColumn("licenses", scanned(F.col(text_col).cast("binary")))
