"""Judges documents by how far their characters and common words diverge from ordinary text.

Each document's shares of character classes and of a language's common words are compared
with those of reference languages by Jensen-Shannon distance. The nearest language counts,
so no language column is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import ALPHANUMERIC, BETWEEN_BLANKS, BLANKS, find_words, hash_words, ngram_hashes, scramble, text_slices

MIN_WORDS = 50
MAX_REPEATED = 0.5
# Greatest distances (0 to 1) from the nearest reference that an ordinary document has.
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.45

# The most frequent words of each language, in order of frequency.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au",
    "es": "de la que el en y los se del las un por con no su una para es al lo",
}
# Shares of characters in prose: blanks, a-z, A-Z, digits, punctuation, symbols, non-ASCII.
PROSE = {"en": (0.165, 0.78, 0.025, 0.005, 0.025, 0.0, 0.0), "de": (0.15, 0.765, 0.035, 0.005, 0.025, 0.0, 0.02),
         "fr": (0.165, 0.745, 0.025, 0.005, 0.025, 0.0, 0.035), "es": (0.165, 0.765, 0.025, 0.005, 0.025, 0.0, 0.015)}

SYMBOLS = b"#*$%&|<>"
_INSIDE = 7  # Further bytes of a character, which aren't counted.
_SYMBOL = 5


def _class_of(byte: int) -> int:
    if byte >= 128:
        return 6 if byte >= 192 else _INSIDE
    kinds = (byte in BLANKS, 97 <= byte <= 122, 65 <= byte <= 90, 48 <= byte <= 57, byte not in SYMBOLS, True)
    return kinds.index(True)


_CLASSES = np.array([_class_of(b) for b in range(256)], np.uint8)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of distributions along the last axis: 0 equal, 1 disjoint."""
    middle = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(a > 0, a * np.log2(a / middle), 0) + np.where(b > 0, b * np.log2(b / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


def word_reference(common: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words and their shares, which fall with the rank as in prose;
    the last share is that of all other words."""
    words = common.split()
    hashes = hash_words(find_words([w.encode() for w in words], ALPHANUMERIC))
    shares = 0.06 / np.arange(1, len(words) + 1) ** 0.8
    order = np.argsort(hashes)
    return hashes[order], np.append(shares[order], 1 - shares.sum())


def repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those inside a run of three words that the text has twice."""
    words = find_words(texts, BETWEEN_BLANKS, fold=False)
    runs = ngram_hashes(hash_words(words), 3)
    text = np.searchsorted(words.first, np.arange(len(runs)), "right") - 1
    at = np.flatnonzero(np.arange(len(runs)) + 3 <= words.first[text + 1])
    _, which, times = np.unique(runs[at] ^ scramble(text[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    inside = np.zeros(len(words.starts) + 1, bool)
    for k in range(3):
        inside[at[times[which] > 1] + k] = True
    total = np.concatenate([[0], np.cumsum(inside)])
    return words.counts(), total[words.first[1:]] - total[words.first[:-1]]


def word_distances(texts: list[bytes], common: dict[str, str]) -> np.ndarray:
    """Distance of each text's common words from the nearest language."""
    words = find_words(texts, ALPHANUMERIC)
    hashes, counts, nearest = hash_words(words), words.counts(), np.ones(len(texts))
    text = np.repeat(np.arange(len(texts)), counts)
    for listed in common.values():
        known, shares = word_reference(listed)
        at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
        at = np.where(known[at] == hashes, at, len(known))
        found = np.bincount(text * len(shares) + at, minlength=len(texts) * len(shares)).reshape(len(texts), -1)
        nearest = np.minimum(nearest, np.where(counts > 0, distance(found / np.maximum(counts, 1)[:, None], shares), 1))
    return nearest


def measure(texts: list[bytes], common: dict[str, str], prose: dict[str, tuple]) -> dict[str, np.ndarray]:
    characters = np.array([np.bincount(_CLASSES[np.frombuffer(t, np.uint8)], minlength=8)[:7] for t in texts]).reshape(-1, 7)
    shares = characters / np.maximum(characters.sum(axis=1), 1)[:, None]
    lines = [[line for line in t.split(b"\n") if line.strip(BLANKS)] for t in texts]
    n_words, n_repeated = repeated_words(texts)
    return {
        "n_words": n_words, "word_chars": characters[:, 1:].sum(axis=1), "n_symbols": characters[:, _SYMBOL],
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64), "n_repeat_words": n_repeated,
        "character_distance": np.min([distance(shares, np.array(p)) for p in prose.values()], axis=0),
        "word_distance": word_distances(texts, common),
    }


def judge_quality(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED,
    max_character_distance: float = MAX_CHARACTER_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE,
    common_words: dict[str, str] | None = None, prose: dict[str, tuple] | None = None,
) -> DataFrame:
    """Add a struct ``quality`` of measures and verdicts to every document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that the text has
    before) and ``n_repeat_words`` (words in runs of three that come twice) are counts;
    ``character_distance`` and ``word_distance`` tell how far the text is from the nearest
    reference language. ``too_poor`` marks texts under ``min_words`` words or repetitive
    ones, whose shares would say little; ``kept`` is true for the others if both distances
    are within their limits. Pass ``common_words`` and ``prose`` for other languages.

    Null and empty texts have no words, are too poor and not kept. An existing ``quality``
    column is replaced; all others stay.
    """
    common, usual = common_words or COMMON_WORDS, prose or PROSE
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [(c, pa.int64()) for c in counts] + [("character_distance", pa.float64()), ("word_distance", pa.float64())]

    @F.arrow_udf(", ".join(f"{c}: bigint" for c in counts).join(["struct<", ", character_distance: double, word_distance: double>"]))
    def measured(text: pa.Array) -> pa.Array:
        parts = [measure(texts, common, usual) for _, texts in text_slices(pa.record_batch([text], ["text"]))]
        columns = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], t) for c, t in fields]
        return pa.StructArray.from_arrays(columns, [c for c, _ in fields])

    q = F.col("quality")
    poor = (q["n_words"] < min_words) | (q["n_repeat_words"] > max_repeated * q["n_words"])
    near = (q["character_distance"] <= max_character_distance) & (q["word_distance"] <= max_word_distance)
    judged = docs.drop("quality").withColumn("quality", measured(F.col(text_col).cast("binary")))
    return judged.withColumn("quality", q.withField("too_poor", poor).withField("kept", ~poor & near))
