"""Text cleaning rule shared by the corpus, the video texts and the summaries.

The rule, in order:

1. ``normalize``: each maximal run of characters other than A-Z, a-z and the apostrophe
   becomes one space, then the text is lower-cased.
2. ``tokenize``: split into maximal non-space runs; a final ``n't`` or a final ``'s``,
   ``'m``, ``'re``, ``'ve``, ``'ll``, ``'d`` is detached from a non-empty stem.
3. ``drop_tokens``: remove stop words and the detached clitics.
4. lemmatisation through a ``(form, lemma)`` lexicon (see ``functions.lookup``).
5. ``drop_tokens`` with the junk terms.
6. ``join_min_tokens``: join with single spaces when at least three tokens remain.

Null input stays null at every step; it never becomes a word.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the rule keeps: ASCII letters and the apostrophe.
NON_WORD_RUN = r"[^A-Za-z']+"

# English clitics detached from the end of a token and then dropped with the stop words.
CLITICS = ("n't", "'s", "'m", "'re", "'ve", "'ll", "'d")

# Terms removed after lemmatising (frequent junk tokens in the labelled sources).
JUNK_TERMS = ("cq", "rg", "bb")

# Generic words of generated object descriptions, left out of the mentioned-term sets.
GENERIC_CAPTION_WORDS = (
    "video", "appear", "show", "hold", "possibly", "engage", "wear", "scene", "black",
    "suggest", "likely", "casual", "content", "close", "talk", "setting", "provide", "person",
)

# Boilerplate openings the describer writes.
SUMMARY_OPENING = "In the video,"
OBJECT_OPENING = "The video"
HUMAN_OPENING = "The video shows"

MIN_CLEAN_TOKENS = 3

CLITIC_AT_END = r"(\S)(n't|'s|'m|'re|'ve|'ll|'d)(?= |$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: Column | str) -> Column:
    """Letters and apostrophes only, single spaces between runs, lower case."""
    return F.lower(F.regexp_replace(_col(text), NON_WORD_RUN, " "))


def tokenize(normalized: Column | str) -> Column:
    """Split normalised text into tokens, detaching one final clitic per token."""
    detached = F.regexp_replace(_col(normalized), CLITIC_AT_END, "$1 $2")
    return F.filter(F.split(detached, " "), lambda t: t != "")


def drop_tokens(tokens: Column | str, words: Iterable[str]) -> Column:
    """Remove every token equal to one of ``words``, keeping order and repeats.

    A literal list of more than a few values is planned as a hash-set membership test.
    """
    values = sorted(set(words))
    if not values:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(values))


def join_min_tokens(tokens: Column | str, min_tokens: int = MIN_CLEAN_TOKENS) -> Column:
    """Tokens joined with single spaces, or null when fewer than ``min_tokens`` remain."""
    # The tokens stand here once, so that whatever makes them runs once.
    enough = F.get(F.filter(F.array(_col(tokens)), lambda t: F.size(t) >= min_tokens), F.lit(0))
    return F.array_join(enough, " ")


def split_clean(clean: Column | str) -> Column:
    """Cleaned text split on single spaces (cleaned text never holds empty tokens)."""
    return F.split(_col(clean), " ")


def split_whitespace(text: Column | str) -> Column:
    """Text split on any white space, empty strings dropped."""
    return F.filter(F.split(_col(text), r"\s+"), lambda t: t != "")


def strip_phrase(text: Column | str, phrase: str) -> Column:
    """Remove every exact, case-sensitive occurrence of ``phrase``; null passes through."""
    return F.replace(_col(text), F.lit(phrase), F.lit(""))


def term_set(clean: Column | str, exclude: Iterable[str] = GENERIC_CAPTION_WORDS) -> Column:
    """Sorted distinct tokens of a text split on white space, minus ``exclude``."""
    terms = F.array_distinct(split_whitespace(clean))
    return F.array_sort(drop_tokens(terms, exclude))
