"""The cleaning rule as a reusable operator over any text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.functions.lookup import broadcast_lexicon, lemmatizer, text_cleaner
from moodlens.session import bounded

MAX_STOP_WORDS = 100_000


class TextCleaner:
    """Holds the stop words and lemma lexicon and builds each stage of the cleaning rule.

    Stop words are a small, bounded table: they are checked for size and planned as a
    hash-set filter inside the JVM. The lexicon lookup runs as an Arrow-batched hash
    lookup (see ``functions.lookup``), and so does ``clean``, which takes all stages in one.
    No stage moves rows between tasks.
    """

    def __init__(self, stop_words: DataFrame, lexicon: DataFrame):
        bounded(stop_words, MAX_STOP_WORDS, "stop word list")
        words = [r[0] for r in stop_words.select("word").where(F.col("word").isNotNull()).collect()]
        self.dropped = tuple(sorted(set(words) | set(T.CLITICS)))
        lemmas = broadcast_lexicon(lexicon)
        self._lemmatize = lemmatizer(lemmas)
        self._clean = text_cleaner(lemmas, self.dropped, T.JUNK_TERMS, T.CLITIC_AT_END, T.MIN_CLEAN_TOKENS)

    def normalized(self, text: Column | str) -> Column:
        return T.normalize(text)

    def tokens(self, text: Column | str) -> Column:
        return T.tokenize(T.normalize(text))

    def kept(self, text: Column | str) -> Column:
        return T.drop_tokens(self.tokens(text), self.dropped)

    def lemmas(self, text: Column | str) -> Column:
        return self._lemmatize(self.kept(text))

    def terms(self, text: Column | str) -> Column:
        return T.drop_tokens(self.lemmas(text), T.JUNK_TERMS)

    def clean(self, text: Column | str) -> Column:
        """Cleaned text: null, or at least three space-separated lower-case tokens."""
        return self._clean(F.col(text) if isinstance(text, str) else text)
