"""Scores documents for toxicity after undoing disguised spellings.

A disguised word is read as a noisy copy of a plain one: letters swapped for look-alikes,
repeated, or set apart. All readings form a lattice, and the Viterbi path through it under a
character language model is the restored word. Documents are then scored by a logistic
model over their plain and restored words and the beginnings of these.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import ALPHANUMERIC, BETWEEN_BLANKS, find_words, hash_words, text_slices
from moodlens.session import materialize

# At most this many telling words are kept.
MAX_FEATURES = 1_000
# A word counts if it is in so many toxic documents, this much rarer in others, and if chance
# hardly explains that (the deviance from an even spread; 20 is about one word in 100,000).
MIN_TOXIC, MIN_LIFT, MIN_DEVIANCE = 3, 5.0, 20.0
# Beginnings of words that count too, in bytes, so that inflected forms are known by their stem.
STEMS = (4, 5, 6, 7)
# Letters that each sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Log-probabilities of the channel: a look-alike, a repeated letter left out, a sign left out.
SWAP, REPEAT, STRAY = -1.0, -0.5, -8.0
# Log-probability of a letter that belongs to no known word, when letters set apart are read.
UNKNOWN = -12.0
# Longer words aren't looked for among letters set apart.
LONGEST_WORD = 30

_LETTER = np.array([97 <= b <= 122 for b in range(256)])
_SIGN = np.array([chr(b) in LOOKALIKES for b in range(256)])
_JOINER = np.array([chr(b) in ".-_*'" for b in range(256)])


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of letters (1-26) and word ends (0) after each other."""
    smoothed = counts + 0.5
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def letter_pairs(texts: list[bytes]) -> np.ndarray:
    """Counts of neighbouring letters, with 0 for whatever is no letter."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    codes = np.where(_LETTER[data], data.astype(np.int64) - 96, 0)
    pairs = np.bincount(codes[:-1] * 27 + codes[1:], minlength=27 * 27).reshape(27, 27)
    pairs[0, 0] = 0
    return pairs


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one (Viterbi over the last letter)."""
    best = {0: (0.0, None)}  # the way to each last letter, as pairs of the way before and a letter
    for k, c in enumerate(word):
        new: dict[int, tuple[float, tuple | None]] = {}
        options = [(c, 0.0)] if c.isalpha() and c.isascii() else [(x, SWAP) for x in LOOKALIKES.get(c, "")]
        for last, (score, way) in best.items():
            for letter, cost in options:
                code = ord(letter) - 96
                reached = score + cost + model[last, code]
                if code not in new or reached > new[code][0]:
                    new[code] = (reached, (way, letter))
            # The same sign again may be a repeat; signs that are no letters may be noise.
            left_out = REPEAT if k and c == word[k - 1] else None if c.isalpha() else STRAY if options else -0.1
            if left_out is not None and (last not in new or score + left_out > new[last][0]):
                new[last] = (score + left_out, way)
        best = new or best
    way, letters = max(((score + model[last, 0], way) for last, (score, way) in best.items()), key=itemgetter(0))[1], []
    while way:
        way, letter = way
        letters.append(letter)
    return "".join(reversed(letters))


def find_word_ends(letters: str, lexicon: dict[str, float]) -> list[str]:
    """The likeliest words that make up ``letters`` (Viterbi over word ends); ``lexicon`` has the
    log-probabilities of words. Neighbouring letters of no known word stay together."""
    longest = max(map(len, lexicon), default=1)
    best, begins = [0.0], [0]
    for end in range(1, len(letters) + 1):
        score, begin = best[end - 1] + UNKNOWN, -1
        for start in range(max(0, end - longest), end):
            known = lexicon.get(letters[start:end])
            if known is not None and best[start] + known > score:
                score, begin = best[start] + known, start
        best.append(score)
        begins.append(begin)
    words, end, unknown = [], len(letters), ""
    while end:
        if begins[end] < 0:
            end, unknown = end - 1, letters[end - 1] + unknown
            continue
        words += [unknown] * bool(unknown) + [letters[begins[end] : end]]
        end, unknown = begins[end], ""
    return (words + [unknown] * bool(unknown))[::-1]


def disguised(texts: list[bytes]) -> list[set[str]]:
    """Words of each text that may be disguised: look-alikes among letters, a letter three
    times in a row, or single letters set apart, which keep spaces between them."""
    words = find_words(texts, BETWEEN_BLANKS)
    data, found = words.data, [set() for _ in texts]
    if not len(words.starts):
        return found
    repeated = np.flatnonzero(_LETTER[data[2:]] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    inner = np.flatnonzero((_SIGN | _JOINER)[data[1:-1]] & _LETTER[data[:-2]] & (_LETTER | _SIGN)[data[2:]]) + 1
    leading = np.flatnonzero(_SIGN[data[:-1]] & _LETTER[data[1:]])
    which = np.unique(np.searchsorted(words.starts, np.concatenate([repeated, inner, leading]), "right") - 1)
    text = np.searchsorted(words.first, which, "right") - 1
    whole = data.tobytes()
    for t, w in zip(text.tolist(), which.tolist(), strict=True):
        word = whole[words.starts[w] : words.ends[w]].strip(b".,;:?\"'()#%&*")
        found[t] |= {word.decode("utf-8", "ignore"), word.rstrip(b"!$+@|").decode("utf-8", "ignore")}
    single = (words.ends - words.starts == 1) & (_LETTER | _SIGN)[data[words.starts]]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        while a < b:
            t = int(np.searchsorted(words.first, a, "right")) - 1
            end = min(b, int(words.first[t + 1]))
            if end - a >= 3:
                found[t].add(" ".join(data[words.starts[a:end]].tobytes().decode()))
            a = end
    return found


@dataclass
class Model:
    """The character model, the lexicon that tells where words end among letters set apart, the
    sorted hashes of telling words, their weights, and a bias."""

    letters: np.ndarray
    lexicon: dict[str, float]
    words: np.ndarray
    weights: np.ndarray
    bias: float


def single_letters(text: bytes) -> bytes:
    """The text in lower case with each run of one letter cut to a single one, so that
    spellings differ no more by doubled letters."""
    data = np.frombuffer(text.lower(), np.uint8)
    return data[np.append(True, (data[1:] != data[:-1]) | ~_LETTER[data[1:]])].tobytes() if len(data) else b""


def plain(word: str, letters: np.ndarray, lexicon: dict[str, float]) -> bytes:
    """The restored word, or words if it is a row of letters set apart."""
    restored = single_letters(restore(word.replace(" ", ""), letters).encode())
    return " ".join(find_word_ends(restored.decode(), lexicon)).encode() if " " in word else restored


def word_sets(texts: list[bytes], letters: np.ndarray, lexicon: dict[str, float], cache: dict) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word of every text, plain or restored, and of its stems."""
    restored = []
    for own in disguised(texts):
        for word in own:
            if word not in cache:
                cache[word] = plain(word, letters, lexicon)
        restored.append(b" ".join(cache[w] for w in own))
    if len(cache) > 200_000:
        cache.clear()
    of_text, hashes = [], []
    for found in (find_words([single_letters(t) for t in texts], ALPHANUMERIC), find_words(restored, ALPHANUMERIC)):
        text, lengths = np.repeat(np.arange(len(texts)), found.counts()), found.ends - found.starts
        of_text.append(text)
        hashes.append(hash_words(found))
        for stem in STEMS:
            longer = lengths > stem
            begin = found.starts[longer]
            of_text.append(text[longer])
            hashes.append(hash_words(found._replace(starts=begin, ends=begin + stem)))
    return np.concatenate(of_text), np.concatenate(hashes)


def telling(text: np.ndarray, hashes: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Which of ``words`` (sorted) each of ``n`` texts has."""
    out = np.zeros((n, len(words)), bool)
    if len(words):
        at = np.searchsorted(words, hashes).clip(max=len(words) - 1)
        known = words[at] == hashes
        out[text[known], at[known]] = True
    return out


def fit_logistic(examples: DataFrame, n_features: int, total: int, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with an L2 penalty on the weights.

    ``examples`` has ``toxic``, ``has`` (the features that are there, ascending) and ``count``, which
    add up to ``total``. The rows stay on the executors.
    """
    vector = F.udf(lambda has: Vectors.sparse(n_features, has, [1.0] * len(has)), VectorUDT())
    data = examples.select(F.col("toxic").cast("double").alias("label"), vector("has").alias("features"), F.col("count").cast("double").alias("n"))
    model = LogisticRegression(regParam=penalty / total, standardization=False, weightCol="n", maxIter=300, tol=1e-9).fit(data)
    return model.coefficients.toArray(), model.intercept


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_features: int = MAX_FEATURES) -> Model:
    """Learn from all labelled documents.

    Of the words that tell toxic documents from others, the ``max_features`` with most evidence
    are weighed.

    Rows with a null label or id are passed over, and of an id's labels the largest counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # Labels grow with the documents, so they are never sent whole to every executor.
    rows = materialize(texts.join(known.hint("merge"), "id").select("text", "toxic"), "labelled-texts")

    def pairs(batches):
        for batch in batches:
            for _, texts in text_slices(batch):
                yield pa.record_batch([pa.array(range(729)), pa.array(letter_pairs(texts).ravel())], ["pair", "n"])

    counts = np.zeros(729)
    for r in rows.mapInArrow(pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r["pair"]] = r["n"]
    letters = character_model(counts.reshape(27, 27))
    spelt = F.regexp_replace(F.lower(F.col("text").cast("string")), r"([a-z])\1+", "$1")
    lexicon_words = rows.select(F.explode(F.split(spelt, "[^a-z]+")).alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    seen = {r["word"]: r["n"] for r in lexicon_words.where(((F.col("n") >= MIN_TOXIC) & F.length("word").between(2, LONGEST_WORD)) | F.col("word").isin("a", "i")).collect()}
    total = sum(seen.values())
    lexicon = {word: float(np.log(n / total)) for word, n in seen.items()}

    def words(batches):
        cache = {}
        for batch in batches:
            for part, texts in text_slices(batch):
                text, hashes = word_sets(texts, letters, lexicon, cache)
                values, which = np.unique(hashes.view(np.int64), return_inverse=True)
                text, which = np.divmod(np.unique(text * len(values) + which), max(1, len(values)))
                toxic = part.column("toxic").to_numpy()[text]
                yield pa.record_batch([pa.array(values), pa.array(np.bincount(which, toxic, len(values)).astype(np.int64)), pa.array(np.bincount(which, 1 - toxic, len(values)).astype(np.int64))], ["word", "toxic", "clean"])

    n_toxic, n_clean = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    totals = rows.mapInArrow(words, "word bigint, toxic bigint, clean bigint").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share, other = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    n, all_rows = F.col("toxic") + F.col("clean"), max(1, n_toxic + n_clean)
    excess = lambda seen, part: F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) * all_rows / (n * part))).otherwise(0.0)
    deviance = 2 * (excess("toxic", F.lit(n_toxic)) + excess("clean", F.lit(n_clean)))
    chosen = totals.where((F.col("toxic") >= MIN_TOXIC) & (share > MIN_LIFT * other) & (deviance > MIN_DEVIANCE)).orderBy((F.col("toxic") * F.log(share / other)).desc(), "word").limit(max_features)
    features = np.sort(np.array([r["word"] for r in chosen.select("word").collect()], np.int64).view(np.uint64))

    def examples(batches):
        cache = {}
        for batch in batches:
            for part, texts in text_slices(batch):
                has = telling(*word_sets(texts, letters, lexicon, cache), features, len(texts))
                yield pa.record_batch([part.column("toxic"), pa.array([np.flatnonzero(x).tolist() for x in has], pa.list_(pa.int32()))], ["toxic", "has"])

    if len(features):
        # Written once, as every pass of the fit reads them.
        found = materialize(rows.mapInArrow(examples, "toxic int, has array<int>").groupBy("toxic", "has").count(), "toxicity-examples")
        weights, bias = fit_logistic(found, len(features), n_toxic + n_clean)
    else:
        weights, bias = np.zeros(0), float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    return Model(letters, lexicon, features, weights, bias)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that a document is toxic.

    Only the text counts. Null and empty texts get the probability of a document without
    telling words. An existing ``toxicity`` column is replaced; all others stay.
    """
    cache: dict[str, bytes] = {}

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = []
        for _, texts in text_slices(pa.record_batch([column], ["text"])):
            has = telling(*word_sets(texts, model.letters, model.lexicon, cache), model.words, len(texts))
            parts.append(1 / (1 + np.exp(-np.clip(has @ model.weights + model.bias, -30, 30))))
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.drop("toxicity").withColumn("toxicity", score(F.col(text_col).cast("binary")))
