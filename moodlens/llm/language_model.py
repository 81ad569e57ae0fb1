"""Scores texts with a log-bilinear neural language model trained on the corpus itself.

The model predicts each word from the two before it, in two steps: its class, then the word
within the class. Every word that is frequent enough has embeddings of its own, so the model
grows with the corpus; the others share them by ending, and within an ending a word has its
smoothed share of the corpus counts. Both steps are normalised exactly, by matrix products
over many words at once.

Training is noise-contrastive estimation in numpy. Every partition trains on all its
documents, starting from the same parameters, and Spark averages the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.words import BETWEEN_BLANKS, find_words, hash_words, text_slices
from moodlens.session import materialize

# Words without embeddings of their own share those of the most frequent endings, or of all others.
N_ENDINGS = 126
# At least so many of the most frequent words are classes of their own.
SINGLES = 384
DIMENSIONS = 16
BATCH, NOISE, NOISE_IN_CLASS, STEP = 1024, 64, 2, 0.05
# The corpus is trained on in this many parts, with the parameters averaged after each.
ROUNDS = 3
# Scores held at once while normalising.
BLOCK = 1 << 17
# Stands for the end of a text among the word hashes.
END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings (last two bytes) of all words, each text closed by an end token,
    and the number of tokens of each text."""
    words = find_words(texts, BETWEEN_BLANKS)
    last = words.data[words.ends - 1].astype(np.int64)
    ending = last * 256 + np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0)
    return np.insert(hash_words(words), words.first[1:], END), np.insert(ending, words.first[1:], 0), words.counts() + 1


def least_count(total: int) -> float:
    """Words with this count are known to every task and have embeddings of their own.

    There are at most 5000 * total ** 0.25 of them: 0.5 million for 100 million tokens, and in
    ordinary text, where most words are rare, about a tenth of that."""
    return max(10.0, total**0.75 / 5000)


@dataclass
class Vocabulary:
    """The frequent words by hash, and the units that share embeddings.

    Unit 0 is the start of a text. Then come the frequent words, class by class, and the
    endings, each a class of its own."""

    hashes: np.ndarray
    counts: np.ndarray
    unit_of_word: np.ndarray
    unit_of_ending: np.ndarray
    # Each unit's share of the tokens, and the first unit of each class, closed by their number.
    shares: np.ndarray
    classes: np.ndarray
    # log10 of each ending's smoothed total; zero for units of one word.
    totals: np.ndarray

    def __post_init__(self):
        self.class_of = np.repeat(np.arange(len(self.classes) - 1), np.diff(self.classes))
        self.class_shares = np.add.reduceat(self.shares, self.classes[:-1])

    @property
    def first_ending(self) -> int:
        return len(self.shares) - N_ENDINGS - 1

    def find(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each word, and its count (0 where the word isn't among the frequent ones)."""
        if not len(self.hashes):
            return self.unit_of_ending[endings], np.zeros(len(hashes), np.int64)
        values, which = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.hashes, values).clip(max=len(self.hashes) - 1)
        known = self.hashes[at] == values
        unit, count = np.where(known, self.unit_of_word[at], -1)[which], np.where(known, self.counts[at], 0)[which]
        return np.where(unit < 0, self.unit_of_ending[endings], unit), count


@dataclass
class Parameters:
    """Context embeddings of all units by distance, and targets of units and classes. The last
    number of a target is its bias. That of a context embedding stays one half, so that two
    of them add up to what a bias is multiplied with."""

    one: np.ndarray
    two: np.ndarray
    unit: np.ndarray
    group: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary) -> Parameters:
        random, n = np.random.default_rng(0), len(vocabulary.shares)
        draw = lambda last: np.hstack([random.normal(0, 0.1, (len(last), DIMENSIONS)), last[:, None]]).astype("f4")
        half = np.full(n, 0.5)
        return cls(draw(half), draw(half), draw(np.log(vocabulary.shares)), draw(np.log(vocabulary.class_shares)))

    def tables(self) -> list[np.ndarray]:
        return [self.one, self.two, self.unit, self.group]

    def joined(self) -> np.ndarray:
        """All tables side by side. There are no more classes than units."""
        padding = np.zeros((len(self.unit) - len(self.group), self.group.shape[1]), "f4")
        return np.hstack([self.one, self.two, self.unit, np.vstack([self.group, padding])])

    @classmethod
    def of_joined(cls, table: np.ndarray, n_classes: int) -> Parameters:
        one, two, unit, group = (x.copy() for x in np.split(table, 4, axis=1))
        return cls(one, two, unit, group[:n_classes].copy())

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """What is multiplied with targets: the sum of both context embeddings."""
        return self.one.take(contexts[0], axis=0) + self.two.take(contexts[1], axis=0)


def _distinct(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows, in any order, and which of them each row is. Takes no sort: ``places``
    has room for a number at every row, of any value."""
    order = np.arange(len(rows), dtype=places.dtype)
    places[rows] = order
    last = places.take(rows)
    lasts = last == order
    return rows[lasts], (np.cumsum(lasts) - 1).take(last)


def _climb(values: np.ndarray, seen: np.ndarray, rows: np.ndarray, steps: np.ndarray, places: np.ndarray) -> None:
    """Add the steps to their rows, scaled by the squares ``seen`` so far. Rows may repeat."""
    width, all_rows = values.shape[1], len(values) < 2 * len(rows)
    touched, which = (np.arange(len(values)), rows) if all_rows else _distinct(rows, places)
    total = np.empty((len(touched), width), "f4")
    for k, column in enumerate(steps.T.astype(float)):
        total[:, k] = np.bincount(which, column, len(touched))
    if all_rows:
        seen += total * total
        values += np.float32(STEP) * total / np.sqrt(seen)
    else:
        squares = seen.take(touched, axis=0) + total * total
        seen[touched] = squares
        values[touched] = values.take(touched, axis=0) + np.float32(STEP) * total / np.sqrt(squares)


def _miss(scores: np.ndarray) -> np.ndarray:
    """Probability that words with these scores are taken for noise."""
    return 1 / (1 + np.exp(np.clip(scores, -30, 30)))


def train(model: Parameters, contexts: np.ndarray, units: np.ndarray, vocabulary: Vocabulary, state: list, random) -> None:
    """One pass of noise-contrastive estimation: tell each class from classes drawn by share, and
    each word from words drawn by share within its class.

    A batch shares its noise classes, so their scores are matrix products."""
    shares, class_shares, bounds = vocabulary.shares, vocabulary.class_shares, vocabulary.classes
    cumulative, class_cumulative = np.concatenate([[0], np.cumsum(shares)]), np.cumsum(class_shares)
    class_noise = np.log(NOISE * class_shares).astype("f4")
    noise_log = np.log(NOISE_IN_CLASS * shares / class_shares[vocabulary.class_of]).astype("f4")
    several, places = np.diff(bounds) > 1, np.empty(len(model.unit), np.int32)
    for at in range(0, len(units), BATCH):
        context, unit = contexts[:, at : at + BATCH], units[at : at + BATCH]
        predicted, group = model.predict(context), vocabulary.class_of[unit]
        noise = np.minimum(np.searchsorted(class_cumulative, random.random(NOISE) * class_cumulative[-1]), len(class_shares) - 1)
        target, noise_target = model.group.take(group, axis=0), model.group.take(noise, axis=0)
        miss = _miss(np.einsum("ij,ij->i", predicted, target) - class_noise[group])
        taken = _miss(class_noise[noise] - predicted @ noise_target.T)
        back = miss[:, None] * target - taken @ noise_target
        group_steps = np.concatenate([miss[:, None] * predicted, -(taken.T @ predicted)])
        inside = np.flatnonzero(several[group])
        if len(inside):
            own, low, high = unit[inside], bounds[group[inside]], bounds[group[inside] + 1]
            drawn = cumulative[low][:, None] + random.random((len(inside), NOISE_IN_CLASS)) * (cumulative[high] - cumulative[low])[:, None]
            others = np.clip(np.searchsorted(cumulative, drawn, "right") - 1, low[:, None], high[:, None] - 1)
            here, target, targets = predicted.take(inside, axis=0), model.unit.take(own, axis=0), model.unit.take(others, axis=0)
            own_miss = _miss(np.einsum("ij,ij->i", here, target) - noise_log[own])
            own_taken = _miss(noise_log[others] - np.einsum("ij,ikj->ik", here, targets))
            back[inside] += own_miss[:, None] * target - np.einsum("ik,ikj->ij", own_taken, targets)
            steps = np.concatenate([own_miss[:, None] * here, (-own_taken[:, :, None] * here[:, None, :]).reshape(-1, here.shape[1])])
            _climb(model.unit, state[2], np.concatenate([own, others.ravel()]), steps, places)
        back[:, -1] = 0
        _climb(model.one, state[0], context[0], back, places)
        _climb(model.two, state[1], context[1], back, places)
        _climb(model.group, state[3], np.concatenate([group, noise]), group_steps, places)


def _log_total(predicted: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log of the summed exponentials of each prediction's scores for all targets."""
    out, size, ones = np.empty(len(predicted), "f4"), max(1, BLOCK // len(targets)), np.ones(len(targets), "f4")
    for at in range(0, len(predicted), size):
        scores = predicted[at : at + size] @ targets.T
        with np.errstate(over="ignore", divide="ignore"):
            out[at : at + size] = np.log(np.exp(scores, out=scores) @ ones)
    # Sums too large or small for their type are taken again, relative to the largest score.
    for i in np.flatnonzero(~(np.abs(out) < 60)):
        scores = targets @ predicted[i]
        out[i] = np.log(np.exp(scores - scores.max()).sum()) + scores.max()
    return out


def log10_probabilities(model: Parameters, vocabulary: Vocabulary, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each unit after its context. The start of a text is never predicted."""
    predicted, group = model.predict(contexts), vocabulary.class_of[units]
    # Most contexts repeat, and their classes are normalised once.
    _, first, which = np.unique(contexts[0] * len(model.unit) + contexts[1], return_index=True, return_inverse=True)
    out = np.einsum("ij,ij->i", predicted, model.group[group]) - _log_total(predicted[first], model.group[1:])[which]
    # Small numbers are sorted in linear time.
    order = np.argsort(group.astype(np.min_scalar_type(len(vocabulary.classes))), kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(vocabulary.classes) - 1))])
    for k in np.flatnonzero((np.diff(vocabulary.classes) > 1) & (np.diff(ends) > 0)):
        rows, members = order[ends[k] : ends[k + 1]], model.unit[vocabulary.classes[k] : vocabulary.classes[k + 1]]
        here = predicted[rows]
        out[rows] += np.einsum("ij,ij->i", here, model.unit[units[rows]]) - _log_total(here, members)
    return out / np.log(10)


def contexts_of(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The units one and two places before each, 0 before the start of its text."""
    place = np.arange(len(units)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.stack([np.where(place >= k, np.roll(units, k), 0) for k in (1, 2)])


def count_pairs(text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a text and a word, in order, and how often each occurs."""
    order = np.lexsort((words, text))
    pairs = np.stack([text[order], words[order]])
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(order)), bool), (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)]))
    return pairs[:, begins], np.diff(begins, append=len(order))


def _only_text(docs: DataFrame, text_col: str, *more: Column) -> DataFrame:
    return docs.select(*more, F.col(text_col).cast("binary").alias("text"))


def count_words(training: DataFrame, text_col: str) -> DataFrame:
    """Every word of the training texts with its ending and count."""
    def count(batches):
        held = []
        for batch in batches:
            for _, texts in text_slices(batch):
                hashes, endings, _ = tokens(texts)
                values, first, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append((values, endings[first], n))
                if sum(len(h[0]) for h in held) > 2_000_000:
                    yield combined(held)
                    held = []
        if held:
            yield combined(held)

    def combined(held):
        hashes, endings, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        values, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        n = np.bincount(which, counts, len(values)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(endings[first], pa.int32()), pa.array(n)], ["word", "ending", "n"])

    rows = _only_text(training, text_col).mapInArrow(count, "word bigint, ending int, n bigint")
    return rows.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def build_vocabulary(words: DataFrame, total: int) -> Vocabulary:
    """Units, classes and frequent words from the counts of all words.

    The most frequent words are classes of their own. The others lie in classes of about as many
    words as there are classes, next to words with the same ending."""
    frequent = F.col("n") >= least_count(total)
    common = words.where(frequent).toArrow()
    order = np.argsort(common["word"].to_numpy().view(np.uint64))
    hashes, endings, counts = common["word"].to_numpy().view(np.uint64)[order], common["ending"].to_numpy()[order], common["n"].to_numpy()[order]
    size = int(np.ceil(np.sqrt(len(hashes))))
    by_count = np.lexsort((hashes, -counts))
    singles, others = np.split(by_count, [max(SINGLES, 2 * size)])
    others = others[np.lexsort((hashes[others], -counts[others], endings[others]))]
    unit_of_word = np.empty(len(hashes), np.int64)
    unit_of_word[np.concatenate([singles, others])] = np.arange(1, len(hashes) + 1)
    first_ending = len(hashes) + 1
    n_units = first_ending + N_ENDINGS + 1
    classes = np.concatenate([np.arange(len(singles) + 1), np.arange(len(singles) + 1, first_ending, max(size, 1)), np.arange(first_ending, n_units + 1)])

    rest = words.where(~frequent).groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    rest = np.array([tuple(r) for r in rest], np.int64).reshape(-1, 3)
    rest = rest[np.lexsort((rest[:, 0], -rest[:, 1]))]
    unit_of_ending = np.full(1 << 16, n_units - 1)
    unit_of_ending[rest[:N_ENDINGS, 0]] = first_ending + np.arange(min(N_ENDINGS, len(rest)))
    tokens_in, words_in = (np.bincount(unit_of_ending[rest[:, 0]], rest[:, k], n_units) for k in (1, 2))
    sizes = tokens_in.copy()
    sizes[unit_of_word] += counts
    totals = np.where(np.arange(n_units) >= first_ending, np.log10(tokens_in + 0.5 * (words_in + 1)), 0.0)
    return Vocabulary(hashes, counts, unit_of_word, unit_of_ending, (sizes + 0.5) / (sizes + 0.5).sum(), classes, totals)


def train_model(training: DataFrame, text_col: str, part: Column, vocabulary: Vocabulary) -> Parameters:
    """Train on all texts, a part of them in each round, averaging the partitions' results.

    A partition returns the changes of those units that its texts or noise words touched, times
    its tokens, and the number of tokens as unit -1."""
    model, n_classes = Parameters.start(vocabulary), len(vocabulary.class_shares)
    columns = [f"p{k}" for k in range(model.joined().shape[1])]
    schema = T.StructType([T.StructField("unit", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in columns])
    context = training.sparkSession.sparkContext
    sent = context.broadcast(vocabulary)
    for round_ in range(ROUNDS):
        start = context.broadcast(model.joined())

        def learn(batches, start=start, round_=round_):
            vocabulary, own, n = sent.value, Parameters.of_joined(start.value, n_classes), 0
            state = [np.full(x.shape, 1e-2, "f4") for x in own.tables()]
            random = np.random.default_rng([round_, TaskContext.get().partitionId()])
            for batch in batches:
                for _, texts in text_slices(batch):
                    hashes, endings, counts = tokens(texts)
                    units, _ = vocabulary.find(hashes, endings)
                    train(own, contexts_of(units, counts), units, vocabulary, state, random)
                    n += len(units)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32())] + [pa.array([float(n)])] * len(columns), schema.names)
                change = own.joined() - start.value
                touched = np.flatnonzero(change.any(axis=1))
                for at in range(0, len(touched), 10_000):
                    some = touched[at : at + 10_000]
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32())] + [pa.array(c) for c in (change[some] * float(n)).T.astype(float)], schema.names)

        learned = _only_text(training.where(part == round_), text_col).mapInArrow(learn, schema)
        sums = learned.groupBy("unit").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        unit, changes = sums["unit"].to_numpy(), np.stack([sums[c].to_numpy() for c in columns], axis=1)
        if len(unit):
            table, moved = model.joined(), unit >= 0
            table[unit[moved]] += changes[moved] / changes[~moved][0, 0]
            model = Parameters.of_joined(table, n_classes)
    return model


def score_texts(docs: DataFrame, is_training: Column, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``is_training`` holds and score every row.

    ``part`` deals the training rows to the ``ROUNDS`` rounds, evenly and by a fixed rule.
    Words stand between blanks, A-Z in lower case; each text closes with an end token.

    Returns a row per document: the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (log10 probability by the model). Null and empty texts are a lone end token.
    Ids may be null or repeated; further columns are left out. Without training rows every
    word is unknown.
    """
    training = docs.where(is_training)
    words = materialize(count_words(training, text_col), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(words, total)
    model = train_model(training, text_col, part, vocabulary)
    base_total = np.log10(total + 0.5 * (distinct + 1))
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    # Rows of documents have the sums over frequent words; rows of the other words follow them.
    schema = T.StructType([docs.schema[id_col]]).add("row", T.LongType()).add("word", T.LongType()).add("n", T.LongType()).add("n_known", T.LongType()).add("base_score", T.DoubleType()).add("score", T.DoubleType())

    def score(batches):
        vocabulary, model = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, texts in text_slices(batch):
                hashes, endings, counts = tokens(texts)
                units, seen = vocabulary.find(hashes, endings)
                text = np.repeat(np.arange(len(texts)), counts)
                known, shared = seen > 0, units >= vocabulary.first_ending
                common = np.where(known, np.log10(seen + 0.5), 0)
                by_text = lambda values: np.bincount(text, values, len(texts))
                base = by_text(common) - counts * base_total
                own = by_text(log10_probabilities(model, vocabulary, contexts_of(units, counts), units) - np.where(shared, vocabulary.totals[units], 0))
                rare, n = count_pairs(text[~known], hashes[~known].view(np.int64))
                none, rows = [None] * len(texts), row + np.arange(len(texts))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows), pa.array(none, pa.int64()), pa.array(counts), pa.array(by_text(known).astype(np.int64)), pa.array(base), pa.array(own)], schema.names)
                blank = pa.nulls(len(n), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.nulls(len(n), part.column(0).type), pa.array(rows[rare[0]]), pa.array(rare[1]), pa.array(n), pa.nulls(len(n), pa.int64()), blank, blank], schema.names)
                row += len(texts)

    scored = materialize(_only_text(docs, text_col, F.col(id_col)).mapInArrow(score, schema), "scores")
    rare = scored.where("word is not null").select("row", "word", "n")
    counts = words.where(F.col("n") < least_count(total)).select("word", F.col("n").alias("seen"))
    met = rare.join(counts, "word", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    more = met.groupBy("row").agg(F.sum(F.when(F.col("seen") > 0, F.col("n"))).alias("known"), F.sum(F.col("n") * F.log10(F.col("seen") + 0.5)).alias("log"))
    log = F.coalesce("log", F.lit(0.0))
    return scored.where("word is null").join(more, "row", "left").select(
        id_col, F.col("n").alias("n_tokens"), (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + log).alias("base_score"), (F.col("score") + log).alias("score"),
    )
