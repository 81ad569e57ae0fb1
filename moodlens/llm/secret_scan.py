"""Finds credentials in documents: by known forms, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A string whose log-likelihood ratio is high enough is a
secret whatever surrounds it. All of it is column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.spans import between, matches, places

# Pattern of each known form, and the fewest characters that its last group must have.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
# A longer run of the class can only match as a whole, so short ones need not be collected.
_LONG = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
# Strings the models judge: at least this long, with a digit and a letter.
STRING = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*\d)(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Nats per character by which a string must look more random than ordinary.
MIN_RATIO = 2.5
# Pairs that the single characters count for when a pair is rare.
BACKING = 5.0
# Characters run from blank to tilde; documents from which ordinary strings are learned.
FIRST, N_CHARACTERS = 32, 95
SAMPLE_DOCUMENTS = 100


def labelled_strings(docs: DataFrame, id_col: str, text_col: str, n: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples to train on: distinct words of ``n`` documents as ordinary strings, and digests of the
    same words, written in hexadecimal and in base 64, as random ones."""
    some = docs.where(F.col(text_col).isNotNull()).orderBy(F.xxhash64(F.col(id_col).cast("string")), F.length(text_col)).limit(n)
    word = some.select(F.explode(matches(F.col(text_col), r"[\x21-\x7E]{3,}")).alias("string")).distinct()
    digest = F.sha2(F.col("string").cast("binary"), 256)
    random = word.select(F.explode(F.array(digest, F.regexp_replace(F.base64(F.unhex(digest)), "=", ""))).alias("string"))
    return word.withColumn("secret", F.lit(False)).union(random.withColumn("secret", F.lit(True)))


def train_ratios(samples: DataFrame) -> np.ndarray:
    """Log ratio of every character following another in random and in ordinary strings."""
    codes = F.transform(F.filter(F.split("string", ""), lambda c: (c >= " ") & (c <= "~") & (c != "")), lambda c: F.ascii(c) - FIRST)
    pairs = samples.select("secret", codes.alias("c")).where(F.size("c") > 1).select(
        "secret", F.explode(F.zip_with(F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c") - 1), lambda a, b: a * N_CHARACTERS + b)).alias("pair")
    )
    counts = np.zeros((2, N_CHARACTERS, N_CHARACTERS))
    for r in pairs.groupBy("secret", "pair").count().collect():
        counts[int(r["secret"]), r["pair"] // N_CHARACTERS, r["pair"] % N_CHARACTERS] += r["count"]
    # Rare pairs lean on how common their second character is.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    counts += BACKING * single / single.sum(axis=2, keepdims=True)
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (logs[1] - logs[0]).ravel()


def randomness(string: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio per pair of characters of a string of printable ASCII."""
    table = F.lit(ratios)
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)

    def add(done: Column, code: Column) -> Column:
        ratio = F.when(done["last"] >= 0, F.get(table, done["last"] * N_CHARACTERS + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (done["sum"] + ratio).alias("sum"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(codes, start, add, lambda done: done["sum"]) / (F.length(string) - 1)


def find_secrets(docs: DataFrame, samples: DataFrame, min_ratio: float = MIN_RATIO, text_col: str = "text") -> DataFrame:
    """Add an array ``secrets`` of (kind, start, end, value) to every document, by start.

    ``samples`` has ``string`` and ``secret`` (boolean) and trains the models. The kinds are
    ``assign`` (a value given to a secret's name), ``access`` (access key ids), ``hex``
    (hexadecimal runs) and ``random`` (strings that look random and lie in none of the
    others). Places count characters from 0, with the end exclusive.

    Null and empty texts have an empty array. An existing ``secrets`` column is replaced;
    all others stay.
    """
    ratios = train_ratios(samples)
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    patterns = {kind: _LONG.get(kind, pattern) for kind, (pattern, _) in FORMS.items()} | {"random": STRING}
    found = docs.select(F.struct(*docs.columns).alias("doc"))
    found = found.select("doc", *[matches(text, p).alias(kind) for kind, p in patterns.items()])

    def spans(kind: str) -> Column:
        value = F.col(kind)
        placed = F.when(F.size(value) > 0, places(between(text, patterns[kind]), value)).otherwise(F.array())
        if kind == "random":
            placed = F.filter(placed, lambda s: randomness(s["value"], ratios) >= min_ratio)
        elif kind not in _LONG:
            pattern, least = FORMS[kind]
            placed = F.filter(placed, lambda s: F.length(F.regexp_extract(s["value"], pattern, 1)) >= least)
        return placed

    found = found.select("doc", *[spans(kind).alias(kind) for kind in patterns])
    known = F.concat(*FORMS)
    new = F.filter("random", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    named = lambda spans, rank, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    every = F.concat(*[named(new if kind == "random" else F.col(kind), rank, kind) for rank, kind in enumerate(patterns)])
    ordered = F.transform(F.sort_array(every), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "secrets"], ordered.alias("secrets"))
