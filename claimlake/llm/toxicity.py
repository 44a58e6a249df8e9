"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents and invisible characters removed,
look-alike letters of other alphabets and digits that stand for letters
replaced.  An Aho-Corasick automaton then finds all lexicon entries in one
pass.  Of overlapping entries the longest counts, so an exception phrase (a
harmless phrase around a listed word, of weight zero) silences the word inside
it.  The sum of weights per word of text is turned into a score.

The lexicon is learned from labelled documents.  An entry is a word or the
beginning of a word that is much more frequent in toxic documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlake.llm.common import release_memory

# Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE_PER_CLASS = 4000
# An entry must occur in this many toxic sample documents and this many times as
# often in toxic ones as in clean ones.
LEAST_DOCUMENTS = 4
LEAST_RATIO = 8.0
# Least log-likelihood ratio (G test) of an entry being tied to toxic documents.
# Chance reaches 25 once in about two million entries, more than a sample has.
LEAST_EVIDENCE = 25.0
# Words this much more frequent are tried with exception phrases before they are judged.
SUSPECT_RATIO = 2.0
# A longer beginning replaces a shorter one if it still finds this share of its documents.
SAME_WORD = 0.95
BEGINNINGS = (4, 5, 6, 7, 8)
# An exception phrase occurs in this many clean sample documents and in no toxic one.
EXCEPTION_DOCUMENTS = 3

# Digits and signs written for letters; Cyrillic and Greek letters that look like Latin ones.
SUBSTITUTES = dict(zip("0134578@$|", "oieastbasi"))
LOOK_ALIKES = dict(zip("абвгеёіїјкмнорѕстухԁһӏαβεικνορτυχω", "abbreeiijkmhopsctyxdhlabeikvoptuxw"))


def letter_folds() -> dict[str, str]:
    """Every folded character with its replacement: the tables above and all
    accented or full-width letters whose base is a Latin letter."""
    folds = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF41, 0xFF5B)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if "a" <= base <= "z":
            folds[chr(code)] = base
    folds |= SUBSTITUTES | LOOK_ALIKES
    # 1 and | stand for i as well as for l, so these two letters become one.
    return {char: "i" if letter == "l" else letter for char, letter in folds.items()} | {"l": "i"}


def folded(text: Column) -> Column:
    """Words of letters only, each with a space on both sides."""
    folds = letter_folds()
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\p{M}\p{Cf}]+", "")
    plain = F.translate(plain, "".join(folds), "".join(folds.values()))
    return F.concat(F.lit(" "), F.regexp_replace(plain, r"\P{L}+", "  "), F.lit(" "))


@dataclass
class Lexicon:
    """Weights of entries.  An entry starts with a space, and ends with one if
    it stands for whole words; words of a phrase are two spaces apart."""

    weights: dict[str, float]
    slope: float = 0.0
    offset: float = 0.0
    automaton: ahocorasick.Automaton = field(init=False)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            self.automaton.add_word(entry, (entry, weight))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, tuple[str, float]]]:
        """(end, (entry, weight)) of the longest entries in a folded text."""
        return self.automaton.iter_long(text) if self.weights else iter(())

    def density(self, text: str) -> float:
        """Sum of weights per word of a folded text."""
        total = math.fsum(weight for _, (_, weight) in self.matches(text))
        return total / max(1, len(text.split())) if total else 0.0


def _densities(text: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array([lexicon.density(t.as_py()) for t in texts], pa.float64())
    return density(text)


def _scale(density):
    """Densities differ by orders of magnitude between clean and toxic texts."""
    return np.log10(density + 1e-3)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column, higher for toxic texts.  NULL and
    empty texts have the lowest score."""
    scaled = F.log10(_densities(folded(text), lexicon) + 1e-3)
    return 1 / (1 + F.exp(-(F.lit(lexicon.slope) * scaled + lexicon.offset)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Folded texts with their label, at most ``per_class`` documents of each
    class, chosen by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null")
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_class) for value in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_class rows
    return docs.join(ids, "doc_id").select(folded(F.col("text")).alias("text"), "label")


def _entries(sample: DataFrame, toxic: int, clean: int) -> list[tuple[str, int, int]]:
    """(entry, toxic documents, clean documents) of entries that may be worth listing."""
    words = F.array_distinct(F.split(F.trim("text"), " +"))
    starts = F.flatten(F.transform(words, lambda w: F.array(
        F.concat(F.lit(" "), w, F.lit(" ")),
        *[F.when(F.length(w) > n, F.concat(F.lit(" "), F.substring(w, 1, n))) for n in BEGINNINGS])))
    counted = sample.select("label", F.explode(F.array_distinct(starts)).alias("entry")).where(
        F.length("entry") > 2).groupBy("entry").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("toxic"),
        F.count(F.when(F.col("label") == 0, 1)).alias("clean"))
    share = toxic / (toxic + clean)
    found = F.col("toxic") + F.col("clean")
    evidence = 2 * sum(F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / (found * part))).otherwise(0)
                       for kind, part in [("toxic", share), ("clean", 1 - share)])
    frequent = counted.where((F.col("toxic") >= LEAST_DOCUMENTS) & (evidence >= LEAST_EVIDENCE)
                             & (F.col("toxic") * clean > F.col("clean") * SUSPECT_RATIO * toxic))
    return [tuple(row) for row in frequent.collect()]


def _weights(entries: list[tuple[str, int, int]], toxic: int, clean: int, least: float) -> dict[str, float]:
    """Log ratios of the entries that are ``least`` times as frequent in toxic documents."""
    ratios = {entry: (with_toxic / (toxic + 1)) / ((with_clean + 0.5) / (clean + 1))
              for entry, with_toxic, with_clean in entries}
    return {entry: math.log(ratio) for entry, ratio in ratios.items() if ratio >= least}


def _most_specific(weights: dict[str, float], support: dict[str, int]) -> dict[str, float]:
    """Of a word and its beginnings the longest that still finds nearly all documents."""
    longer: dict[str, int] = {}
    for entry in weights:
        for n in range(2, len(entry)):
            longer[entry[:n]] = max(longer.get(entry[:n], 0), support[entry])
    kept: dict[str, float] = {}
    for entry in sorted(weights, key=len):
        if longer.get(entry, 0) < SAME_WORD * support[entry] and not any(
                entry[:n] in kept for n in range(2, len(entry))):
            kept[entry] = weights[entry]
    return kept


def _recounted(sample: DataFrame, lexicon: Lexicon) -> list[tuple[str, int, int]]:
    """(entry, toxic documents, clean documents) as the lexicon matches them."""
    @arrow_udf("array<string>")
    def entries(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({entry for _, (entry, weight) in lexicon.matches(t.as_py()) if weight})
                         for t in texts], pa.list_(pa.string()))

    matched = sample.select("label", F.explode(entries("text")).alias("entry"))
    return [tuple(row) for row in matched.groupBy("entry").agg(
        F.sum("label"), F.sum(1 - F.col("label"))).collect()]


def _exceptions(sample: DataFrame, lexicon: Lexicon) -> dict[str, float]:
    """Two-word phrases around listed words that only clean documents have."""
    @arrow_udf("array<string>")
    def phrases(texts: pa.Array) -> pa.Array:
        found = []
        for text in (t.as_py() for t in texts):
            around = set()
            for end, (entry, _) in lexicon.matches(text):
                begin = end - len(entry) + 1
                stop = text.find(" ", begin + 1) + 1
                around.add(text[begin:text.find(" ", stop + 1) + 1])
                around.add(text[text.rfind(" ", 0, max(0, begin - 1)):stop])
            found.append([p for p in around if len(p.split()) == 2])
        return pa.array(found, pa.list_(pa.string()))

    counted = sample.select("label", F.explode(phrases("text")).alias("phrase")).groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    harmless = counted.where((F.col("toxic") == 0) & (F.col("all") >= EXCEPTION_DOCUMENTS))
    return {row["phrase"]: 0.0 for row in harmless.select("phrase").collect()}


def _calibrate(density: np.ndarray, label: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve, fitted with the classes weighing as
    much as they do among all labels.  A small penalty keeps them finite when
    the classes separate."""
    x = np.stack([_scale(density), np.ones_like(density)], axis=1)
    share = np.where(label == 1, toxic_share / label.sum(), (1 - toxic_share) / (1 - label).sum())
    penalty, fit = np.diag([1e-3, 1e-6]), np.zeros(2)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (share * (guess - label)) + penalty @ fit
        curve = (x * (share * guess * (1 - guess))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        fit -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                  per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Learn entries, exceptions and the score's scale from a bounded sample of
    labelled documents.  Without toxic or without clean documents the lexicon
    is empty and every score is below one half."""
    sample = labelled_sample(docs, labels, label, per_class).persist()
    try:
        sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
        if len(sizes) < 2:
            return Lexicon({}, 0.0, -5.0)
        entries = _entries(sample, sizes[1], sizes[0])
        toxic, clean = sizes[1], sizes[0]
        strong = _weights(entries, toxic, clean, LEAST_RATIO)
        suspects = _most_specific(strong, {entry: found for entry, found, _ in entries})
        # A listed beginning says nothing about the word that consists of it alone.
        exceptions = {f"{start} ": 0.0 for start in suspects if start[-1] != " " and f"{start} " not in strong}
        suspects |= {word: weight for word, weight in _weights(entries, toxic, clean, SUSPECT_RATIO).items()
                     if word[-1] == " " and not any(word[:n] in suspects for n in range(2, len(word)))}
        exceptions |= _exceptions(sample, Lexicon(suspects | exceptions))
        counts = _recounted(sample, Lexicon(suspects | exceptions))
        weights = _weights(counts, toxic, clean, LEAST_RATIO)
        weights |= {phrase: 0.0 for phrase in exceptions
                    if any(entry in phrase for entry in weights)}
        lexicon = Lexicon(weights)
        scored = sample.select(_densities(F.col("text"), lexicon).alias("density"), "label").toPandas()
    finally:
        sample.unpersist()
    known = {row[label]: row["count"] for row in labels.groupBy(label).count().collect()}
    slope, offset = _calibrate(scored["density"].to_numpy(), scored["label"].to_numpy(),
                               known[1] / (known[0] + known[1]))
    return Lexicon(weights, slope, offset)
