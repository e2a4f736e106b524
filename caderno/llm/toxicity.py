"""Toxicity scores from two class-conditional language models with Kneser-Ney smoothing.

One model is estimated from toxic and one from ordinary texts. Each gives a word's
probability after the word before it, and backs off from pairs of words to words and from
words to stems (their first bytes, which cover endings never seen before). As in Kneser-Ney
smoothing, words and stems count by the different words that they follow, every count is
discounted, and what the discounts free goes to the shorter expression. The discount is what
the counts shared by both classes explain, and a margin for chance: rare expressions thus
weigh what they weigh in both classes together. A text's score rests on the difference of
its two log-likelihoods, divided by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.llm.rolling import mix, text_buffer, word_hashes
from caderno.llm.scratch import Scratch, keep_columns

STEM = 5
CHANCE = 3.5  # standard deviations of a count that are put down to chance
CLASSES = ("toxic", "ordinary")
COUNTS = "word boolean, unit long, before long, " + ", ".join(f"{c} long, pair_{c} long" for c in CLASSES)


@dataclass
class Level:
    """Expressions of one length by the order of their hashes, with a value for each class; others have ``default``."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    values: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))
    default: float = 0.0

    def __post_init__(self):
        order = np.argsort(self.keys)
        self.keys = self.keys[order]
        self.values = np.vstack([self.values[order], [self.default] * 2])

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        found = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        return self.values[np.where(found, at, len(self.keys))]


@dataclass
class ToxicityModel:
    """Probabilities in both classes, each divided by the one that the classes share.

    ``backoff`` holds the weight left to the shared counts (stems) and to stems (words),
    ``contexts`` that left to words after a given word.
    """

    stems: Level = field(default_factory=Level)
    words: Level = field(default_factory=Level)
    pairs: Level = field(default_factory=Level)
    contexts: Level = field(default_factory=lambda: Level(default=1.0))
    backoff: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, words: np.ndarray, stems: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in toxic texts less that in ordinary ones, beyond that of a word without evidence."""
        ratio = self.stems.of(stems) + self.backoff[0]
        ratio = self.words.of(words) + self.backoff[1] * ratio
        ratio = self.pairs.of(pair(words, before)) + self.contexts.of(before) * ratio
        return np.log(ratio[:, 0] / ratio[:, 1]) - np.log(self.backoff[:, 0] / self.backoff[:, 1]).sum()


def pair(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(words + before * np.uint64(3))


def train(
    labels: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic", max_rows: int = 20_000
) -> ToxicityModel:
    """Fit both models. ``labels`` has ``id`` and ``toxic``, 1 or 0; rows with other values are skipped.

    They learn from ``max_rows`` labelled documents, picked by a hash of their id, which
    bounds the counts and the models that every task receives. Each different text counts
    once. A fifth of them, by a hash of the text, is kept out of the counts and fits the
    curve from differences to probabilities. Without rows of both classes all texts score the same.
    """
    scratch = Scratch(docs.sparkSession)
    picked = labels.filter(F.col(toxic).isin(0, 1)).select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("id"), "toxic").limit(max_rows)
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(picked), "id").select("text", "toxic", F.xxhash64("text").alias("key"))
    rows = scratch.save(rows.dropDuplicates(["key", "toxic"]), "labelled")
    held = F.pmod("key", F.lit(5)) == 0
    model = estimate(rows.filter(~held), scratch)
    scored = rows.filter(held).select("toxic", F.round(evidence(model, F.col("text")), 2).alias("x"))
    points = scored.groupBy("x").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    model.slope, model.intercept = probability_curve(points.toPandas())
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic; null counts as empty.

    A column of ``docs`` called ``score`` is replaced.
    """
    x = evidence(model, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    probability = 1 / (1 + F.exp(-(x * model.slope + model.intercept)))
    return docs.select(*keep_columns(docs, "score"), probability.alias("score"))


def words_and_stems(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, of their stems and of the words before them (0 at the start), and the offsets of each text."""
    data, offsets = text_buffer(text)
    words, at = word_hashes(data, offsets)
    before = np.append(np.uint64(0), words[:-1])[: len(words)]
    before[at[:-1][np.diff(at) > 0]] = 0
    return words, ~word_hashes(data, offsets, STEM)[0], before, at


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function from labelled texts to words or stems, each with the different words ``before`` it.

    ``pair_*`` is the number of texts of a class with the pair. The number of texts with the
    word or stem stands in the first of its rows, and 0 in the others.
    """
    for batch in batches:
        words, stems, before, at = words_and_stems(batch.column("text"))
        text = np.repeat(np.arange(len(batch)), np.diff(at))
        toxic = (batch.column("toxic").to_numpy(zero_copy_only=False) == 1)[text]
        for units in (words, stems) if len(words) else ():
            order = np.lexsort((text, units))
            unit, where, bad = units[order], text[order], toxic[order]
            new = np.append(True, unit[1:] != unit[:-1])
            once = new | np.append(True, where[1:] != where[:-1])
            texts = [np.add.reduceat((once & c).astype(np.int64), np.flatnonzero(new)) for c in (bad, ~bad)]
            order = np.lexsort((text, before, units))
            unit, word, where, bad = units[order], before[order], text[order], toxic[order]
            new = np.append(True, unit[1:] != unit[:-1])
            other = new | np.append(True, word[1:] != word[:-1])
            once = other | np.append(True, where[1:] != where[:-1])
            rows = np.flatnonzero(other)
            columns = [np.full(len(rows), units is words), unit[rows].view(np.int64), word[rows].view(np.int64)]
            for n, c in zip(texts, (bad, ~bad), strict=True):
                first = np.zeros(len(rows), np.int64)
                first[new[rows]] = n
                columns += [first, np.add.reduceat((once & c).astype(np.int64), rows)]
            names = ["word", "unit", "before", *(f"{p}{c}" for c in CLASSES for p in ("", "pair_"))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def beyond(count: str, share: float, both: Column) -> Column:
    """What is left of a class's count after the discount: its ``share`` of both classes' count, and chance."""
    return F.greatest(F.col(count) - share * both - CHANCE * F.sqrt(share * both + 0.5), F.lit(0.0))


def estimate(rows: DataFrame, scratch: Scratch) -> ToxicityModel:
    """Both models from rows of ``text`` and ``toxic``."""
    grouped = rows.mapInArrow(count_words, COUNTS).groupBy("word", "unit", "before")
    pairs = scratch.save(grouped.agg(*(F.sum(f"{p}{c}").alias(f"{p}{c}") for c in CLASSES for p in ("", "pair_"))), "pairs")
    # A unit counts by the different words before it, but only once for each text.
    counts = [F.least(F.sum(c), F.sum((F.col(f"pair_{c}") > 0).cast("int"))).alias(c) for c in CLASSES]
    units = scratch.save(pairs.groupBy("word", "unit").agg(*counts), "units")
    sizes = {r.word: (r.toxic, r.ordinary) for r in units.groupBy("word").agg(*(F.sum(c).alias(c) for c in CLASSES)).collect()}
    if not sizes or not all(sizes[True]):
        return ToxicityModel()
    levels, backoff, both = [], [], F.col("toxic") + F.col("ordinary")
    for word in (False, True):
        shares = [n / sum(sizes[word]) for n in sizes[word]]
        left = [beyond(c, share, both).alias(f"left_{c}") for c, share in zip(CLASSES, shares, strict=True)]
        own = units.filter(F.col("word") == word).select("unit", both.alias("both"), *left).filter("left_toxic + left_ordinary > 0")
        keys, n, *found = columns(own)
        levels.append(Level(keys, np.column_stack(found) / np.outer(n, shares)))
        backoff.append([1 - f.sum() / size for f, size in zip(found, sizes[word], strict=True)])
    # ``shares`` and ``sizes[True]`` are those of words from here on.
    seen = F.col("pair_toxic") + F.col("pair_ordinary")
    after = pairs.filter("word and before != 0")
    left = [beyond(f"pair_{c}", share, seen).alias(f"left_{c}") for c, share in zip(CLASSES, shares, strict=True)]
    own = after.select("unit", "before", *left).filter("left_toxic + left_ordinary > 0")
    contexts = after.groupBy("before").agg(*(F.sum(f"pair_{c}").alias(c) for c in CLASSES))
    shared = units.filter("word").select("unit", both.alias("both"))
    unit, before, toxic, ordinary, n, *sizes_before = columns(own.join(shared, "unit").join(contexts, "before").select(
        "unit", "before", "left_toxic", "left_ordinary", "both", *CLASSES
    ))
    before = before.astype(np.uint64)
    part = np.column_stack([toxic, ordinary]) / np.maximum(np.column_stack(sizes_before), 1) if len(unit) else np.zeros((0, 2))
    known, at = np.unique(before, return_inverse=True)
    kept = np.ones((len(known), 2))
    np.subtract.at(kept, at, part)
    return ToxicityModel(
        *levels, Level(pair(unit, before), part / (n / sum(sizes[True]))[:, None]), Level(known, kept, 1.0), np.array(backoff)
    )


def columns(rows: DataFrame) -> list[np.ndarray]:
    """Columns of a bounded table; hashes are unsigned."""
    table = rows.toArrow()
    arrays = [table.column(i).to_numpy() for i in range(table.num_columns)]
    return [a.view(np.uint64) if name in ("unit", "before") else a for a, name in zip(arrays, table.column_names, strict=True)]


def evidence(model: ToxicityModel, text: Column) -> Column:
    """Logarithm of the difference of a text's log-likelihoods per word, cut off below at that of ordinary texts."""
    known = SparkContext.getOrCreate().broadcast(model)

    @F.arrow_udf("double")
    def mean_difference(text: pa.Array) -> pa.Array:
        means = [np.zeros(0)]
        for start in range(0, len(text), 500):
            words, stems, before, at = words_and_stems(text.slice(start, 500))
            sums = np.concatenate(([0.0], np.cumsum(known.value.differences(words, stems, before))))
            means.append(np.diff(sums[at]) / np.maximum(np.diff(at), 1))
        return pa.array(np.concatenate(means))

    return F.log(F.greatest(mean_difference(text), F.lit(0.0)) + 0.001)


def probability_curve(points) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through counts of toxic rows by value, by Newton's method."""
    x, bad, n = (points[c].to_numpy(float) for c in ("x", "toxic", "n"))
    if not 0 < bad.sum() < n.sum():
        return 0.0, float(np.log((bad.sum() + 0.5) / (n.sum() - bad.sum() + 0.5)))
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (bad - n * p) - 0.01 * weights
        weights += np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])
