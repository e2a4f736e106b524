"""Quality scores from a logistic regression on hashed word n-grams.

Words, runs of signs and pairs of neighbours are hashed to ``BINS`` features, so the model
has one size for any vocabulary. Training follows the regularised leader (FTRL-proximal):
each feature has its own learning rate, and rare features stay at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.llm.rolling import RUNS, mix, text_buffer, word_hashes
from caderno.llm.scratch import keep_columns

BINS = 1 << 18
BIAS = BINS
SCALE = 20.0
PASSES = 4
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 0.05, 0.01


def train(labels: DataFrame, docs: DataFrame, label: str = "quality", max_rows: int = 20_000) -> np.ndarray:
    """Weights of the features and, last, the bias.

    ``labels`` has ``doc_id`` and the 0 or 1 ``label``; other rows are skipped. A model of
    fixed size gains little from more text, so it learns from ``max_rows`` labelled
    documents, picked by a hash of their id. They are few enough to send their ids to
    every task, and to be learnt one after the other in a single one.
    """
    picked = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    # A fixed order makes the result repeatable.
    ordered = sample.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    table, weights = ordered.mapInArrow(learn, "feature int, weight double").toArrow(), np.zeros(BINS + 1)
    weights[table.column("feature").to_numpy()] = table.column("weight").to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; null and empty texts get that of the bias alone.

    A column of ``docs`` called ``score`` is replaced.
    """
    known = SparkContext.getOrCreate().broadcast(weights)

    @F.arrow_udf("double")
    def of(text: pa.Array) -> pa.Array:
        found, at = features(text)
        sums = np.concatenate(([0.0], np.cumsum(known.value[found])))
        product = SCALE * np.diff(sums[at]) / np.maximum(np.diff(at), 1) + known.value[BIAS]
        return pa.array(1 / (1 + np.exp(-np.clip(product, -30, 30))))

    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return docs.select(*keep_columns(docs, "score"), of(content).alias("score"))


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts, two for each word, and the offsets of each text's features."""
    words, at = word_hashes(*text_buffer(text), kinds=RUNS)
    before = np.append(np.uint64(1), words[:-1])
    before[at[:-1][np.diff(at) > 0]] = 1
    both = np.stack((words, mix(words + before * np.uint64(3))), axis=1).ravel()
    return (both >> np.uint64(64 - 18)).astype(np.int64), at * 2


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function that fits one model to the rows of a partition and returns its non-zero weights."""
    rows = []
    for batch in batches:
        found, at = features(batch.column("text"))
        for i, y in enumerate(batch.column("label").to_pylist()):
            kinds, counts = np.unique(found[at[i] : at[i + 1]], return_counts=True)
            shares = np.append(SCALE * counts / max(counts.sum(), 1), 1.0)
            rows.append((np.append(kinds, BIAS).astype(np.int32), shares.astype(np.float32), y))
    gradients, squares = np.zeros(BINS + 1), np.zeros(BINS + 1)

    def weights(at):
        z = gradients[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    for _ in range(PASSES):
        for at, x, y in rows:
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            grown = squares[at] + g * g
            gradients[at] += g - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * w
            squares[at] = grown
    found = weights(slice(None))
    kept = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(kept.astype(np.int32)), pa.array(found[kept])], names=["feature", "weight"]
    )
