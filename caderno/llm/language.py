"""Language of whole texts by their words, and by ever shorter letter sequences for unseen ones.

A word that the model knows costs the negative logarithm of its share of each language's
words. Other words back off: they cost the mean of their sequences of ``LONGEST`` letters,
or of shorter ones if the model knows none of these. The cheapest language wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.llm.scratch import fresh, keep_columns

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST = 5
UNKNOWN = "und"
COUNTS = "lang string, size int, unit string, n long"


@dataclass
class LanguageModel:
    """Languages, and what each known word (size 0) or letter sequence costs in each of them."""

    languages: list[str]
    rows: list[dict[str, int]]
    costs: np.ndarray

    def find(self, word: str) -> list[int]:
        """Rows of ``costs`` that a word's cost is the mean of."""
        if (whole := self.rows[0].get(word)) is not None:
            return [whole]
        for size in range(LONGEST, 0, -1):
            known = self.rows[size]
            if found := [known[s] for s in sequences(word, size) if s in known]:
                return found
        return [len(self.costs) - 1]

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its probability."""
        split = [WORDS.findall((t or "").lower()) for t in texts]
        places = {w: i for i, w in enumerate({w for words in split for w in words})}
        if not places or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = [self.find(w) for w in places]
        sizes = np.array([len(f) for f in found])
        sums = np.add.reduceat(self.costs[[row for f in found for row in f]], np.cumsum(sizes) - sizes, axis=0)
        words = sums / sizes[:, None]
        total = np.array([words[[places[w] for w in ws]].sum(axis=0) for ws in split])
        odds = np.exp(total.min(axis=1, keepdims=True) - total)
        best = total.argmin(axis=1)
        names = [self.languages[b] if ws else UNKNOWN for b, ws in zip(best, split, strict=True)]
        return names, np.where([bool(ws) for ws in split], 1 / odds.sum(axis=1), 0.0)


def sequences(word: str, size: int) -> list[str]:
    """All runs of ``size`` letters of a word between its two borders."""
    word = f" {word} "
    return [word[i : i + size] for i in range(len(word) - size + 1)]


def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function from texts with ``lang`` to counts of their words and letter sequences."""
    for batch in batches:
        words: Counter[tuple[str, str]] = Counter()
        for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True):
            words.update((lang, w) for w in WORDS.findall((text or "").lower()))
        counts = Counter({(lang, 0, w): n for (lang, w), n in words.items()})
        for (lang, w), n in words.items():
            for size in range(1, LONGEST + 1):
                for s in sequences(w, size):
                    counts[lang, size, s] += n
        keys = [list(column) for column in zip(*counts, strict=True)] or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string()),
             pa.array(list(counts.values()), pa.int64())],
            names=["lang", "size", "unit", "n"],
        )


def train(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
    max_rows: int = 2_000, max_units: int = 300_000,
) -> LanguageModel:
    """Model of the languages that ``lang`` names; rows without one are skipped.

    It learns from about ``max_rows`` texts of each language, picked by a hash of their id,
    and keeps the ``max_units`` most frequent words and letter sequences. Other words count
    as unseen. That bounds what every task receives, whatever the size of ``docs``.
    """
    rows = docs.select(F.xxhash64(id).alias("pick"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST + 1)], np.zeros((1, 0)))
    parts = 1 << 30
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(parts * max_rows // n + 1, parts))))
    sample = rows.filter(F.pmod("pick", F.lit(parts)) < share[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(count_units, COUNTS).groupBy("lang", "size", "unit").agg(F.sum("n").alias("n"))
    by_unit = counts.groupBy("size", "unit").agg(
        F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    )
    columns = [F.coalesce(F.col("by_lang")[name], F.lit(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    top = by_unit.orderBy(F.desc("all"), "size", "unit").limit(max_units).select("size", "unit", *columns).toArrow()
    size = top.column("size").to_numpy()
    found = np.column_stack([top.column(f"n{i}").to_numpy() for i in range(len(languages))]).astype(float)
    known: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for row, (kind, unit) in enumerate(zip(size.tolist(), top.column("unit").to_pylist(), strict=True)):
        known[kind][unit] = row
    for kind in range(LONGEST + 1):
        found[size == kind] /= np.maximum(found[size == kind].sum(axis=0), 1)
    # What a language lacks costs a little more than the rarest that any has.
    rarest = found[found > 0].min(initial=1.0)
    costs = -np.log(np.where(found > 0, found, rarest / 3))
    return LanguageModel(languages, known, np.vstack([costs, np.full(len(languages), -np.log(rarest / 3))]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Null texts and those without letters are ``und`` with score 0, as is every text if the
    model has learnt no language. Ties go to the language with more training texts. Columns
    of ``docs`` with these names are replaced.
    """
    known = SparkContext.getOrCreate().broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores = [np.zeros(0)]
        for start in range(0, len(texts), 2_000):
            found, probability = known.value.classify(texts.slice(start, 2_000).to_pylist())
            names += found
            scores.append(probability)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores))], names=["lang_pred", "score"]
        )

    result = fresh(docs, "result")
    out = docs.withColumn(result, run(F.col(f"`{text}`").cast("string")))
    return out.select(*keep_columns(docs, "lang_pred", "score"), f"{result}.lang_pred", f"{result}.score")
