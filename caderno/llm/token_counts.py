"""Token counts of whole texts by a two-tier lookup in the tasks that read them.

A text is cut into pre-tokens, which a byte-level tokenizer encodes one by one. The first
tier is a table of frequent pre-tokens and their lengths in tokens, built once and
broadcast. What it misses goes to a cache in each Python worker, filled by the tokenizer.
Only short summaries of frequent pre-tokens are shuffled, never a text or its pre-tokens.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caderno.llm.scratch import keep_columns

#: The split pattern of byte-level tokenizers.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FREQUENT = 20_000
CACHED = 500_000


class Lengths:
    """Pre-tokens' lengths in tokens, remembered within one Python worker."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(file, encoding="utf-8") as f:
            rules = json.load(f)
        pre = rules["pre_tokenizer"]
        if pre["type"] != "ByteLevel" or not pre["use_regex"] or pre["add_prefix_space"] or rules["normalizer"]:
            raise ValueError(f"{file} holds another kind of tokenizer")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")
        self.cache: dict[str, int] = {}

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many special tokens stand between them."""
        parts = self.special.split(text)
        return [p for part in parts for p in PRE_TOKENS.findall(part)], len(parts) - 1

    def learn(self, pre_tokens: set[str]) -> None:
        """Encode pre-tokens that are not cached yet."""
        if len(self.cache) > CACHED:
            self.cache = {}
        new = [p for p in pre_tokens if p not in self.cache]
        for p, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.cache[p] = len(encoded)


@cache
def lengths(file: str) -> Lengths:
    """One cache for each Python worker."""
    return Lengths(file)


def frequent_lengths(docs: DataFrame, file: str, text: str = "text") -> dict[str, int]:
    """Lengths of about the ``FREQUENT`` most frequent pre-tokens of all texts.

    Every task counts its texts and reports as many pre-tokens at most; the sums decide.
    The table only saves time, so it does not matter that a task forgets rare ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                counts.update(lengths(file).pre_tokens(t or "")[0])
                if len(counts) > CACHED:
                    counts = Counter(dict(counts.most_common(CACHED // 2)))
        top = [(p, n) for p, n in counts.most_common(FREQUENT) if len(p) <= 64]
        names = ["pre_token", "n"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=names
        )

    counts = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "pre_token string, n long")
    top = counts.groupBy("pre_token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pre_token").limit(FREQUENT)
    table = Lengths(file)
    table.learn({r.pre_token for r in top.collect()})
    return table.cache


def count_tokens(docs: DataFrame, file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text.

    ``file`` is a byte-level vocabulary of the ``tokenizers`` library that every executor
    can open. No special tokens are added; those written in a text count as one token. A
    null text has none. A column of ``docs`` called ``n_tokens`` is replaced.
    """
    table = SparkContext.getOrCreate().broadcast(frequent_lengths(docs, file, text))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        frequent, rare, out = table.value, lengths(file), []
        for start in range(0, len(texts), 500):
            split = [rare.pre_tokens(t) for t in texts.slice(start, 500).to_pylist()]
            rare.learn({p for pre_tokens, _ in split for p in pre_tokens if p not in frequent})
            known = rare.cache
            out += [n + sum([frequent.get(p) or known[p] for p in pre_tokens]) for pre_tokens, n in split]
        return pa.array(out, pa.int64())

    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return docs.select(*keep_columns(docs, "n_tokens"), count(content).alias("n_tokens"))
