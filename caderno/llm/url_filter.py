"""URL rules by exact set membership in cascades of Bloom filters.

A URL is looked up by its keys: each suffix of its host, joined with the starts of its
path. The first filter of a cascade holds the listed keys. The next one holds the first
one's false positives among all keys that the URLs have, the third the listed keys that
the second wrongly holds, and so on until no error is left. For these URLs, membership is
then exact, and takes a few bit tests in the row itself instead of a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.llm.scratch import Scratch, fresh, keep_columns

PROBES = 5
BITS_PER_KEY = 8
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class Bloom:
    """A Bloom filter as 64-bit words; ``level`` varies its hash functions."""

    words: list[int]
    level: int

    def positions(self, key: Column) -> list[Column]:
        n = len(self.words) * 64
        return [F.pmod(F.xxhash64(key, F.lit(self.level * PROBES + i)), F.lit(n)) for i in range(PROBES)]

    def has(self, key: Column) -> Column:
        words, found = F.lit(np.array(self.words, np.int64)), F.lit(True)
        for p in self.positions(key):
            word = F.get(words, F.shiftright(p, 6).cast("int"))
            found &= F.getbit(word, F.pmod(p, F.lit(64))) == 1
        return found


def bloom(keys: DataFrame, level: int) -> Bloom:
    """A filter that holds the column ``key``. About one byte for each key reaches the driver."""
    empty = Bloom([0] * max(1, -(-keys.count() * BITS_PER_KEY // 64)), level)
    bits = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("p"))
    words = bits.groupBy(F.shiftright("p", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(p, 64) as int))")).alias("bits")
    )
    for r in words.collect():
        empty.words[r.word] = r.bits
    return empty


def cascade(listed: DataFrame, others: DataFrame, scratch: Scratch, name: str) -> list[Bloom]:
    """Filters that tell the keys ``listed`` from ``others`` without error."""
    levels: list[Bloom] = []
    held, rest = listed, others
    while not held.isEmpty():
        levels.append(bloom(held, len(levels)))
        held, rest = scratch.save(rest.filter(levels[-1].has(F.col("key"))), f"{name}-{len(levels)}"), held
    return levels


def member(levels: list[Bloom], key: Column) -> Column:
    """Whether the cascade lists the key: the first filter that lacks it decides."""
    result = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        result = F.when(~levels[i].has(key), F.lit(i % 2 == 1)).otherwise(result)
    return result


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns with these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule holds for its
    host and all subdomains, for paths that start with its own; the longest rule wins, of
    equally long ones the last in order. A URL that no list has gets ``default``. The host
    is what follows the first ``://``, in lower case; a URL without one, or null, has an
    empty host and path. Repeated rules count once; a key with both verdicts is blocked.
    """
    content = F.coalesce(F.col(f"`{url}`").cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = fresh(pages, "host"), fresh(pages, "path")
    split = pages.withColumns({
        host: F.translate(F.regexp_extract(content, pattern, 1), LETTERS, LETTERS.lower()),
        path: F.regexp_extract(content, pattern, 2),
    })
    sizes = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    keys = url_keys(F.col(host), F.col(path), sizes)
    scratch = Scratch(pages.sparkSession)
    universe = scratch.save(split.select(F.explode(keys).alias("key")).distinct(), "keys")
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    lists = {}
    for verdict in ("allow", "block"):
        own = listed.filter(F.col("verdict") == verdict).select("key")
        lists[verdict] = cascade(own, universe.join(own, "key", "left_anti"), scratch, verdict)
    found = F.array_max(
        F.transform(
            F.filter(keys, lambda k: member(lists["allow"], k) | member(lists["block"], k)),
            lambda k: F.struct(F.length(k).alias("size"), k.alias("rule")),
        )
    )["rule"]
    rule = fresh(split, "rule")
    judged = split.withColumn(rule, found)
    verdict = F.when(F.col(rule).isNull(), F.lit(default)).when(member(lists["block"], F.col(rule)), "block")
    return judged.select(
        *keep_columns(pages, "host", "path", "rule", "verdict"),
        F.col(host).alias("host"), F.col(path).alias("path"), F.col(rule).alias("rule"),
        verdict.otherwise("allow").alias("verdict"),
    )


def url_keys(host: Column, path: Column, sizes: list[int]) -> Column:
    """All rules that could hold for a URL: suffixes of its host with the starts of its path of the given sizes."""
    names = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), ".")
    )
    starts = F.filter(F.array(*(F.lit(n) for n in sizes)).cast("array<int>"), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda n: F.concat(s, F.substr(path, F.lit(1), n)))))
