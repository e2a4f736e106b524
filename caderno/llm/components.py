"""Connected components of a large graph, as Spark joins on its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node that each node of ``links`` (a, b) can reach: columns ``node`` and ``root``.

    Alternates large-star and small-star steps: each hangs the neighbours of a node on the
    smallest of them, until every component is a star around its smallest node. Links stay
    as many or get fewer, and a round is written before the next one reads it.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, step = None, 0
    while True:
        edges = scratch.save(edges, f"edges-{step}")
        if step > 1:
            scratch.drop(f"edges-{step - 2}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        low = F.col("least").alias("b")
        hung = F.inline(F.array(F.struct("a", low), F.struct(F.col("b").alias("a"), low)))
        edges = large.join(least, "a").select(hung).filter("a > b").distinct()
