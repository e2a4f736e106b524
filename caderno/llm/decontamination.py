"""Finds benchmark items that texts contain, whole or nearly so.

Texts are compared with items in windows of the item's own size. A window is looked at only
if it has enough word shingles of the item, in any order, to be similar. Its SimHash is then
matched with the item's through an index of Hamming blocks: fingerprints within ``RADIUS``
bits agree in at least one of ``RADIUS + 1`` blocks. What passes is verified by the exact
similarity of the weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.llm.scratch import Scratch
from caderno.llm.shingles import shingle_hashes, words

SHINGLE = 5
#: Windows with a similarity of 0.8 differ in 10 bits on average, and in over 24 about once in a million.
RADIUS = 24


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """Items found in documents: ``id``, ``item_id``, ``first_word`` and ``similarity`` of the best window.

    Case and punctuation do not count. An item of fewer than five words is a single shingle,
    which only a text of the same words has. Null and empty texts and items match nothing.
    Equal rows are reported once; rows that share an id, or have none, once for each text.
    """
    scratch = Scratch(docs.sparkSession)
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(content).alias("key"), content.alias("text"))
    items = benchmark.select("item_id", shingle_hashes(words(F.col("text")), SHINGLE).alias("shingles"))
    items = scratch.save(items.filter(F.size("shingles") > 0).withColumn("print", simhash(F.col("shingles"))), "items")
    windows = scratch.save(shared_windows(texts, items, scratch, similarity), "windows")
    # Copies of a text have the same windows, which are cut once.
    starts = windows.groupBy("key").agg(F.collect_list(F.struct("item_id", "size", "start")).alias("starts"))
    found = texts.select("key", "text").join(starts, "key").dropDuplicates(["key"])
    found = found.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    cut = found.select("key", "starts", shingle_hashes(words(F.col("text")), SHINGLE).alias("all")).select(
        "key", "all", F.inline("starts")
    ).select("key", "item_id", "start", F.slice("all", F.col("start") + 1, "size").alias("window"))
    cut = scratch.save(cut.withColumn("window_print", simhash(F.col("window"))), "prints")
    indexed = lambda rows, print, *columns: rows.select(*columns, print, F.posexplode(blocks(F.col(print))).alias("block", "value"))
    near = (
        indexed(cut, "window_print", "key", "item_id", "start")
        .join(indexed(items, "print", "item_id"), ["item_id", "block", "value"])
        .filter(F.bit_count(F.col("window_print").bitwiseXOR(F.col("print"))) <= RADIUS)
        .select("key", "item_id", "start").distinct()
    )
    similar = cut.join(near, ["key", "item_id", "start"]).join(items, "item_id").select(
        "key", "item_id", "start", lines_up(F.col("window"), F.col("shingles")).alias("lines_up"),
        weighted_similarity(F.col("window"), F.col("shingles")).alias("similarity"),
    ).filter(F.col("similarity") >= similarity)
    # Next to a window that lines up with the item, others can be more similar only by leaving out changed words.
    best = F.max_by(F.struct("start", "similarity"), F.struct("lines_up", "similarity", -F.col("start")))
    result = similar.groupBy("key", "item_id").agg(best.alias("best"))
    return texts.select("id", "key").distinct().join(result, "key").select(
        F.col("id").alias(id), "item_id", F.col("best.start").alias("first_word"), "best.similarity"
    )


def shared_windows(texts: DataFrame, items: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """Windows (key, item_id, size, start) that have enough shingles of an item to reach ``similarity`` with it.

    Of ``size`` shingles a whole window must share ``2 * similarity / (1 + similarity)``. One
    that the text's end cuts short has fewer others, and needs ``similarity`` alone.
    """
    places = scratch.save(items.select("item_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).distinct(), "places")
    shingles = texts.select("key", shingle_hashes(words(F.col("text")), SHINGLE).alias("all"))
    hits = shingles.select("key", F.size("all").alias("length"), F.posexplode("all").alias("at", "shingle")).join(places, "shingle")
    shared = hits.groupBy("key", "item_id", "size", "length").agg(F.array_sort(F.collect_set("at")).alias("at"))
    size, last = F.col("size"), F.col("length") - F.col("size")

    def spans(share: float, low: Column, high: Column) -> Column:
        """Runs of starts from ``low`` to ``high`` whose windows hold that share of hits, the first of them at ``a``."""
        needed = F.greatest(F.ceil(size * share - 1e-9).cast("int"), F.lit(1))
        end = lambda i: F.get("at", i + needed - 1)
        runs = F.transform("at", lambda a, i: F.struct(
            F.when(end(i).isNotNull(), F.greatest(end(i) - size + 1, low)).alias("low"), F.least(a, high).alias("high")
        ))
        return F.filter(runs, lambda x: x["low"] <= x["high"])

    ranges = F.concat(
        spans(2 * similarity / (1 + similarity), F.lit(0), last), spans(similarity, F.greatest(last + 1, F.lit(0)), F.col("length"))
    )
    found = shared.select("key", "item_id", "size", F.inline(ranges))
    return found.select("key", "item_id", "size", F.explode(F.sequence("low", "high")).alias("start")).distinct()


def simhash(shingles: Column) -> Column:
    """64-bit SimHash: a bit is set if more than half of the shingles have it."""
    bit = lambda b: F.when(
        2 * F.size(F.filter(shingles, lambda h: F.getbit(h, b) == 1)) > F.size(shingles),
        F.call_function("shiftleft", F.lit(1).cast("long"), b),
    ).otherwise(F.lit(0).cast("long"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda print, b: print.bitwiseOR(bit(b))
    )


def blocks(print: Column) -> Column:
    """The fingerprint cut in ``RADIUS + 1`` blocks."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(
        F.shiftrightunsigned(print, low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(edges, edges[1:], strict=False)
    ))


def lines_up(a: Column, b: Column) -> Column:
    """Whether two lists have the same value at some place."""
    return F.exists(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: same)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists that counts repeats."""
    count = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    both = F.aggregate(
        F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x))
    )
    return both / (F.size(a) + F.size(b) - both)
