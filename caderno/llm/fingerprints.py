"""Document fingerprints by one-permutation MinHash.

All shingles of a text are hashed once. The top bits of a hash choose its bin, and each
bin keeps its smallest hash. An empty bin borrows from a filled one, which a hash of both
bins chooses (optimal densification). Of each bin the lowest ``BITS`` bits are stored, and
:func:`likeness` takes off what they agree on by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caderno.llm.shingles import shingle_hashes, words

BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """Fingerprint of a text: ``BINS`` numbers below 256. Texts without words have only zeros."""
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")
    low = lambda h: h.bitwiseAND((1 << BITS) - 1).cast("short")
    ordered = F.array_sort(shingle_hashes(words(text), shingle))
    least = F.transform(
        F.array(ordered),
        lambda hs: F.filter(hs, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hs, i - 1)))),
    )
    bins = F.transform(
        least, lambda hs: F.struct(hs.alias("least"), F.map_from_arrays(F.transform(hs, bin_of), F.transform(hs, low)).alias("by_bin"))
    )

    def borrowed(hs: Column, b: Column) -> Column:
        return F.array_min(F.transform(hs, lambda h: F.struct(F.xxhash64(b, bin_of(h)), low(h).alias("low"))))["low"]

    filled = F.transform(
        bins,
        lambda x: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda b: F.coalesce(x["by_bin"][b], borrowed(x["least"], b), F.lit(0).cast("short")),
        ),
    )
    return F.get(filled, 0)


def packed(print: Column) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.lower(F.array_join(F.transform(print, lambda b: F.lpad(F.hex(b), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / (1 << BITS)
    return F.greatest((equal - chance) / (1 - chance), F.lit(0.0))


def with_next(docs: DataFrame, id: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next id; after the last comes the first.

    Ids are cut into ranges, which are sorted side by side. The first row of a range also
    visits the range before it. Rows without an id come first; equal ids follow each other.
    """
    spark = docs.sparkSession
    number = F.col(id)
    if not isinstance(docs.schema[id].dataType, T.NumericType):
        # The first bytes of other ids, as a number of the same order.
        number = F.conv(F.rpad(F.hex(F.substring(number.cast("string").cast("binary"), 1, 7)), 14, "0"), 16, 10)
    key = F.coalesce(number.cast("long"), F.lit(-(1 << 63)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx(key, shares or [0.5], 100 * ranges)).first()[0] or []
    # Large ids are rounded in these, so each range starts at the smallest id that it really has.
    below = F.size(F.filter(F.array(*(F.lit(x) for x in cuts)).cast("array<long>"), lambda c: c <= key))
    firsts = sorted(r[1] for r in docs.groupBy(below).agg(F.min(key)).collect()) or [0]
    starts = F.array(*(F.lit(x).cast("long") for x in firsts))
    at = F.size(F.filter(starts, lambda s: s <= key)) - 1
    here = F.struct(at.alias("range"), F.lit(False).alias("visits"))
    before = F.struct(F.pmod(at - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("visits"))
    placed = docs.select(
        "*", F.inline(F.when(F.array_contains(starts, key), F.array(here, before)).otherwise(F.array(here)))
    )
    order = Window.partitionBy("range").orderBy("visits", F.col(id).asc_nulls_first(), F.xxhash64(*columns))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).filter("not visits").drop("range", "visits")


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, and see how it changes when the next document overwrites the second half.

    Returns ``id``, ``n_chars``, ``edited`` (the edited text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text
    and to the next document). A null text counts as empty.
    """
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id}`").alias("id"), content.alias("text"))
    paired = with_next(texts.withColumn("print", fingerprint(F.col("text"))), "id", ["text", "print"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    prints = paired.select("id", size.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    prints = prints.withColumn("edited_print", fingerprint(F.col("edited")))
    return prints.select(
        F.col("id").alias(id), "n_chars", "edited",
        packed(F.col("print")).alias("fingerprint"),
        packed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
