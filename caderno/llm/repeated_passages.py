"""Removal of long passages that occur more than once anywhere in a corpus.

The method is distributed prefix doubling: occurrences are ranked by ever longer
strings, and each round keeps only those that are neither unique nor longer than the
threshold. Two changes make it fit for large corpora:

* Ranks are 64-bit hashes of the ranked strings, refined as pairs (rank of the shorter
  string, hash of the longer one), so no global sort numbers them.
* The first round ranks a sample of positions. In each window of ``min_bytes`` bytes the
  position whose ``CORE`` bytes have the smallest hash is its anchor. Equal windows have
  equal anchors, so every repeated window shows up as a repeated anchor, while only about
  one position in seventy is shuffled.

An anchor stands for a run of windows. Each round compares a string that all windows of
the run share (unique: none of them repeats) and the string that they span together
(repeated: all of them repeat). Runs that are neither are cut into shorter runs, whose
shared string is longer, until single windows of ``min_bytes`` bytes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caderno.llm.rolling import RangeHasher, mix, text_buffer
from caderno.llm.scratch import Scratch, fresh, keep_columns

CORE = 40
BLOCK = 1 << 17
POSITION = np.uint64((1 << 18) - 1)
NARROWER = 6

ANCHORS = "key long, span long, inner long, outer long"
RUNS = "key long, item long, span long, open boolean, inner long, outer long"


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", min_bytes: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Cut every byte that lies in a ``min_bytes``-byte string which also starts elsewhere.

    Texts are compared as UTF-8 bytes, within and across documents; a string never spans
    two documents. Strings are judged on the input, so every occurrence goes, the first too.
    Returns the columns of ``docs`` and ``kept`` (binary, the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs); input columns of these names are
    replaced. A null text counts as empty, texts under ``min_bytes`` are kept whole, and
    repeated rows are copies of each other. ``min_bytes`` can be 48 to 255.

    A removed run can begin or end inside a character. With ``whole_characters`` it takes
    all bytes of such a character along, so that what remains is valid UTF-8 again.
    """
    if not 48 <= min_bytes <= 255:
        raise ValueError("min_bytes must be between 48 and 255")
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    # Rows are told apart by their content, which stays the same when a lost task runs again.
    simple = [f"`{f.name}`" for f in docs.schema.fields if isinstance(f.dataType, T.AtomicType)]
    row_key = F.xxhash64(content, *simple)
    spans = repeated_spans(docs.select(row_key.alias("key"), content.alias("text")), min_bytes)

    key, found, cut = fresh(docs, "key"), fresh(docs, "spans"), fresh(docs, "cut")
    joined = docs.withColumn(key, row_key).join(spans.toDF(key, found), key, "left")
    out = joined.withColumn(cut, cutter(min_bytes, whole_characters)(content, F.col(found)))
    left = F.octet_length(f"{cut}.kept")
    return out.select(
        *keep_columns(docs, "kept", "n_bytes", "n_removed", "n_spans"),
        F.col(f"{cut}.kept").alias("kept"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        (F.octet_length(content) - left).cast("long").alias("n_removed"),
        F.col(f"{cut}.n_spans").alias("n_spans"),
    )


def repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated windows of ``texts`` (key, text): one row per key with its packed window runs."""
    scratch = Scratch(texts.sparkSession)
    # Read twice; finding them takes far longer than writing them.
    anchors = scratch.save(texts.mapInArrow(anchor_finder(min_bytes), ANCHORS), "anchors")
    repeated = anchors.groupBy("inner").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("inner")
    # Read back from a table, so that Spark can split a passage that very many texts share among tasks:
    # it does not do so for a side that is still being grouped.
    repeated = scratch.save(repeated, "repeated")
    first = anchors.join(repeated, "inner").select(
        "key", F.col("span").alias("item"), "span", F.lit(True).alias("open"), "inner", "outer"
    )
    runs = scratch.save(first, "runs-0")
    scratch.drop("anchors", "repeated")
    ranks = [scratch.save(rank(runs), "ranks-0")]
    wanted = by_text(undecided(ranks[0]))
    items = scratch.save(
        texts.join(wanted, "key").select("key", F.inline("items"), "text").select(
            "key", "item", "parts", surroundings(F.col("text"), F.col("item"), min_bytes).alias("around")
        ),
        "items",
    )
    scratch.drop("runs-0")
    width = min_bytes - CORE + 1
    while width > 1:
        width = -(-width // NARROWER)
        runs = scratch.save(items.mapInArrow(run_splitter(width, min_bytes), RUNS), f"runs-{width}")
        ranks.append(scratch.save(rank(runs), f"ranks-{width}"))
        scratch.drop(f"runs-{width}")
        items = items.drop("parts").join(undecided(ranks[-1]), ["key", "item"])
    spans = ranks[0].filter("done").select("key", "span")
    for more in ranks[1:]:
        spans = spans.unionByName(more.filter("done").select("key", "span"))
    return spans.groupBy("key").agg(F.collect_set("span").alias("spans"))


def undecided(ranks: DataFrame) -> DataFrame:
    """Per anchor, the runs that need longer strings."""
    runs = F.collect_set(F.struct("span", "open")).alias("parts")
    return ranks.filter("not done").groupBy("key", "item").agg(runs)


def by_text(parts: DataFrame) -> DataFrame:
    """The anchors of each text in one row."""
    return parts.groupBy("key").agg(F.collect_list(F.struct("item", "parts")).alias("items"))


def rank(runs: DataFrame) -> DataFrame:
    """Decide window runs by how often their shared and their spanned string occur.

    ``done`` runs repeat whole. Runs left over need longer strings; beside them stays one
    run of each repeated class with the same shared string, no longer ``open``, so that
    the next round still finds what it has in common with them. Runs whose shared string
    is unique are dropped.
    """
    classes = runs.groupBy("inner", "outer").agg(
        F.count(F.lit(1)).alias("copies"), F.max("open").alias("asked"), F.min(F.struct("key", "span")).alias("one")
    )
    strings = classes.groupBy("inner").agg(
        F.sum("copies").alias("n"), F.max(F.expr("asked and copies = 1")).alias("unsure")
    )
    ranked = classes.join(strings.filter("n > 1"), "inner").filter("asked or unsure")
    decided = runs.join(ranked, ["inner", "outer"]).withColumn("stays", F.expr("one = struct(key, span) and unsure"))
    kinds = F.expr(
        "filter(array(struct(true as done, open as wanted, true as open),"
        " struct(false as done, stays as wanted, false as open)), x -> x.wanted)"
    )
    settled = decided.filter("copies > 1").select("key", "item", "span", F.inline(kinds)).drop("wanted")
    more = decided.filter("copies = 1 and unsure").select("key", "item", "span", F.lit(False).alias("done"), "open")
    return settled.unionByName(more)


def anchor_finder(min_bytes: int):
    """Arrow function from texts to their anchors: one row per anchor with its run of windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher(BLOCK + min_bytes)
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(batch.column("text"))
            for at, high, low, inner, outer in anchors_of(data, offsets, hasher, min_bytes):
                row = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (
                        keys[row], pack(at - offsets[row], high, low), inner.view(np.int64), outer.view(np.int64)
                    )],
                    names=["key", "span", "inner", "outer"],
                )

    return find


def anchors_of(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher, min_bytes: int):
    """Anchors of a buffer of texts, block by block: position, farthest and nearest window start, two hashes."""
    at_block, cores = 0, min_bytes - CORE + 1
    while at_block + min_bytes <= len(data):
        block = data[at_block : at_block + BLOCK + min_bytes]
        hasher.load(block)
        hashes = mix(hasher.every(CORE))
        # The smallest hash of each window; positions in the low bits settle ties for the first.
        least = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= cores:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < cores:
            least = np.minimum(least[: width - cores], least[cores - width :])
        anchor = (least & POSITION).astype(np.int64)
        # The last run may go on in the next block, which starts with it.
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        ends = at_block + len(block) >= len(data)
        stop = len(anchor) if ends else new[-1]
        inside = within_one_text(offsets - at_block, stop, min_bytes)
        if len(inside):
            first = np.flatnonzero(np.diff(anchor[inside], prepend=-1))
            far, near = inside[first], inside[np.append(first[1:], len(inside)) - 1]
            at = anchor[far]
            shape = ((at - far) * 256 + (at - near)).astype(np.uint64)
            yield at_block + at, at - far, at - near, hashes[at], mix(hasher.ranges(far, near + min_bytes) + shape)
        if ends:
            return
        at_block += stop


def within_one_text(offsets: np.ndarray, stop: int, min_bytes: int) -> np.ndarray:
    """Starts below ``stop`` of windows that do not cross from one text into the next."""
    edges = offsets[np.searchsorted(offsets, 1) : np.searchsorted(offsets, stop + min_bytes)]
    crossing = np.zeros(stop + 1, np.int64)
    np.add.at(crossing, np.clip(edges - min_bytes + 1, 0, stop), 1)
    np.add.at(crossing, np.minimum(edges, stop), -1)
    return np.flatnonzero(np.cumsum(crossing[:-1]) == 0)


def pack(at: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One number for an anchor and its windows, which start ``low`` to ``high`` bytes before it."""
    return (at << 16) | (high << 8) | low


def unpack(span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return span >> 16, (span >> 8) & 255, span & 255


def surroundings(text: Column, span: Column, min_bytes: int) -> Column:
    """The bytes of ``text`` that an anchor's windows cover."""
    at, high, low = F.shiftright(span, 16), F.shiftright(span, 8).bitwiseAND(255), span.bitwiseAND(255)
    return F.substring(text.cast("binary"), (at - high + 1).cast("int"), (high - low + min_bytes).cast("int"))


def run_splitter(width: int, min_bytes: int):
    """Arrow function that cuts runs at multiples of ``width`` and hashes what each part shares and spans."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 4000):
                batch = whole.slice(start, 4000)
                data, offsets = text_buffer(batch.column("around").cast(pa.large_binary()).view(pa.large_string()))
                hasher = RangeHasher(len(data))
                hasher.load(data)
                parts = batch.column("parts")
                counts = parts.value_lengths().to_numpy(zero_copy_only=False)
                structs = parts.flatten()
                at, high, low = unpack(structs.field("span").to_numpy(zero_copy_only=False))
                row, part = np.repeat(np.arange(len(batch)), counts), np.arange(len(at))
                pieces = high // width - low // width + 1
                part = np.repeat(part, pieces)
                nth = low[part] // width + np.arange(len(part)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                row, at = row[part], at[part]
                low, high = np.maximum(low[part], nth * width), np.minimum(high[part], nth * width + width - 1)
                items = batch.column("item").to_numpy(zero_copy_only=False)
                # Where the anchor lies in the buffer.
                anchor = offsets[row] + unpack(items)[1][row]
                nearest = np.minimum(nth * width + width - 1, min_bytes - CORE)
                inner = hasher.ranges(anchor - nth * width, anchor - nearest + min_bytes)
                outer = hasher.ranges(anchor - high, anchor - low + min_bytes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(row)),
                        pa.array(items[row]),
                        pa.array(pack(at, high, low)),
                        structs.field("open").take(pa.array(part)),
                        pa.array(mix(inner + nth.astype(np.uint64)).view(np.int64)),
                        pa.array(mix(outer + (high * 256 + low).astype(np.uint64)).view(np.int64)),
                    ],
                    names=["key", "item", "span", "open", "inner", "outer"],
                )

    return split


def cutter(min_bytes: int, whole_characters: bool = False):
    """Column function: a text without the bytes (or characters) that its packed runs cover, and the number of gaps."""
    kind = pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())])

    @F.arrow_udf("kept binary, n_spans long")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_buffer(text)
        kept, gaps = [], []
        for i, runs in enumerate(spans):
            content = data[offsets[i] : offsets[i + 1]]
            if runs.is_valid:
                at, high, low = unpack(runs.values.to_numpy(zero_copy_only=False))
                depth = np.zeros(len(content) + 1, np.int64)
                np.add.at(depth, at - high, 1)
                np.add.at(depth, at - low + min_bytes, -1)
                covered = np.cumsum(depth[:-1]) > 0
                if whole_characters and len(content):
                    starts = np.flatnonzero((content & 0xC0) != 0x80)
                    starts = starts if len(starts) and starts[0] == 0 else np.append(0, starts)
                    covered = np.repeat(np.logical_or.reduceat(covered, starts), np.diff(starts, append=len(content)))
                gaps.append(int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1)))
                content = content[~covered]
            else:
                gaps.append(0)
            kept.append(content.tobytes())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(gaps, pa.int64())], fields=list(kind))

    return cut
