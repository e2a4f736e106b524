"""Groups of near-duplicate texts by SimHash fingerprints, compared around anchor points.

Fingerprints that differ in at most ``max_bits`` bits differ in at most one bit of some
part, when the 64 bits are cut in ``max_bits // 2 + 1`` parts. The same holds for some pair
of parts when they are cut in ``max_bits + 1``. Pairs are more, but longer, so that fewer
fingerprints share an anchor: they serve where fingerprints are very many. The anchors of a part are
the codewords of a perfect Hamming code on its first 15 bits, with any other bits: every
value lies within one bit (the covering radius) of an anchor. A fingerprint is filed at
its own anchor and looks for partners at all anchors within the covering radius plus one
bit, so no partner is missed and most fingerprints are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.llm.components import components
from caderno.llm.rolling import LOWER, text_buffer
from caderno.llm.scratch import Scratch

LETTERS = LOWER.tobytes()
CODE_BITS = 15
PAIRS_AT_ONCE = 1 << 20
MANY = 1 << 26


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4, many: int = MANY
) -> DataFrame:
    """Fingerprint and group of every row of ``docs``: columns ``id``, ``fingerprint``, ``component_id``.

    Two texts are linked when their fingerprints differ in at most ``max_bits`` (0 to 7)
    bits; ``component_id`` is the smallest id that links reach. Texts without words, null
    and empty ones among them, have fingerprint zero. Rows with a null id take part, but
    give no group its name.

    From ``many`` different fingerprints on, anchors lie on pairs of parts. This changes the
    work, not the groups.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    scratch = Scratch(docs.sparkSession)
    prints = docs.select(
        F.col(f"`{id}`").alias("id"), fingerprinter(words)(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).alias("print")
    )
    prints = scratch.save(prints, "prints")
    # Equal fingerprints are one node, however many texts share them.
    nodes = scratch.save(prints.groupBy("print").agg(F.min("id").alias("first")), "nodes")
    in_pairs = nodes.count() >= many
    filed = nodes.select("print").mapInArrow(file_at_anchors(max_bits, in_pairs), "anchor long, looks boolean, print long")
    links = filed.repartition("anchor").sortWithinPartitions("anchor", "looks").mapInArrow(
        linker(max_bits), "a long, b long"
    )
    roots = components(links, scratch).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("print", "component_id")
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(groups, "print").select(F.col("id").alias(id), fingerprint, "component_id")


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of the shingle hashes have it."""
    parts = text.translate(LETTERS).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = [e + i for i, e in enumerate(accumulate(map(len, parts)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprinter(words: int):
    @F.arrow_udf("long")
    def of(text: pa.Array) -> pa.Array:
        data, offsets = text_buffer(text)
        raw = memoryview(data.tobytes())
        ends = offsets.tolist()
        return pa.array([fingerprint(bytes(raw[a:b]), words) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())

    return of


def nearest_codewords(values: np.ndarray) -> np.ndarray:
    """The codeword at most one bit from each 15-bit value: the wrong bit's place is the sum of all set places."""
    wrong = np.zeros_like(values)
    for place in range(1, CODE_BITS + 1):
        wrong ^= np.where((values >> (place - 1)) & 1, place, 0)
    return np.where(wrong > 0, values ^ (1 << np.maximum(wrong - 1, 0)), values)


def parts(max_bits: int, in_pairs: bool) -> list[tuple[tuple[int, int], ...]]:
    """Parts of a fingerprint, each as one or two stretches of bits, of which near fingerprints share one but for a bit."""
    # An odd number of bits would need so many cuts that a pair is no longer than a single part.
    together = 2 if in_pairs and max_bits and max_bits % 2 == 0 else 1
    cuts = together * max_bits // 2 + 1
    edges = [64 * i // cuts for i in range(cuts + 1)]
    return list(combinations(zip(edges, edges[1:], strict=False), together))


def file_at_anchors(max_bits: int, in_pairs: bool = False):
    """Arrow function: a fingerprint's own anchor in each part, and the anchors where it looks for partners."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = nearest_codewords(np.arange(1 << CODE_BITS, dtype=np.int64))
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False)
            for part, chosen in enumerate(parts(max_bits, in_pairs)):
                # Codes beyond 40 bits of a single part would leave no room for its number.
                value, width = np.zeros(len(prints), np.int64), 0
                for low, high in chosen:
                    taken = min(high - low, 40 - width)
                    bits = (prints.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << taken) - 1)
                    value |= bits.astype(np.int64) << width
                    width += taken
                code, rest = value & ((1 << CODE_BITS) - 1), value >> CODE_BITS << CODE_BITS
                own = nearest[code] | rest
                near = [own]
                if max_bits:
                    near += [nearest[code ^ (1 << bit)] | rest for bit in range(CODE_BITS)]
                    near += [own ^ (1 << bit) for bit in range(CODE_BITS, width)]
                near = np.sort(np.stack(near, axis=1), axis=1)
                row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
                anchors = np.concatenate((own, near[row, column])) * 32 + part
                looks = np.repeat([False, True], [len(own), len(row)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(looks), pa.array(np.concatenate((prints, prints[row])))],
                    names=["anchor", "looks", "print"],
                )

    return file


def linker(max_bits: int):
    """Arrow function over fingerprints sorted by anchor: links that join what is near each other there.

    Only the fingerprints filed at the current anchor are held, and those that look there
    pass by in blocks. A near group of n fingerprints gives about n links, not n * n.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, filed, label = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys, looks, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            a, b = [], []
            edges = np.flatnonzero(np.diff(keys)) + 1
            for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(keys)], strict=True):
                if stop == start:
                    continue
                if keys[start] != anchor:
                    anchor, filed, label = keys[start], np.zeros(0, np.int64), np.zeros(0, np.int64)
                middle = start + int(np.searchsorted(looks[start:stop], True))
                if middle > start:
                    filed = np.concatenate((filed, prints[start:middle]))
                    label = np.arange(len(filed))
                if not len(filed) or middle == stop:
                    continue
                block = max(PAIRS_AT_ONCE // len(filed), 1)
                for at in range(middle, stop, block):
                    new = prints[at : min(at + block, stop)]
                    near = np.bitwise_count((new[:, None] ^ filed[None, :]).view(np.uint64)) <= max_bits
                    near &= new[:, None] != filed[None, :]
                    for row in np.flatnonzero(near.any(axis=1)):
                        groups = np.unique(label[near[row]])
                        a += [new[row]] * len(groups)
                        b += filed[groups].tolist()
                        if len(groups) > 1:
                            label[np.isin(label, groups)] = groups[0]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return link
