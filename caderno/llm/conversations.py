"""Repair of damaged conversations at the least cost.

A sound conversation alternates between user and assistant, after at most one system turn.
Each turn can be kept, given another role or deleted, and empty turns can be inserted. The
cheapest edits are found as the lightest derivation of a weighted hypergraph: an item is a
stretch of turns together with the roles that stand before and after it, and two items in a
row make a larger one. An agenda hands out items by cost and, of equal ones, by the letters
of their edits, so that the first derivation of an item is its best. Long conversations are
cut in stretches, which separate tasks solve and which are then joined by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caderno.llm.scratch import Scratch

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Initials of the roles that may follow each; a conversation starts after "" and ends after "" or "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
TOGETHER = 64
TURNS_AT_ONCE = 500

#: Cheapest edits of a stretch: role before it -> role after it -> (cost, letters of the edits).
Edits = dict[str, dict[str, tuple[int, str]]]
FAULTS = ("blank", "duplicate", "truncated")
LETTERS = T.StructType().add("before", "string").add("after", "string").add("cost", "long").add("letters", "string")
SEGMENT = T.StructType().add("part", "integer").add("place", "long").add("first", "string").add("last", "string")
for name in (*FAULTS, "illegal"):
    SEGMENT.add(name, "long")
SEGMENT.add("edits", T.ArrayType(LETTERS))
SEGMENT_ARROW = pa.struct([
    ("part", pa.int32()), ("place", pa.int64()), ("first", pa.string()), ("last", pa.string()),
    *((c, pa.int64()) for c in (*FAULTS, "illegal")),
    ("edits", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("letters", pa.string())]))),
])


@lru_cache(1 << 10)
def turn_edits(initial: str, fault: str) -> Edits:
    """What can be done with one turn after each role."""
    edits: Edits = {}
    for before, allowed in NEXT.items():
        edits[before] = {before: (DELETE, "D")}
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        edits[before] |= {r: (REROLE + extra, "R") for r in allowed if r in ROLES}
        if initial and initial in allowed:
            edits[before][initial] = (KEEP + extra, "K")
    return edits


def derive(stretches: list[Edits], before: str) -> Iterator[tuple[int, str, int, str]]:
    """Items from ``before`` over the first stretches, lightest first: (stretches, role after, cost, letters)."""
    agenda, done = [(0, "", 0, before)], set()
    while agenda:
        cost, letters, place, role = heappop(agenda)
        if (place, role) in done:
            continue
        done.add((place, role))
        yield place, role, cost, letters
        for new in NEXT[role]:
            if new in ROLES:
                heappush(agenda, (cost + INSERT, letters + "I", place, new))
        if place < len(stretches):
            for after, (more, added) in stretches[place][role].items():
                heappush(agenda, (cost + more, letters + added, place + 1, after))


def joined(stretches: list[Edits], starts: tuple[str, ...] = tuple(NEXT)) -> Edits:
    """Several stretches as one, with the cheapest edits from each of ``starts``."""
    while len(stretches) > TOGETHER:
        stretches = [joined(stretches[i : i + TOGETHER]) for i in range(0, len(stretches), TOGETHER)]
    return {
        before: {role: (cost, letters) for place, role, cost, letters in derive(stretches, before) if place == len(stretches)}
        for before in starts
    }


def cheapest(stretches: list[Edits]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a whole conversation sound."""
    if len(stretches) > TOGETHER:
        stretches = [joined(stretches, ("",))]
    return next(
        (cost, letters) for place, role, cost, letters in derive(stretches, "") if place == len(stretches) and role in ("", "a")
    )


@lru_cache(1 << 13)
def segment_edits(turns: tuple[tuple[str, str], ...], starts: tuple[str, ...]) -> list[dict]:
    """Edits of a run of turns (initial, fault) as a list of rows."""
    found = joined([turn_edits(*t) for t in turns], starts)
    return [
        {"before": before, "after": after, "cost": cost, "letters": letters}
        for before, ends in found.items() for after, (cost, letters) in ends.items()
    ]


def illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function from sorted turns to runs of one conversation, each with its counts and cheapest edits."""
    place = 0
    for whole in batches:
        for start in range(0, len(whole), TURNS_AT_ONCE):
            batch = whole.slice(start, TURNS_AT_ONCE)
            columns = [batch.column(c).to_pylist() for c in ("conv", "part", "initial", "fault")]
            firsts, segments, at = [], [], 0
            for _, turns in groupby(zip(*columns, strict=True), lambda t: t[0]):
                _, parts, initials, faults = zip(*turns, strict=True)
                # Only the first run can go on from an earlier one, after any role.
                edits = segment_edits(tuple(zip(initials, faults, strict=True)), ("",) if at else tuple(NEXT))
                counts = {f: faults.count(f) for f in FAULTS}
                counts["illegal"] = sum(map(illegal, initials, initials[1:]))
                segments.append({"part": parts[0], "place": place, "first": initials[0], "last": initials[-1], **counts, "edits": edits})
                firsts.append(at)
                at += len(parts)
                place += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv").take(pa.array(firsts, pa.int64())), pa.array(segments, SEGMENT_ARROW)], names=["conv", "segment"]
            )


def join_segments(segments: pa.Array) -> pa.Array:
    """Counts and cheapest edits of each conversation from its segments in order."""
    rows = []
    for parts in segments.to_pylist():
        row = {c: sum(p[c] for p in parts) for c in (*FAULTS, "illegal")}
        row["illegal"] += sum(illegal(a["last"], b["first"]) for a, b in zip(parts, parts[1:], strict=False))
        stretches: list[Edits] = []
        for p in parts:
            stretches.append({before: {} for before in NEXT})
            for e in p["edits"]:
                stretches[-1][e["before"]][e["after"]] = (e["cost"], e["letters"])
        row["cost"], row["audit"] = cheapest(stretches)
        rows.append(row)
    return pa.array(rows, pa.struct([(c, pa.int64()) for c in (*FAULTS, "illegal", "cost")] + [("audit", pa.string())]))


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function from sorted turns, each conversation's ``audit`` before them, to the repaired turns."""
    edits, at, last = "", 0, ""
    for batch in batches:
        turns = []
        for row, (role, text, audit) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("role", "text", "audit")), strict=True)):
            if audit is not None:
                edits, at, last = audit, 0, ""
            else:
                if edits[at] != "D":
                    turns.append((row, role if edits[at] == "K" else ROLES["a" if last == "u" else "u"], text))
                    last = turns[-1][1][:1]
                at += 1
            while edits[at : at + 1] == "I":
                last = "a" if last == "u" else "u"
                turns.append((row, ROLES[last], ""))
                at += 1
        source, roles, texts = zip(*turns, strict=True) if turns else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(source, pa.int64())), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
            names=[batch.schema.names[0], "role", "text"],
        )


def ordered(turns: DataFrame, id: str) -> DataFrame:
    """Turns with nulls filled by one space, the key of their conversation and their order in it."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.struct(F.col(id).alias("id")).alias("conv"), "turn", *filled)
    return rows.withColumn("order", F.struct(F.col("turn").isNotNull(), "turn", "role", F.xxhash64("text")))


def plan_repairs(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (``id``, ``turn``, ``role``, ``text``).

    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault; a duplicate repeats
      role and text of an earlier turn, a truncated one does not end with ``.``, ``!`` or ``?``
    - ``illegal``: neighbours whose roles may not follow each other
    - ``cost``, ``audit``: the cheapest edits in order: Keep, Rerole, Delete, Insert

    Blank and duplicate turns must go. Null roles and texts count as one space. Turns without
    a number come first, and those of one number are ordered by role and by a hash of the text.
    Turns without ``id`` make up one conversation.
    """
    scratch = Scratch(turns.sparkSession)
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    marks = ordered(turns, id).select(
        "conv", "order", F.xxhash64("role", "text").alias("said"), F.left("role", F.lit(1)).alias("initial"),
        F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
    )
    # Equal turns of one number are one row here, with their count.
    marks = marks.groupBy("conv", "said", "order", "initial", "fault").agg(F.count(F.lit(1)).alias("copies"))
    first = marks.groupBy("conv", "said").agg(F.min("order").alias("first"))
    again = (F.col("fault") != "blank") & ((F.col("order") > F.col("first")) | (F.col("copy") > 1))
    marks = marks.join(first, ["conv", "said"]).select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    ).select("conv", "order", "copy", "initial", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault"))
    sorted_marks = scratch.save(marks, "marks").repartitionByRange("conv", "order").sortWithinPartitions("conv", "order", "copy")
    parts = sorted_marks.select("conv", F.spark_partition_id().alias("part"), "initial", "fault")
    schema = T.StructType([marks.schema["conv"], T.StructField("segment", SEGMENT)])
    join = F.arrow_udf(join_segments, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    segments = parts.mapInArrow(cut_segments, schema).groupBy("conv").agg(F.array_sort(F.collect_list("segment")).alias("segments"))
    return segments.select("conv", join("segments").alias("plan")).select(F.col("conv.id").alias(id), "plan.*")


def repaired_turns(turns: DataFrame, plans: DataFrame, id: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id``, ``role`` and ``text`` of each remaining or new turn.

    ``plans`` holds each conversation's ``audit`` from :func:`plan_repairs`. The rows of a
    conversation stay together and in order. They pass through one task, a batch at a time.
    """
    rows = ordered(turns, id).select("conv", "order", "role", "text", F.lit(None).cast("string").alias("audit"))
    heads = plans.select(
        F.struct(F.col(id).alias("id")).alias("conv"), F.lit(None).cast(rows.schema["order"].dataType).alias("order"),
        *(F.lit(None).cast("string").alias(c) for c in ("role", "text")), "audit",
    )
    schema = T.StructType([turns.schema[id]]).add("role", "string").add("text", "string")
    together = heads.unionByName(rows).repartition("conv").sortWithinPartitions("conv", "order")
    return together.select(F.col("conv.id").alias(id), "role", "text", "audit").mapInArrow(apply_edits, schema)
