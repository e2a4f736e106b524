"""Licence notices in texts: fixed phrases, and lines or passages that contain most of a notice's words.

Notices are often wrapped, so besides single lines every passage about as long as the
notice is compared, across line breaks. Both are found by an exact set-similarity join. Tokens are put in the order of their
frequency in all texts, rarest first. A line can only reach the threshold if it has one of
a notice's first tokens (prefix), enough tokens (length), and enough of them left behind
the first common one (position). A passage must have one of the first tokens as well, so
only the words around these are looked at. The few that pass are compared in full.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.llm.scratch import fresh, keep_columns

#: Phrases whose words stand next to each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wordings of licence notices, and their labels.
NOTICES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2.0",
}
CONTAINMENT = 0.9
#: Letters and digits of words: ASCII ones, and everything beyond ASCII.
WORD = r"[0-9A-Za-z[^\x00-\x7F]]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokens(text: Column) -> Column:
    """Words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(f"({WORD}+)"))


def find_licenses(docs: DataFrame, text: str = "text", notices: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with the licences that each whole text names.

    Adds ``n_words``; ``n_base``, the places of the fixed phrases, and ``first_word`` and
    ``last_word``, where the first and last of them start (null without any);
    ``base_labels`` of the phrases and ``labels`` of phrases and notices, sorted and joined
    by commas; and ``score``, the largest share of a notice's words in one line or passage, or 0 where
    none reaches ``CONTAINMENT``. Null counts as empty; input columns of these names are replaced.
    """
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(F.xxhash64(content).alias("key"), content.alias("text"))
    found = notice_matches(texts, notices or NOTICES)
    key, base, more, best = (fresh(docs, c) for c in ("key", "base", "more", "best"))
    joined = docs.withColumns({key: F.xxhash64(content), base: phrase_places(content)}).withColumn(
        "n_words", F.regexp_count(content, F.lit(f"{WORD}+")).cast("long")
    ).join(found.toDF(key, more, best), key, "left")
    at, labels = F.col(f"{base}.at"), F.array_distinct(F.col(f"{base}.label"))
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return joined.select(
        *keep_columns(docs, *names),
        "n_words",
        F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce(more, F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"),
    )


def phrase_places(text: Column) -> Column:
    """Places of the fixed phrases: an array of word number ``at`` and ``label``."""
    gap = rf"(?:(?!{WORD})[\s\S])+"
    any_phrase = "|".join(p.replace(" ", gap) for p in PHRASES)

    def labels_at(ws: Column, i: Column) -> list[Column]:
        places = []
        for phrase, label in PHRASES.items():
            same = F.lit(True)
            for k, word in enumerate(phrase.split()):
                same &= F.get(ws, i + k).eqNullSafe(F.lit(word))
            places.append(F.when(same, F.struct(i.alias("at"), F.lit(label).alias("label"))))
        return places

    firsts = [p.split()[0] for p in PHRASES]
    places = F.transform(
        F.array(tokens(text)),
        lambda ws: F.array_compact(F.flatten(F.transform(
            F.filter(F.transform(ws, lambda w, i: F.when(w.isin(firsts), i)), lambda i: i.isNotNull()),
            lambda i: F.array(*labels_at(ws, i)),
        ))),
    )
    # Most texts have no phrase at all, which one pattern tells.
    return F.when(text.rlike(f"(?i)(?<!{WORD})(?:{any_phrase})(?!{WORD})"), F.get(places, 0)).otherwise(
        F.array().cast("array<struct<at:int,label:string>>")
    )


def notice_matches(texts: DataFrame, notices: dict[str, str]) -> DataFrame:
    """Per text ``key``, the labels of notices that one of its lines or passages contains, and the best containment."""
    spark = texts.sparkSession
    wordings = spark.createDataFrame(list(notices.items()), "notice string, label string")
    # A passage may have as many other words as a notice may lack.
    wordings = [(sorted(set(r.words)), ceil(len(r.words) / CONTAINMENT - 1e-9), r.label) for r in wordings.select(tokens(F.col("notice")).alias("words"), "label").collect()]
    vocabulary = sorted({w for words, _, _ in wordings for w in words})
    seen = texts.select(F.explode(tokens(F.col("text"))).alias("word")).filter(F.col("word").isin(vocabulary))
    counts = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for words, length, label in wordings:
        words = sorted(words, key=order.index)
        needed = ceil(CONTAINMENT * len(words) - 1e-9)
        rows += [(w, i, words, needed, length, label) for i, w in enumerate(words[: len(words) - needed + 1])]
    prefixes = spark.createDataFrame(rows, "word string, place int, words array<string>, needed int, length int, label string")
    rare = sorted({r[0] for r in rows})
    tried_texts = texts.filter(F.col("text").rlike(rf"(?i)(?<!{WORD})(?:{'|'.join(rare)})(?!{WORD})"))
    lines = tried_texts.select("key", F.explode(F.split("text", "\n")).alias("line"))
    # A line's tokens that occur in notices, in the common order.
    known = lines.select("key", F.array_intersect(F.array(*map(F.lit, order)), tokens(F.col("line"))).alias("line"))
    tried = known.filter(F.size("line") >= min(r[3] for r in rows)).select(
        "key", "line", F.posexplode("line").alias("at", "word")
    )
    left = F.least(F.size("words") - F.col("place"), F.size("line") - F.col("at"))
    pairs = tried.join(F.broadcast(prefixes), "word").filter((F.size("line") >= F.col("needed")) & (left + F.col("place") >= F.col("needed")))
    common = F.size(F.array_intersect("words", "line"))
    in_lines = pairs.filter(common >= F.col("needed")).select("key", "label", (common / F.size("words")).alias("share"))
    matches = in_lines.unionByName(passage_matches(tried_texts, prefixes, rare, max(r[4] for r in rows)))
    return matches.groupBy("key").agg(F.collect_set("label").alias("labels"), F.max("share").alias("share"))


def passage_matches(texts: DataFrame, prefixes: DataFrame, rare: list[str], longest: int) -> DataFrame:
    """Notices in passages of their ``length``, line breaks or not: text ``key``, ``label`` and ``share`` of the words."""

    def around(ws: Column, i: Column) -> Column:
        first = F.greatest(i - (longest - 1), F.lit(0))
        return F.struct(
            F.get(ws, i).alias("word"), (i - first).alias("at"), F.slice(ws, first + 1, i - first + longest).alias("around")
        )

    # The one-element array gives the words a name, so that they are not split again for every place.
    places = F.transform(F.array(tokens(F.col("text"))), lambda ws: F.transform(
        F.filter(F.transform(ws, lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull()), lambda i: around(ws, i)
    ))
    near = texts.select("key", F.inline(F.get(places, 0))).join(F.broadcast(prefixes), "word")
    common = lambda ws: F.size(F.array_intersect("words", ws))
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.col("at"))
    best = F.array_max(F.transform(starts, lambda s: common(F.slice("around", s + 1, F.col("length")))))
    counted = near.filter(common(F.col("around")) >= F.col("needed")).withColumn("common", best)
    return counted.filter("common >= needed").select("key", "label", (F.col("common") / F.size("words")).alias("share"))
