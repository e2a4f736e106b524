"""Native text operators and classifiers on small texts made up for the tests."""

import random
from collections import Counter
from hashlib import sha256

from caderno.llm import quality, toxicity
from caderno.llm.decontamination import contaminated
from caderno.llm.fingerprints import compare_with_edits
from caderno.llm.licenses import find_licenses


def made_up_words(rng, n):
    return [rng.choice("bcdfgl") + rng.choice("aeiou") + rng.choice("mnrst") + rng.choice("aeiou") for _ in range(n)]


def test_licenses(spark):
    texts = [
        "All rights\nreserved. x CC-BY y; all rights reserved", "Released under the MIT License.", "released under license",
        None, "", "accc by", "ünder Licensed under the Apache License, Version 2.0.\nGeneral Public  License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r)[2:] for r in find_licenses(docs).collect()}
    assert got[0] == (10, 3, 0, 7, "cc-by,reserved", "cc-by,reserved", 0.0)
    assert got[1] == (5, 0, None, None, "", "mit", 1.0)
    assert got[2][5] == "" and got[5][1] == 0
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[6] == (12, 1, 9, 9, "gpl", "apache-2.0,gpl", 1.0)


def test_wrapped_license_notices(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "Released\nunder the\nMIT License",
        "released a record\nunder another name, and the students\nof MIT have a license to sing it",
        "Licensed by its many authors and all of their heirs under the MIT License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    assert got == {0: ("mit", 1.0), 1: ("bsd", 1.0), 2: ("mit", 1.0), 3: ("", 0.0), 4: ("mit", 1.0)}


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [" ".join(made_up_words(rng, n)) for n in (8, 20, 50, 3)]
    fill = lambda: " ".join(made_up_words(rng, 60))
    edited = items[2].split()
    edited[0] = "changed"
    texts = [fill(), f"{fill()} {items[0].upper()}. {fill()}", items[1], f"{fill()}\n{' '.join(edited)}", items[2][:120], None, "", items[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None)], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in contaminated(docs, bench).collect()}
    assert found == {(1, 0, 60), (2, 1, 0), (3, 2, 60), (7, 3, 0)}
    assert contaminated(docs.limit(0), bench).count() == 0
    assert contaminated(docs, bench.limit(0)).count() == 0


def test_benchmark_items_with_a_moved_part_are_found(spark):
    rng = random.Random(9)
    item, fill = made_up_words(rng, 60), made_up_words(rng, 80)
    texts = [[*fill[:40], *item[10:], *item[:10], *fill[40:]], [*fill[:40], *item[:54]], [*fill[:40], *item[:30], *fill[40:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id int, text string")
    found = {r.doc_id: (r.first_word, round(r.similarity, 3)) for r in contaminated(docs, bench).collect()}
    assert found == {0: (40, 0.867), 1: (40, 0.893)}


def test_found_items_equal_trying_every_window(spark):
    rng = random.Random(15)
    items = [made_up_words(rng, n) for n in (30, 30, 45)]
    items[1][:20] = items[0][:20]
    texts = []
    for i in range(80):
        part = list(rng.choice(items))
        for at in rng.sample(range(len(part)), rng.choice([0, 0, 1, 2])):
            part[at] = "changed"
        cut = rng.randint(0, 8) if i % 2 else 0
        texts.append([*made_up_words(rng, rng.randint(0, 20)), *part[: len(part) - cut], *made_up_words(rng, 0 if cut else 5)])
    texts += [texts[0], texts[1]]
    shingles = lambda ws: [tuple(ws[i : i + 5]) for i in range(len(ws) - 4)]
    want = {}
    for i, text in enumerate(texts):
        found = shingles(text)
        for j, item in enumerate(map(shingles, items)):
            for start in range(len(found)):
                a, b = Counter(found[start : start + len(item)]), Counter(item)
                if (a & b).total() / (a | b).total() >= 0.8:
                    want.setdefault((i, j), set()).add(start)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.first_word for r in contaminated(docs, bench).collect()}
    assert got.keys() == want.keys() and 40 < len(got) < 120
    assert all(start in want[pair] for pair, start in got.items())


def test_fingerprints_follow_the_next_document(spark):
    rng = random.Random(6)
    texts = [" ".join(made_up_words(rng, rng.choice([0, 3, 40, 400]))) for _ in range(60)]
    texts[7] = texts[8] = " ".join(made_up_words(rng, 300))
    texts[20] = None
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    share = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, 1))}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = got[i * 3]
        assert sha256(row.edited.encode()).digest() == sha256(edited.encode()).digest()
        if len(text) > 1000 and len(after) > 1000:
            a, b = share(text), share(edited)
            assert abs(row.near_edited - len(a & b) / len(a | b)) < 0.2
    assert got[21].fingerprint == got[24].fingerprint and got[21].near_next == 1


def test_text_ids_are_followed_in_order(spark):
    ids = ["b", "ab", "abcdefgh1", "abcdefgh2", "é", "", "a", "abc", "Z"]
    docs = spark.createDataFrame([(i, f"{i} text") for i in ids], "doc_id string, text string")
    got = {r.doc_id: r.edited for r in compare_with_edits(docs).collect()}
    ordered = sorted(ids)
    for i, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, half = f"{i} text", len(f"{i} text") // 2
        assert got[i] == text[: len(text) - half] + f"{after} text"[:half]
    large = spark.range(40).selectExpr("(1L << 62) + id as doc_id", "cast(id % 10 as string) || ' ' as text")
    edited = {r.doc_id - (1 << 62): r.edited for r in compare_with_edits(large).collect()}
    assert edited == {i: f"{i % 10}{(i + 1) % 10}" for i in range(40)}


def test_classifiers_learn_marked_words(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words, bad = made_up_words(rng, 60), i % 5 == 0
        for at in rng.sample(range(60), 5 if bad else 0):
            words[at] = rng.choice(["vileword", "vilething", "grimword"])
        rows.append((i, " ".join(words), int(bad), int(not bad)))
    rows += [(1000, None, None, None), (1001, "", 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int, quality int")
    train, test = docs.filter("doc_id % 4 != 1"), docs.filter("doc_id % 4 = 1 and doc_id < 1000")
    model = toxicity.train(train.select("doc_id", "toxic"), docs)
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in toxicity.score(test, model).collect())
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
    weights = quality.train(train.select("doc_id", "quality"), docs)
    right = [(r.score >= 0.5) == (r.quality == 1) for r in quality.score(test, weights).collect()]
    assert sum(right) >= 0.9 * len(right)
    assert toxicity.score(docs, toxicity.train(docs.limit(0), docs)).count() == len(rows)
