"""Stages of the corpus pipeline on small texts made up for the tests."""

import random

import corpus_pipeline


def made_up_text(rng, n):
    return "".join(rng.choice("abcdefgh ") for _ in range(n))


def test_characters_cut_in_half_do_not_cost_the_text(spark):
    rng = random.Random(1)
    passage = made_up_text(rng, 260)
    # The shared passage runs on into the common first byte of é and ã, and starts with the common last byte of é and Щ.
    texts = [f"one é{passage}é first", f"two Щ{passage}ã second", "alone é", None]
    # Here only the end lies inside a character.
    passage = made_up_text(rng, 260)
    texts += [f"x#{passage}é", f"y%{passage}ã"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: ("one  first", 10), 1: ("two  second", 11), 2: ("alone é", 7), 3: (None, None), 4: ("x#", 2), 5: ("y%", 2)}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(2)
    a, b, c, d = (made_up_text(rng, 900) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (None, b, "x"), (None, b, "x"), (None, c, "x"), (7, c, "x"), (5, c, "x"), (5, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 4 and set(got) == {(1, a), (None, b), (5, c), (5, d)}
