"""Language identification against worked costs and held-out documents."""

import math
import os

import pytest
from pyspark.sql import functions as F

from caderno.llm.language import identify, sequences, train


def test_known_words_and_backed_off_ones_cost_what_their_counts_say(spark):
    rows = [(1, "the cat the dog", "en"), (2, "der hund", "de"), (3, "unread", None)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    english = model.languages.index("en")
    assert model.costs[model.find("the")][:, english].mean() == pytest.approx(-math.log(2 / 4))
    # "dot" is unseen; of its sequences of four letters, " dot" and "dot ", none is known, but " do" is.
    counts = {s: 0 for s in sequences("dot", 3)}
    words = ["the", "cat", "the", "dog"]
    for w in words:
        for s in sequences(w, 3):
            counts[s] = counts.get(s, 0) + 1
    assert [counts[s] for s in sequences("dot", 3)] == [1, 0, 0]
    assert model.costs[model.find("dot")][:, english].mean() == pytest.approx(-math.log(1 / sum(counts.values())))


def test_odd_rows_and_clashing_columns(spark):
    made = [(1, "the the cat", "en"), (2, "der der hund", "de"), (3, None, "en"), (4, "", "de")]
    model = train(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    texts = [None, "", "12 34 !", "the", "der", "DER", "the the", "x" * 50_000, "漢字", "the"]
    docs = spark.createDataFrame([(t, 7.0) for t in texts], "text string, Score double")
    rows = identify(docs, model).collect()
    assert identify(docs, model).columns == ["text", "lang_pred", "score"]
    found = {r.text: (r.lang_pred, r.score) for r in rows}
    assert len(rows) == len(texts)
    assert found[None] == found[""] == found["12 34 !"] == ("und", 0.0)
    assert (found["the"][0], found["der"][0], found["DER"]) == ("en", "de", found["der"])
    assert found["the the"][1] > found["the"][1] > 0.5
    assert all(0 <= score <= 1 for _, score in found.values())
    assert identify(docs.limit(0), model).count() == 0


def test_without_training_rows_nothing_is_recognised(spark):
    nothing = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    for rows in (nothing, nothing.limit(0)):
        assert identify(nothing, train(rows)).select("lang_pred", "score").collect() == [("und", 0.0)]


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = identify(docs.filter(held), train(docs.filter(~held), max_rows=200))
    right, n = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert n > 200 and right > 0.98
