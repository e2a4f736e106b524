"""Settled expert labels and corrected spellings, against plain counting."""

import random
import uuid
from collections import Counter

from pyspark.sql import functions as F

from caderno.operators.dimensions import conform_dimension
from caderno.operators.expert_labels import apply_expert_labels
from caderno.operators.spelling import correct_spelling, name_counts
from caderno.sources.lake import ensure_checkpoint_dir
from caderno.sources.tables import FOOD_DIMENSION, REVIEWED_FOODS


def test_labels_fill_pending_foods_of_the_same_measure(spark):
    labels = [
        ("Pão de Queijo", "grama", 100, "Pão", 5), ("pao de  queijo", "grama", 100, "doce", 9), (" pao de queijo ", "grama", 100, "pao ", 7),
        ("pão de queijo", "grama", 100, "doce", 8), ("pao de queijo", "unidade", 1, "pao", 1), ("pao de queijo", "grama", 100, None, 1),
        ("uva", None, None, "fruta", 1),
    ]
    rows = [(i, n, u, q, c, p, p, p, p, "x") for i, (n, u, q, c, p) in enumerate(labels)]
    reviewed = spark.createDataFrame(rows, REVIEWED_FOODS.rpartition(",")[0]).withColumn("reviewed_at", F.current_timestamp())
    foods = [(1, "pao de queijo", "grama", 100, "PENDENTE"), (2, "pao de queijo", "grama", 100, "REVISADO"),
             (3, "pao de queijo", "grama", None, "PENDENTE"), (4, "uva", None, None, "PENDENTE")]
    made = spark.createDataFrame([(*f, None, None, "Alto", None, None, None, None) for f in foods], FOOD_DIMENSION)
    once = apply_expert_labels(made, reviewed)
    # Both groups occur twice, so the smaller one counts; of 5, 7, 8 and 9 it is the lower middle.
    filled = (1, "pao de queijo", "grama", 100, "REVISADO", "doce", "revisao", "Alto", 7, 7, 7, 7)
    stored = {r.id_alimento: tuple(r) for r in conform_dimension(made).collect()}
    assert {r.id_alimento: tuple(r) for r in once.collect()} == stored | {1: filled}
    assert sorted(map(tuple, apply_expert_labels(once, reviewed).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def plain_corrections(counts):
    alike = lambda a, b: len(b) == len(a) + 1 and len(a) >= 5 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    following = {}
    for name, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m > n and (alike(name, other) or alike(other, name))]
        if near:
            following[name] = min(near)[1]
    out = {}
    for name in following:
        end = following[name]
        while end in following:
            end = following[end]
        out[name] = (counts[name], end, counts[end])
    return out


def test_spellings_equal_comparing_all_pairs(spark, scratch_dir):
    ensure_checkpoint_dir(spark, f"{scratch_dir}/{uuid.uuid4().hex}")
    rng = random.Random(7)
    items = ["tomate"] * 300 + ["tomates"] * 4 + ["tomtes"] + ["Feijão"] * 20 + ["feijo"] * 2 + ["pao"] * 9 + ["po", None, " ", ""]
    for _ in range(400):
        word = list(rng.choice(["abacate", "banana", "tapioca", "beterraba"]))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            word.pop(rng.randrange(len(word)))
        items.append("".join(word))
    labels = ["TOMATE", "  feijão "] * 3
    counts = Counter(n for n in (" ".join((i or "").lower().replace("ã", "a").split()) for i in items + labels) if n)
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    found = {r.nome: tuple(r)[1:] for r in correct_spelling(name_counts(table(items), table(labels)).checkpoint()).collect()}
    assert found == plain_corrections(counts)
    assert found["tomtes"] == (1, "tomate", 303) and not {end for _, end, _ in found.values()} & found.keys()
