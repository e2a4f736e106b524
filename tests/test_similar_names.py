"""Similar reviewed foods and the requests that carry them, against comparing all pairs."""

import json
import os

from pyspark.sql import functions as F

from caderno.functions.text import fold_one
from caderno.operators import similar_names
from caderno.operators.catalog import build_example_requests
from caderno.operators.similar_names import similar_labels, similar_reviewed_foods
from caderno.sources import tables

LABEL = "label_id long, nome_alimento string, unidade_de_medida string, quantidade_referencia long, categoria_alimento string, " \
    "proteina long, gordura long, carboidrato long, caloria long, revisor string, reviewed_at timestamp"
FOOD = "id_alimento long, nome_alimento string, unidade_de_medida string, quantidade_referencia long, status string"


def parts(name):
    return {name[i : i + 3] for i in range(len(name) - 2)} or {name}


def all_pairs(names, labels):
    found = {}
    for name in names:
        near = []
        for label, label_id in labels:
            a, b = parts(name), parts(label)
            if len(a & b) / len(a | b) >= 0.3:
                near.append((-len(a & b) / len(a | b), label_id))
        for i, (semelhanca, label_id) in enumerate(sorted(near)[:3]):
            found[name, i + 1] = (label_id, -semelhanca)
    return found


def test_equals_comparing_all_pairs(spark, data_dir):
    reviewed = tables.reviewed_foods(spark, os.path.join(data_dir, "sf0.01"))
    names = [(r.label_id, " ".join(fold_one(r.nome_alimento).split())) for r in reviewed.collect()]
    labels = {name: i for i, name in names}
    wanted = sorted({" ".join(reversed(n.split())) for _, n in names})[:400] + ["", "a", "ab", "zzz", "pao"]
    found = similar_labels(
        spark.createDataFrame([(n,) for n in wanted], "nome string"), spark.createDataFrame(list(labels.items()), "nome string, label_id long")
    )
    got = {(r.nome, r.posicao): (r.label_id, r.semelhanca) for r in found.collect()}
    assert got == all_pairs(wanted, labels.items()) and len(got) > 400


def test_names_are_dealt_to_tasks_and_never_joined_on_frequent_runs(spark, monkeypatch):
    monkeypatch.setattr(similar_names, "BLOCK", 20)
    monkeypatch.setattr(similar_names, "PART", 4)
    labels = [(f"bolo de {chr(97 + i % 26) * (1 + i % 5)} com {i % 7}", 1000 - i) for i in range(130)]
    wanted = ["bolo de", "bolo de aaa com 1", "com 3", "de bbbb com", "ab", "\U0001f34e bolo", "bolo \U0001f34e", "uva"] + [n for n, _ in labels[:9]]
    found = similar_labels(
        spark.createDataFrame([(n,) for n in [*wanted, None]], "nome string"), spark.createDataFrame(labels, "nome string, label_id long")
    )
    assert {(r.nome, r.posicao): (r.label_id, r.semelhanca) for r in found.collect()} == all_pairs(wanted, labels)
    assert "Join" not in found._jdf.queryExecution().toString()


def labelled(spark):
    day = lambda d: f"2026-01-0{d} 00:00:00"
    rows = [
        (1, "Pão de Queijo", "unidade", 1, "pao", 5, 9, 20, 180, "r", day(1)),
        (2, " pao  de queijo", "grama", 100, "pao", 6, 9, 21, 190, "r", day(2)),
        (3, "pao de queijo", None, 100, None, 6, 9, 21, 190, "r", day(3)),
        (4, "queijo", None, 100, "laticinio", 20, 25, 2, 320, "r", day(1)),
    ]
    text = LABEL.replace("timestamp", "string")
    return spark.createDataFrame(rows, text).withColumn("reviewed_at", F.to_timestamp("reviewed_at"))


def test_the_latest_complete_label_of_a_name_counts(spark):
    foods = [(10, "pão de queijo", "unidade", 1, "PENDENTE"), (11, "pao de queijo", None, None, "REVISADO"), (12, "uva", None, None, "PENDENTE")]
    dimension, reviewed = spark.createDataFrame(foods, FOOD), labelled(spark)
    similar = similar_reviewed_foods(dimension, reviewed)
    assert [tuple(r) for r in similar.orderBy("posicao").collect()] == [(10, 1, 2, 1.0), (10, 2, 4, 4 / 11)]
    requests = build_example_requests(dimension, similar, reviewed, template="Foods: {} End")
    found = {}
    for r in requests.collect():
        assert r.prompt == f"Foods: {r.payload} End" and r.food_ids == sorted(r.food_ids)
        found |= {food["id_alimento"]: food for food in json.loads(r.payload)}
    assert found.keys() == {10, 12}
    assert found[12] == {"id_alimento": 12, "nome_alimento": "uva", "unidade_de_medida": None, "quantidade_referencia": None, "exemplos": []}
    assert [e["nome_alimento"] for e in found[10]["exemplos"]] == [" pao  de queijo", "queijo"]
    assert found[10]["exemplos"][1]["unidade_de_medida"] is None
