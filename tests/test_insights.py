"""Body composition, satisfaction, the monthly page and the review queue on small expected rows."""

import datetime as dt
import random
import statistics

import pytest

from caderno.operators.facts import diet_fact
from caderno.operators.health import basal_energy

LABELS = "subject_id long, nome_arquivo string, data_referencia string, tipo string, valor string"
HEALTH = "subject_id long, data_referencia string, satisfacao string, sono string, peso double"
FACT = "subject_id long, data_referencia long, peso double, caloria_basal double, caloria_consumida double, caloria_total double, " \
    "horas_academia double, proteina_consumida double, meta_proteina double"


def test_height_in_whole_metres_gives_no_basal_energy(spark):
    rows = spark.createDataFrame([(80.0, h, 23) for h in (1, 2, 180, None)], "peso double, altura long, idade int")
    found = rows.select("altura", basal_energy(rows.peso, rows.altura, rows.idade).alias("kcal")).collect()
    assert {r.altura: r.kcal for r in found} == {1: None, 2: None, 180: pytest.approx(2178.0), None: None}
