"""Day-by-day replays equal literally running the single-day loads once per day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caderno.operators import dimensions as D

FOODS = ["ovo", "pao", "leite", "arroz"]
UNITS = ["unidade", "grama", "mililitro", None]


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(7)
    rows = []
    for i in range(160):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(8))
        rows.append((1, f"{day.isoformat()}.md", i, day.isoformat(), rng.choice(FOODS), rng.choice(UNITS)))
    rows.append((2, "rascunho.md", 0, "rascunho", "ovo", "grama"))
    rows.append((2, "2024-01-03.md", 1, "2024-01-03", None, "grama"))
    return spark.createDataFrame(
        rows, "subject_id BIGINT, nome_arquivo STRING, ordem BIGINT, data_referencia STRING, alimento STRING, unidade STRING"
    ).cache()


def _days(items):
    return sorted(r[0] for r in items.filter(F.col("data_referencia").rlike(r"^\d{4}-\d{2}-\d{2}$")).select("data_referencia").distinct().collect())


def test_replay_unit_dlq_equals_daily_loads(spark, items):
    stored = spark.createDataFrame([], "id_alimento_dlq BIGINT, nome_alimento STRING, unidade_observada STRING, quantidade BIGINT, motivo STRING, created_at TIMESTAMP")
    for day in _days(items):
        upto = items.filter(F.col("data_referencia") <= day).filter(F.col("data_referencia").rlike(r"^\d{4}-\d{2}-\d{2}$"))
        loaded = D.load_unit_dlq(upto, stored, F.to_timestamp(F.lit(day))).collect()
        stored = spark.createDataFrame(loaded, stored.schema)
    want = sorted(((r.nome_alimento, r.unidade_observada, r.quantidade, r.created_at.date()) for r in stored.collect()), key=repr)
    got = sorted(((r.nome_alimento, r.unidade_observada, r.quantidade, r.primeiro_dia) for r in D.replay_unit_dlq(items).collect()), key=repr)
    assert got == want


def test_replay_food_dimension_equals_daily_loads(spark, items):
    empty = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in D.DIMENSION_COLUMNS))
    stored, first_day = empty, {}
    for day in _days(items):
        upto = items.filter(F.col("data_referencia") <= day).filter(F.col("data_referencia").rlike(r"^\d{4}-\d{2}-\d{2}$"))
        stored = spark.createDataFrame(D.load_food_dimension(upto, stored).collect(), empty.schema)
        for r in stored.collect():
            first_day.setdefault(r.nome_alimento, dt.date.fromisoformat(day))
    want = sorted((r.id_alimento, r.nome_alimento, r.unidade_de_medida, r.quantidade_referencia, first_day[r.nome_alimento]) for r in stored.collect())
    got = sorted((r.id_alimento, r.nome_alimento, r.unidade_de_medida, r.quantidade_referencia, r.primeiro_dia) for r in D.replay_food_dimension(items).collect())
    assert got == want


def test_replay_unit_dlq_does_not_depend_on_batch_size(spark, items):
    want = sorted((tuple(r) for r in D.replay_unit_dlq(items).collect()), key=repr)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted((tuple(r) for r in D.replay_unit_dlq(items).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    assert got == want and len(want) > 0


def test_the_dimension_replay_reads_items_once(spark, items):
    plan = D.replay_food_dimension(items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("InMemoryRelation") == 1 and "Join" not in plan
