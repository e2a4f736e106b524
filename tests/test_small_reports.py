"""Reports, calendar, keys and data tests on a few rows with the expected result written out."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from caderno.operators import catalog as C
from caderno.operators import dimensions as D
from caderno.operators import facts as FT
from caderno.operators import health as H
from caderno.operators import reports as R

FACT = (
    "subject_id long, nome_arquivo string, ordem int, item_no int, part_no int, data_referencia long,"
    " id_alimento long, quantidade double, proteina double, gordura double, carboidrato double, caloria double"
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def dimension(spark, foods):
    """Food dimension from (id, name, unit, reference quantity, status, calories)."""
    df = spark.createDataFrame(
        foods, "id_alimento long, nome_alimento string, unidade_de_medida string, quantidade_referencia long, status string, caloria long"
    )
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in D.DIMENSION_COLUMNS])


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(
        [
            (1, "a.md", 1, 0, 0, 20260708, 7, 2.0, 12.0, 10.0, 1.0, 140.0),
            (1, "a.md", 2, 0, 0, 20260708, 8, 1.0, 0.0, 0.0, 0.0, -300.0),
            (1, "b.md", 1, 0, 0, 20260707, 7, 1.0, 6.0, 5.0, 0.5, 70.0),
            (2, "c.md", 1, 0, 0, 20260708, None, 1.0, None, None, None, None),
            (2, "d.md", 1, 0, 0, None, 7, 1.0, 6.0, 5.0, 0.5, 70.0),
        ],
        FACT,
    )


def test_daily_macros_sums(spark, fact):
    got = [tuple(r) for r in R.daily_macros(fact, FT.calendar_dimension(spark)).collect()]
    eighth, seventh = dt.date(2026, 7, 8), dt.date(2026, 7, 7)
    assert got == [
        (1, eighth, 12.0, 10.0, 1.0, -160.0),
        (2, eighth, None, None, None, None),
        (1, seventh, 6.0, 5.0, 0.5, 70.0),
        (2, None, 6.0, 5.0, 0.5, 70.0),
    ]


def test_day_detail_names_foods_of_the_chosen_days(spark, fact):
    foods = dimension(spark, [(7, "ovo", "unidade", 1, "REVISADO", 70), (8, "academia", "hora", 1, "REVISADO", -300)])
    got = [(r.subject_id, r.ordem, r.nome_alimento, r.caloria) for r in R.day_detail(fact, foods, [20260708]).collect()]
    assert got == [(1, 1, "ovo", 140.0), (1, 2, "academia", -300.0), (2, 1, None, None)]


def test_weekly_summary_uses_iso_years(spark):
    health = spark.createDataFrame(
        [
            (1, 20261231, 80.0, 2000.0, 100.0, 1.0),
            (1, 20270101, 82.0, 1000.0, -100.0, None),  # a Friday, still in week 53 of 2026
            (1, 20270104, 81.0, 1500.0, 0.0, None),
        ],
        "subject_id long, data_referencia long, peso double, caloria_consumida double, caloria_superavit double, horas_academia double",
    )
    assert rows(R.weekly_health_summary(health, FT.calendar_dimension(spark))) == [
        (1, 2026, 53, 2, 81.0, 1500.0, 0.0, 1.0),
        (1, 2027, 1, 1, 81.0, 1500.0, 0.0, 0.0),
    ]


def test_task_reports(spark):
    tasks = spark.createDataFrame(
        [
            (1, "2026-07-06", "casa", "varrer", True, 3),
            (1, "2026-07-09", "casa", "lavar", False, 1),
            (1, "2026-08-01", "casa", "pintar", False, 2),
            (1, "rascunho", "casa", "sem dia", True, 1),
        ],
        "subject_id long, data_referencia string, categoria string, descricao string, foi_feito boolean, quantidade_esforco int",
    )
    assert rows(R.task_completion_by_category(tasks)) == [
        (1, "2026-07", "casa", 2, 1, 0.5, 3),
        (1, "2026-08", "casa", 1, 0, 0.0, 0),
    ]
    assert rows(R.done_tasks(tasks)) == [(1, "2026-07-06", "casa", "varrer"), (1, "rascunho", "casa", "sem dia")]
    assert R.done_tasks(tasks, 1).count() == 1 and R.preview(tasks, 3).count() == 3


def test_recent_meals_and_quantities(spark):
    meals = spark.createDataFrame(
        [(1, "a.md", 1, "2026-07-06", "ovo", True), (2, "b.md", 1, "2026-07-08", "leite", True),
         (1, "c.md", 2, "2026-07-08", "arroz", True), (1, "d.md", 1, "2026-07-09", "bolo", False)],
        "subject_id long, nome_arquivo string, ordem int, data_referencia string, descricao string, foi_feito boolean",
    )
    assert [r.descricao for r in R.recent_meals(meals, 2).collect()] == ["arroz", "leite"]
    items = spark.createDataFrame([("a", 10.0), ("b", 0.5), ("c", 5.0), ("d", None)], "alimento string, quantidade double")
    assert rows(R.audit_quantities(items)) == [("a", 10.0), ("b", 0.5)]


def test_backlog_gives_each_reason(spark):
    foods = dimension(spark, [
        (1, "ovo", "unidade", 1, "REVISADO", 70), (2, "pao", "fatia", 1, "PENDENTE", None), (3, "sal", "grama", None, "REVISADO", 1),
    ])
    items = spark.createDataFrame(
        [(1, "ovo", "unidade", 2.0), (1, "ovo", "unidade", None), (1, "ovo", "grama", 50.0), (2, "ovo", "grama", 50.0),
         (1, "pao", "fatia", 1.0), (1, "pao", "fatia", 2.0), (1, "sal", "grama", 1.0), (2, "jaca", "grama", 1.0),
         (2, "jaca", None, 1.0), (2, None, "grama", 1.0)],
        "subject_id long, alimento string, unidade string, quantidade double",
    )
    assert rows(R.unknown_food_backlog(items, foods)) == [
        ("jaca", "grama", 1, 1, "sem_alimento"),
        ("ovo", "grama", 2, 2, "unidade_diferente"),
        ("ovo", "unidade", 1, 1, "sem_nutrientes"),
        ("pao", "fatia", 2, 1, "sem_nutrientes"),
        ("sal", "grama", 1, 1, "sem_nutrientes"),
    ]


def test_upload_reports(spark):
    at = lambda day: dt.datetime(2026, 7, day, 12)
    uploads = spark.createDataFrame(
        [(1, 1, "2026-07-06.md", at(6)), (1, 1, "2026-07-06.md", at(6)), (2, 1, "2026-07-06.md", at(10)),
         (3, 1, "2026-07-07.md", at(8)), (4, 1, "rascunho.md", at(20))],
        "upload_id long, subject_id long, nome_arquivo string, uploaded_at timestamp",
    )
    assert rows(R.late_uploads_report(uploads)) == [(1, 3, 1, 4, 1)]
    rejects = spark.createDataFrame(
        [(1, "b.md", "x"), (1, "c.md", "x"), (1, "a.md", "y")], "subject_id long, nome_arquivo string, reason string"
    )
    current = spark.createDataFrame([(1,)] * 5 + [(2,)], "subject_id long")
    assert rows(R.rejected_notes_report(rejects, current)) == [(1, "x", 2, 5, "c.md"), (1, "y", 1, 5, "a.md")]


def test_calendar_columns(spark):
    calendar = FT.calendar_dimension(spark)
    assert calendar.count() == 18628
    assert rows(calendar.filter("id_calendario in (20260706, 20270103)")) == [
        (20260706, dt.date(2026, 7, 6), 6, 7, "July", 2026, 28, 3, True),
        (20270103, dt.date(2027, 1, 3), 3, 1, "January", 2027, 53, 1, False),
    ]


def test_date_fields(spark):
    labels = spark.createDataFrame([(1, "2026-07-06"), (1, "2026-7-6"), (2, "2026-07-06")], "subject_id long, data_referencia string")
    profiles = spark.createDataFrame([(1, 2003)], "subject_id long, birth_year int")
    day = dt.date(2026, 7, 6)
    assert rows(H.derive_date_fields(labels, profiles)) == [
        (1, "2026-07-06", day, "20260706", 23), (1, "2026-7-6", None, None, None), (2, "2026-07-06", day, "20260706", None),
    ]


def test_keys_are_leading_md5_digits(spark):
    counts = spark.createDataFrame([("ovo", "grama", 1), ("ovo", None, 1)], "alimento string, unidade string, quantidade long")
    key = lambda text: int(hashlib.md5(text.encode()).hexdigest()[:15], 16)
    got = {r[1]: tuple(r)[2:4] for r in D.food_surrogate_key(counts).collect()}
    assert got == {"grama": (key("ovo"), key("ovo|grama")), None: (key("ovo"), None)}


def test_data_tests_find_violations_and_fail_the_run(spark):
    good = [(1, "ovo", "unidade", 1, "REVISADO", 70), (2, "pao", "fatia", 1, "PENDENTE", None)]
    C.assert_quality(C.quality_suite(dimension(spark, good)))
    bad = dimension(spark, [*good, (2, "sal", "kgrama", None, "Revisado", 1), (None, None, None, 1, "PENDENTE", None)])
    assert rows(C.check_unique(bad)) == [("id_alimento", "2", 2)]
    assert {r[0] for r in rows(C.check_not_null(bad))} == {"id_alimento", "nome_alimento", "unidade_de_medida", "quantidade_referencia"}
    assert rows(C.check_accepted_values(bad)) == [("status", "Revisado", 1), ("unidade_de_medida", "kgrama", 1)]
    with pytest.raises(C.DataTestFailure, match="unique_id_alimento"):
        C.assert_quality(C.quality_suite(bad))
