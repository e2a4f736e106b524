"""Laws of the warehouse operators, checked against brute-force versions on small built rows."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from caderno.operators import catalog as C
from caderno.operators import dimensions as D
from caderno.operators import health as H
from caderno.operators import reports as R


def test_interpolation_matches_pandas_time_method(spark):
    days = [1, 2, 3, 5, 9, 10, 14]
    vals = [None, 1.0, None, 4.0, None, 7.0, None]
    base = dt.date(2024, 1, 1)
    rows = [(1, base + dt.timedelta(days=d - 1), v) for d, v in zip(days, vals)]
    rows += [(2, base, None), (2, base + dt.timedelta(days=3), 5.0)]
    df = spark.createDataFrame(rows, "subject_id BIGINT, data DATE, peso_kg DOUBLE")
    got = {(r.subject_id, r.data): r.peso for r in H.interpolate_weight(df).collect()}
    s = pd.Series(vals, index=pd.to_datetime([base + dt.timedelta(days=d - 1) for d in days]), dtype=float)
    want = s.interpolate(method="time")
    for ts, v in want.items():
        g = got[(1, ts.date())]
        assert (g is None and np.isnan(v)) or abs(g - v) < 1e-9
    assert got[(2, base)] is None and got[(2, base + dt.timedelta(days=3))] == 5.0


def test_canonical_and_alternates_partition_counts(spark):
    items = spark.createDataFrame(
        [("ovo", "unidade")] * 3 + [("ovo", "grama")] * 3 + [("ovo", None)] * 3 + [("pao", None)] + [(None, "g")],
        "alimento STRING, unidade STRING",
    )
    counts = D.count_food_units(items)
    canon = D.canonical_unit(counts).collect()
    alts = D.alternate_units(counts).collect()
    assert sorted(((r.alimento, r.unidade) for r in canon), key=repr) == [("ovo", "grama"), ("pao", None)]
    assert sorted(((r.alimento, r.unidade, r.posicao) for r in alts), key=repr) == [("ovo", "unidade", 2), ("ovo", None, 3)]
    assert len(canon) + len(alts) == counts.count()


def _catalog(spark):
    rows = [
        (1, "a", "grama", 100, "PENDENTE", None, None, None, None, None, None, None),
        (2, "b", "hora", 1, "REVISADO", "x", "revisao", "Alto", 1, 1, 1, -300),
        (3, "c", "kgrama", None, "Revisado", None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in D.DIMENSION_COLUMNS))


def test_upsert_laws(spark):
    target = _catalog(spark)
    source = spark.createDataFrame(
        [(1, "cat", None), (9, "new", "Baixo"), (None, "nullkey", "Alto")],
        "id_alimento BIGINT, categoria_alimento STRING, imprecisao STRING",
    )
    once = C.upsert(target, source, ["id_alimento"])
    twice = C.upsert(once, source, ["id_alimento"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    rows = {r.id_alimento: r for r in once.collect() if r.id_alimento is not None}
    assert rows[1].categoria_alimento == "cat" and rows[1].imprecisao is None and rows[1].nome_alimento == "a"
    assert rows[9].nome_alimento is None and rows[9].imprecisao == "Baixo"
    assert once.filter(F.col("id_alimento").isNull()).count() == 0
    assert C.unmergeable_rows(source, ["id_alimento"]).count() == 1
    empty = source.limit(0)
    same = C.upsert(target, empty, ["id_alimento"])
    assert same.exceptAll(target).count() == 0 and target.exceptAll(same).count() == 0


def test_quality_suite_counts(spark):
    suite = {r.test_name: (r.failures, r.passed) for r in C.quality_suite(_catalog(spark)).collect()}
    assert len(suite) == 9
    assert suite["accepted_values_unidade_de_medida"] == (1, False)
    assert suite["accepted_values_status"] == (1, False)
    assert suite["not_null_quantidade_referencia"] == (1, False)
    assert suite["unique_id_alimento"] == (0, True)


def test_estimates_never_touch_reviewed_rows(spark):
    est = spark.createDataFrame(
        [(1, "fruta", "Baixo", 1, 0, 10, 50), (2, "z", "Alto", 0, 0, 0, 0), (7, "q", "Medio", 0, 0, 0, 0)],
        "id_alimento BIGINT, categoria_alimento STRING, imprecisao STRING, proteina BIGINT, gordura BIGINT, carboidrato BIGINT, caloria BIGINT",
    )
    out = {r.id_alimento: r for r in C.apply_estimates(_catalog(spark), est).collect()}
    assert out[1].status == "ENRIQUECIDO" and out[1].fonte == "modelo" and out[1].caloria == 50
    assert out[2].caloria == -300 and out[2].status == "REVISADO"
    assert set(out) == {1, 2, 3}


def test_provider_reply_validation(spark):
    # Replies below are made up for the test: fenced, prose-prefixed, cut off and with bad items.
    good = '```json\n[{"id_alimento": 1, "categoria_alimento": "fruta", "imprecisao": "Baixo", "proteina": 1, "gordura": 0, "carboidrato": 10, "caloria": 50}]\n```'
    bad_items = (
        '[{"id_alimento": 2, "categoria_alimento": "x", "imprecisao": "Medio", "proteina": 1.5, "gordura": 0, "carboidrato": 0, "caloria": 0},'
        ' {"id_alimento": 9, "categoria_alimento": "x", "imprecisao": "Medio", "proteina": 1, "gordura": 0, "carboidrato": 0, "caloria": 0},'
        ' {"id_alimento": 3, "categoria_alimento": "x", "imprecisao": "medio", "proteina": 1, "gordura": 0, "carboidrato": 0, "caloria": 0},'
        ' {"id_alimento": 1, "categoria_alimento": "x", "imprecisao": "Alto", "proteina": "1", "gordura": 0, "carboidrato": 0, "caloria": 0}]'
    )
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, 10, 1, [1, 2, 3], good, t),
        (2, 11, 1, [1, 2, 3], bad_items, t + dt.timedelta(hours=1)),
        (3, 12, 1, [1], "Aqui está: [{}]", t),
        (4, 13, 1, [1], '[{"id_alimento": 1,', t),
        (5, 14, 1, [1], None, t),
    ]
    df = spark.createDataFrame(rows, "response_id BIGINT, request_id BIGINT, attempt INT, requested_ids ARRAY<BIGINT>, body STRING, received_at TIMESTAMP")
    valid, rejects = C.parse_responses(df)
    est = C.latest_estimates(valid).collect()
    assert [(r.id_alimento, r.caloria, r.response_id) for r in est] == [(1, 50, 1)]
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == sorted(["bad_proteina", "id_not_requested", "bad_imprecision", "bad_proteina", "not_a_json_array", "not_a_json_array", "empty_body"])


def test_streaks_and_rolling_average_brute_force(spark):
    base = dt.date(2024, 1, 1)
    offsets = [0, 1, 2, 5, 6, 7, 9]
    cur = spark.createDataFrame(
        [(1, f"{(base + dt.timedelta(days=o)).isoformat()}.md", (base + dt.timedelta(days=o)).isoformat()) for o in offsets]
        + [(1, "rascunho.md", "rascunho")],
        "subject_id BIGINT, nome_arquivo STRING, data_referencia STRING",
    )
    r = R.note_streaks(cur).collect()[0]
    assert (r.dias, r.maior_sequencia, r.inicio_maior, r.ultima_sequencia) == (7, 3, base, 1)
    weights = [80.0, None, 82.0, 81.0, None, 79.0, 90.0]
    health = spark.createDataFrame(
        [(1, (base + dt.timedelta(days=o)).strftime("%Y%m%d"), w) for o, w in zip(offsets, weights)],
        "subject_id BIGINT, data_referencia STRING, peso DOUBLE",
    )
    got = {x.data_referencia: (x.media_7d, x.n_7d) for x in R.weight_rolling_average(health).collect()}
    for o in offsets:
        window = [w for oo, w in zip(offsets, weights) if o - 6 <= oo <= o and w is not None]
        key = (base + dt.timedelta(days=o)).strftime("%Y%m%d")
        want = (sum(window) / len(window) if window else None, len(window))
        assert got[key][1] == want[1] and (want[0] is None or abs(got[key][0] - want[0]) < 1e-9)


def test_forecast_matches_numpy_least_squares(spark):
    base = dt.date(2024, 1, 1)
    pts = [(0, 80.0), (3, 79.5), (10, 79.0), (20, 78.2), (40, 77.0)]
    health = spark.createDataFrame(
        [(1, (base + dt.timedelta(days=o)).strftime("%Y%m%d"), w) for o, w in pts] + [(2, "20240101", 70.0)],
        "subject_id BIGINT, data_referencia STRING, peso DOUBLE",
    )
    rows = R.weight_trend_forecast(health).collect()
    assert [r.subject_id for r in rows] == [1]
    last = 40
    use = [(o, w) for o, w in pts if o >= last - 27]
    b, a = np.polyfit([o for o, _ in use], [w for _, w in use], 1)
    assert rows[0].pontos == len(use)
    assert abs(rows[0].inclinacao_kg_dia - b) < 1e-9
    assert abs(rows[0].previsao_7d - (a + b * (last + 7))) < 1e-9


def test_reply_shapes_that_are_not_json_integers_or_arrays(spark):
    # Replies below are made up for the test.
    item = '"categoria_alimento": "prato", "imprecisao": "Baixo", "proteina": 1, "gordura": 0, "carboidrato": 10, "caloria": 50'
    bodies = {
        0: '{"id_alimento": 1, ' + item + "}",
        1: '[{"id_alimento": "1", ' + item + "}]",
        2: '[{"id_alimento": 1, ' + item.replace('"prato"', "5") + "}]",
        3: '  [{"id_alimento": 1, ' + item + "}]  \n",
        4: '[{"id_alimento": 1, ' + item + "}] trailing",
        5: "```\n[{\"id_alimento\": 1, " + item + "}]\n```",
        6: "[]",
    }
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame(
        [(i, i, 1, [1], b, t) for i, b in bodies.items()],
        "response_id BIGINT, request_id BIGINT, attempt INT, requested_ids ARRAY<BIGINT>, body STRING, received_at TIMESTAMP",
    )
    valid, rejects = C.parse_responses(df)
    assert sorted(r.response_id for r in valid.collect()) == [3, 5]
    got = {r.response_id: r.reason for r in rejects.collect()}
    assert got == {0: "not_a_json_array", 1: "bad_id", 2: "bad_category", 4: "not_a_json_array"}


def test_dimension_unit_drift_brute_force(spark):
    items_rows = [("ovo", "unidade")] * 2 + [("ovo", "grama")] * 5 + [("pao", "unidade")] * 3 + [("leite", None)] * 2 + [("leite", "mililitro")]
    items = spark.createDataFrame(items_rows, "alimento STRING, unidade STRING")
    stored = _catalog(spark).unionByName(
        spark.createDataFrame(
            [(10, "ovo", "unidade", 1, "REVISADO", None, None, None, 1, 1, 1, 70),
             (11, "pao", "unidade", 1, "REVISADO", None, None, None, 1, 1, 1, 90),
             (12, "leite", "mililitro", 100, "REVISADO", None, None, None, 1, 1, 1, 60)],
            ", ".join(f"{n} {t}" for n, t in D.DIMENSION_COLUMNS),
        )
    )
    got = sorted((tuple(r) for r in D.dimension_unit_drift(items, stored).collect()), key=repr)
    # leite is written without a unit more often than in mililitro, so the NULL unit leads.
    assert got == [("leite", "mililitro", None, 3, 2), ("ovo", "unidade", "grama", 7, 5)]


def test_goal_flags_with_nulls(spark):
    cols = "subject_id BIGINT, data_referencia BIGINT, caloria_basal DOUBLE, caloria_total DOUBLE, caloria_consumida DOUBLE, proteina_consumida DOUBLE, meta_proteina DOUBLE, horas_academia DOUBLE"
    rows = [
        (1, 20240101, 2000.0, 2300.0, 2000.0, 150.0, 144.0, 1.5),
        (1, 20240102, 2000.0, 2000.0, 1500.0, 100.0, 144.0, None),
        (1, 20240103, None, None, 0.0, 0.0, None, None),
    ]
    got = {r.data_referencia: r for r in R.goal_tracking(spark.createDataFrame(rows, cols)).collect()}
    a, b, c = got[20240101], got[20240102], got[20240103]
    assert (a.meta_caloria_deficit, a.meta_caloria_superavit, a.na_faixa, a.proteina_ok, a.exercitou) == (2000.0, 2600.0, True, True, True)
    assert (b.na_faixa, b.proteina_ok, b.exercitou) == (False, False, False)
    assert (c.meta_caloria_deficit, c.na_faixa, c.proteina_ok, c.exercitou) == (None, None, None, False)


def test_activity_hours_use_folded_profile_activity(spark):
    from caderno.operators import facts as FT

    dim = spark.createDataFrame(
        [(1, "natacao", "hora", 1, "REVISADO", None, None, None, 0, 0, 0, -400),
         (2, "academia", "hora", 1, "REVISADO", None, None, None, 0, 0, 0, -300)],
        ", ".join(f"{n} {t}" for n, t in D.DIMENSION_COLUMNS),
    )
    profiles = spark.createDataFrame(
        [(7, 1990, 170, "F", "Natação", dt.datetime(2024, 1, 1)), (8, 1990, 170, "M", None, dt.datetime(2024, 1, 1))],
        "subject_id BIGINT, birth_year INT, altura BIGINT, sexo STRING, atividade STRING, updated_at TIMESTAMP",
    )
    fact = spark.createDataFrame(
        [(7, 20240101, 1, 1.5), (7, 20240101, 2, 1.0), (8, 20240101, 2, 0.5), (8, 20240101, 1, 2.0), (9, 20240101, 2, 1.0)],
        "subject_id BIGINT, data_referencia BIGINT, id_alimento BIGINT, quantidade DOUBLE",
    )
    ids = FT.subject_activity_ids(profiles, dim, fact)
    got = sorted(tuple(r) for r in FT.daily_activity_hours(fact, ids).collect())
    # Subject 9 has no profile, so its activity is the default one.
    assert got == [(7, 20240101, 1.5), (8, 20240101, 0.5), (9, 20240101, 1.0)]
