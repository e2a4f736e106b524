"""Reports at sf0.01 agree with pandas brute-force versions over the same collected facts."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caderno.operators import facts as FT
from caderno.operators import reports as R
from caderno.plans import bronze, warehouse


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def fact(spark, root):
    return warehouse.build_diet_fact(spark, root).cache()


@pytest.fixture(scope="module")
def fact_pd(fact):
    return fact.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    return b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_daily_intake_and_exercise(fact, fact_pd):
    f = fact_pd[fact_pd.data_referencia.notna() & fact_pd.caloria.notna()]
    pos = f[f.caloria > 0].groupby(["subject_id", "data_referencia"]).agg(c=("caloria", "sum"), p=("proteina", "sum"))
    got = {(r.subject_id, r.data_referencia): (r.caloria_consumida, r.proteina_consumida) for r in FT.daily_intake(fact).collect()}
    assert len(got) == len(pos)
    for (s, d), row in pos.iterrows():
        assert _close(got[(s, d)][0], abs(row.c)) and _close(got[(s, d)][1], abs(row.p))
    neg = f[f.caloria < 0].groupby(["subject_id", "data_referencia"]).caloria.sum()
    ex = {(r.subject_id, r.data_referencia): r.caloria_exercicio for r in FT.daily_exercise(fact).collect()}
    assert len(ex) == len(neg) and all(_close(ex[k], abs(v)) for k, v in neg.items())


def test_daily_macros_against_calendar_keys(spark, fact, fact_pd):
    got = R.daily_macros(fact, FT.calendar_dimension(spark)).collect()
    f = fact_pd.copy()
    valid = f.data_referencia.between(20000101, 20501231)
    f["data"] = [
        dt.datetime.strptime(str(int(k)), "%Y%m%d").date() if ok and not pd.isna(k) else None
        for k, ok in zip(f.data_referencia, valid)
    ]
    want = f.groupby(["subject_id", f.data.astype(object)], dropna=False).caloria.sum(min_count=1)
    assert len(got) == len(want)
    days = [r.data for r in got if r.data is not None]
    assert days == sorted(days, reverse=True)


def test_monthly_top_foods_brute_force(spark, root):
    items = bronze.enrich_meals(spark, root)
    got = R.monthly_top_foods(items).toPandas()
    it = items.toPandas()
    it = it[it.alimento.notna() & it.data_referencia.str.match(r"^\d{4}-\d{2}-\d{2}$")]
    it = it[pd.to_datetime(it.data_referencia, format="%Y-%m-%d", errors="coerce").notna()]
    it["mes"] = it.data_referencia.str[:7]
    counts = it.groupby(["subject_id", "mes", "alimento"]).size().reset_index(name="itens")
    counts = counts.sort_values(["subject_id", "mes", "itens", "alimento"], ascending=[True, True, False, True])
    counts["posicao"] = counts.groupby(["subject_id", "mes"]).cumcount() + 1
    want = counts[counts.posicao <= 5]
    key = ["subject_id", "mes", "posicao"]
    a = got.sort_values(key).reset_index(drop=True)[key + ["alimento", "itens"]]
    b = want.sort_values(key).reset_index(drop=True)[key + ["alimento", "itens"]]
    assert a.astype(str).equals(b.astype(str))


def test_health_history_and_goals(spark, root):
    hf = warehouse.build_health_fact(spark, root).cache()
    hist = R.health_history(hf, n=3).collect()
    per = {}
    for r in hist:
        per.setdefault(r.subject_id, []).append((r.posicao, r.data_referencia))
    full = hf.toPandas()
    for s, rows in per.items():
        want = sorted(full[full.subject_id == s].data_referencia, reverse=True)[:3]
        assert [d for _, d in sorted(rows)] == want
    goals = {(r.subject_id, r.data_referencia): r for r in R.goal_tracking(hf).collect()}
    for r in full.itertuples():
        g = goals[(r.subject_id, r.data_referencia)]
        if not pd.isna(r.caloria_total):
            assert _close(g.meta_caloria_deficit, r.caloria_total - 300)
        ex = (not pd.isna(r.horas_academia) and r.horas_academia > 0) or (
            not pd.isna(r.caloria_total) and not pd.isna(r.caloria_basal) and r.caloria_total > r.caloria_basal
        )
        assert g.exercitou == ex


def test_approximate_queries_within_bounds(spark, root):
    items = bronze.enrich_meals(spark, root)
    it = items.toPandas()
    n = len(it)
    freq = {r.alimento: r.itens for r in R.approx_frequent_foods(items).collect()}
    exact = it[it.alimento.notna()].groupby("alimento").size()
    for food, c in exact.items():
        if c >= 0.01 * n:
            assert food in freq and c - 0.001 * n <= freq[food] <= c
        if c < 0.009 * n:
            assert food not in freq
    dated = it[pd.to_datetime(it.data_referencia.where(it.data_referencia.str.match(r"^\d{4}-\d{2}-\d{2}$")), format="%Y-%m-%d", errors="coerce").notna()].copy()
    dated["mes"] = dated.data_referencia.str[:7]
    want = dated.groupby("mes").agg(alimentos=("alimento", "nunique"), sujeitos=("subject_id", "nunique"), itens=("alimento", "size"))
    got = {r.mes: r for r in R.approx_distinct_foods_monthly(items).collect()}
    assert set(got) == set(want.index)
    for mes, w in want.iterrows():
        g = got[mes]
        assert g.itens == w.itens
        for col in ("alimentos", "sujeitos"):
            exact_v, approx_v = w[col], getattr(g, col)
            assert approx_v == exact_v if exact_v < 100 else abs(approx_v - exact_v) <= 0.05 * exact_v


def test_percentiles_are_values_within_rank_bounds(spark, root):
    intake = warehouse.daily_intake(spark, root).cache()
    got = R.approx_calorie_percentiles(intake).collect()
    pdf = intake.toPandas()
    pdf["mes"] = pdf.data_referencia.astype(str).str[:4] + "-" + pdf.data_referencia.astype(str).str[4:6]
    for r in got:
        vals = np.sort(pdf[pdf.mes == r.mes].caloria_consumida.to_numpy())
        assert r.dias == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = q * len(vals)
            tol = 0.01 * len(vals) + 1
            assert lo - tol <= target <= hi + tol
