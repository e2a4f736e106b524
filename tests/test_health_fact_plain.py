"""The health fact at table scale agrees with a plain pandas version built from the same bronze rows."""

import datetime as dt
import hashlib
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from caderno.functions.text import fold_one
from caderno.plans import bronze, warehouse
from caderno.sources import tables

REF_QTY = {"unidade": 1, "hora": 1, "fatia": 1, "grama": 100, "mililitro": 100}
NUTRIENTS = ["proteina", "gordura", "carboidrato", "caloria"]


def key(text):
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def strict(day):
    if day is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        return None
    try:
        return dt.date.fromisoformat(day)
    except ValueError:
        return None


def clean(v):
    if v is None:
        return None
    t = v.strip().replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def r2(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def plain_health_fact(items, attrs, catalog, profiles):
    # Food dimension: stored rows plus one pending row per new food with its leading unit.
    named = items[items.alimento.notna()]
    counts = named.groupby(["alimento", named.unidade.fillna("\0")]).size().reset_index(name="n")
    counts["unidade"] = counts.unidade.replace("\0", None)
    counts["_null"] = counts.unidade.isna()
    counts = counts.sort_values(["alimento", "n", "_null", "unidade"], ascending=[True, False, True, True], na_position="last")
    lead = counts.groupby("alimento").head(1)
    known = set(catalog.nome_alimento.dropna())
    new = lead[~lead.alimento.isin(known)]
    dim = [tuple(r) for r in catalog[["id_alimento", "nome_alimento", "unidade_de_medida", "quantidade_referencia", *NUTRIENTS]].itertuples(index=False)]
    dim += [(key(r.alimento), r.alimento, r.unidade, REF_QTY.get(r.unidade), None, None, None, None) for r in new.itertuples()]
    best = {}
    for row in dim:
        if row[1] is None or row[2] is None or row[0] is None or pd.isna(row[0]):
            continue
        k = (row[1], row[2])
        if k not in best or row[0] < best[k][0]:
            best[k] = row
    # Diet fact per item.
    fact = []
    for it in items.itertuples():
        d = strict(it.data_referencia)
        dkey = int(d.strftime("%Y%m%d")) if d else None
        m = best.get((it.alimento, it.unidade)) if it.alimento is not None and it.unidade is not None else None
        vals = [None] * 4
        if m is not None and m[3] is not None and not pd.isna(m[3]) and m[3] != 0:
            vals = [None if (v is None or pd.isna(v)) else float(v) * it.quantidade / float(m[3]) for v in m[4:]]
        # Ids as text: 60-bit keys do not survive a float column.
        fact.append((it.subject_id, dkey, None if m is None else str(int(m[0])), it.quantidade, *vals))
    fact = pd.DataFrame(fact, columns=["subject_id", "dk", "id", "q", *NUTRIENTS])
    # Enriched attributes: greatest file name wins per subject, day and key; dated days only.
    pv = {}
    for a in attrs.sort_values("nome_arquivo").itertuples():
        if a.tipo in ("peso", "satisfacao", "sono", "humor"):
            pv.setdefault((a.subject_id, a.data_referencia), {})[a.tipo] = a.valor
        else:
            pv.setdefault((a.subject_id, a.data_referencia), {})
    prof = {r.subject_id: r for r in profiles.itertuples()}
    rows = []
    for (s, day), labels in pv.items():
        d = strict(day)
        if d is not None:
            rows.append((s, d, clean(labels.get("peso"))))
    health = pd.DataFrame(rows, columns=["subject_id", "d", "w"]).sort_values(["subject_id", "d"])
    out = []
    for s, g in health.groupby("subject_id"):
        known_pts = [(d, w) for d, w in zip(g.d, g.w) if w is not None and not pd.isna(w)]
        p = prof.get(s)
        activity = fold_one(p.atividade) if p is not None and isinstance(p.atividade, str) else None
        activity = activity if activity is not None else "academia"
        act_ids = {str(int(r[0])) for r in dim if r[1] == activity and r[0] is not None and not pd.isna(r[0])}
        for d, w in zip(g.d, g.w):
            if w is None or pd.isna(w):
                before = [(dd, ww) for dd, ww in known_pts if dd < d]
                after = [(dd, ww) for dd, ww in known_pts if dd > d]
                if not before:
                    w = None
                elif not after:
                    w = before[-1][1]
                else:
                    (d0, v0), (d1, v1) = before[-1], after[0]
                    w = v0 + (v1 - v0) * (d - d0).days / (d1 - d0).days
            birth = None if p is None or pd.isna(p.birth_year) else int(p.birth_year)
            height = None if p is None or pd.isna(p.altura) or p.altura in (1, 2) else int(p.altura)
            age = None if birth is None else d.year - birth
            basal = None if None in (w, height, age) else (10 * w + 6.25 * height - 5 * age + 5) * 1.2
            dk = int(d.strftime("%Y%m%d"))
            day_rows = fact[(fact.subject_id == s) & (fact.dk == dk)]
            neg = day_rows[day_rows.caloria < 0]
            pos = day_rows[day_rows.caloria > 0]
            act = day_rows[day_rows.id.isin(act_ids)]
            exercise = abs(neg.caloria.sum()) if len(neg) else 0.0
            consumed = abs(pos.caloria.sum()) if len(pos) else 0.0
            protein = abs(pos.proteina.sum()) if len(pos) else 0.0
            hours = act.q.sum() if len(act) else None
            total = None if basal is None else basal + exercise
            out.append((s, dk, r2(w), r2(basal), r2(consumed), r2(total), r2(None if total is None else consumed - total),
                        r2(hours), r2(protein), r2(None if w is None else 1.8 * w)))
    return out


# "odd" is the small copy of the tables with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_health_fact_matches_plain_version(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    items = bronze.enrich_meals(spark, root).toPandas()
    attrs = bronze.extract_attributes(spark, root).toPandas()
    catalog = tables.food_catalog(spark, root).toPandas()
    profiles = tables.profiles(spark, root).toPandas()
    items = items.astype(object).where(items.notna(), None)
    want = {r[:2]: r[2:] for r in plain_health_fact(items, attrs, catalog, profiles)}
    got = {
        (r.subject_id, r.data_referencia): (r.peso, r.caloria_basal, r.caloria_consumida, r.caloria_total,
                                            r.caloria_superavit, r.horas_academia, r.proteina_consumida, r.meta_proteina)
        for r in warehouse.build_health_fact(spark, root).collect()
    }
    assert set(got) == set(want)
    bad = []
    for k, g in got.items():
        for a, b in zip(g, want[k]):
            if (a is None) != (b is None) or (a is not None and abs(a - b) > 0.0100001):
                bad.append((k, g, want[k]))
                break
    assert not bad, bad[:3]
