"""The Spark note and meal jobs agree with a plain Python version over every note of a table."""

import os

import pytest

from caderno.operators import meals as M
from caderno.operators import notes as N
from caderno.sources import tables

import plain_python_notes as P


# "odd" is the small copy of the tables with NULLs, repeated rows and repeated keys.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed_pair(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    current = N.current_notes(tables.note_files(spark, root)).cache()
    parsed = N.parse_notes(current).cache()
    notes = {(r.subject_id, r.nome_arquivo): r.text for r in current.collect()}
    plain = {k: P.parse(t) for k, t in notes.items()}
    return parsed, plain


def _accepted(plain):
    return {k: v for k, v in plain.items() if v[2] is None}


def test_rejects(parsed_pair):
    parsed, plain = parsed_pair
    got = {(r.subject_id, r.nome_arquivo): (r.reason, r.line) for r in N.quarantine_notes(parsed).collect()}
    want = {k: v[2] for k, v in plain.items() if v[2] is not None}
    assert got == want


def test_sections(parsed_pair):
    parsed, plain = parsed_pair
    got = sorted(tuple(r) for r in N.split_sections(parsed).collect())
    want = sorted(
        (s, f, no, j, title, line)
        for (s, f), (secs, _, _) in plain.items()
        for no, title, lines in secs
        for j, line in enumerate(lines)
    )
    assert got == want


def test_tasks_meals_attributes_reflections(parsed_pair):
    parsed, plain = parsed_pair
    acc = _accepted(plain)
    got_t = sorted((r.subject_id, r.nome_arquivo, r.ordem, r.foi_feito, r.categoria, r.descricao, r.quantidade_esforco) for r in N.extract_tasks(parsed).collect())
    want_t = sorted((s, f, *t) for (s, f), (_, cl, _) in acc.items() for t in P.tasks(cl))
    assert got_t == want_t
    got_m = sorted((r.subject_id, r.nome_arquivo, r.ordem, r.foi_feito, r.eh_meta, r.descricao) for r in N.extract_meals(parsed).collect())
    want_m = sorted((s, f, *m) for (s, f), (_, cl, _) in acc.items() for m in P.meals(cl))
    assert got_m == want_m
    got_a = sorted((r.subject_id, r.nome_arquivo, r.tipo, r.valor) for r in N.extract_attributes(parsed).collect())
    want_a = sorted((s, f, k, v) for (s, f), (secs, _, _) in acc.items() for k, v in P.attributes(secs).items())
    assert got_a == want_a
    got_r = sorted(((r.subject_id, r.nome_arquivo, r.descricao) for r in N.extract_reflections(parsed).collect()), key=repr)
    want_r = sorted(((s, f, P.reflection(secs)) for (s, f), (secs, _, _) in acc.items()), key=repr)
    assert got_r == want_r


def test_items(parsed_pair):
    parsed, plain = parsed_pair
    acc = _accepted(plain)
    got = sorted(
        ((r.subject_id, r.nome_arquivo, r.ordem, r.item_no, r.part_no, r.tem_com_com_digito, r.quantidade, r.unidade, r.alimento)
         for r in M.enrich_meals(N.extract_meals(parsed)).collect()),
        key=repr,
    )
    want = sorted(
        ((s, f, *i) for (s, f), (_, cl, _) in acc.items() for i in P.items(P.meals(cl))),
        key=repr,
    )
    assert len(got) == len(want)
    assert got == want
