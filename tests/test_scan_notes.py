"""Scanning a folder of Markdown note files gives the upload-table shape the jobs read."""

import os

from caderno.operators import notes as N
from caderno.sources.notes_files import scan_notes


def _write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_scan_folder_of_notes(spark, scratch_dir):
    base = os.path.join(scratch_dir, "notas")
    # The note texts below are made up for the test; one file holds bytes that are not UTF-8.
    _write(os.path.join(base, "42"), "2024-03-05.md", "## Tarefas\r\n- [x] Casa: varrer +\r\n".encode())
    _write(os.path.join(base, "42"), "2024-03-05.2.md", "---\npeso: 80,5\n---\n".encode())
    _write(os.path.join(base, "42"), "notas 2024-03-06.md", "## Reflexão\nBom dia.\n".encode())
    _write(os.path.join(base, "42"), "lixo.md", b"\xff\xfe peso: 1\n")
    _write(os.path.join(base, "42"), "ignorar.txt", b"nao e nota")
    _write(os.path.join(base, "sem-sujeito"), "2024-03-07.md", b"## Tarefas\n")
    uploads, rejects = scan_notes(spark, os.path.join(base, "*"))
    rows = {r.nome_arquivo: r for r in uploads.collect()}
    assert set(rows) == {"2024-03-05.md", "2024-03-05.2.md", "notas 2024-03-06.md"}
    assert rows["2024-03-05.md"].text.startswith("## Tarefas\r\n")
    assert {r.subject_id for r in rows.values()} == {42}
    assert sorted((r.nome_arquivo, r.reason) for r in rejects.collect()) == [
        ("2024-03-07.md", "no_subject"),
        ("lixo.md", "invalid_utf8"),
    ]
    parsed = N.parse_notes(N.current_notes(uploads))
    tasks = N.extract_tasks(parsed).collect()
    assert [(t.data_referencia, t.categoria, t.descricao, t.quantidade_esforco) for t in tasks] == [
        ("2024-03-05", "casa", "varrer", 1)
    ]
    days = {r.nome_arquivo: r.data_referencia for r in N.current_notes(uploads).collect()}
    assert days["notas 2024-03-06.md"] == "notas 2024-03-06"


def test_scan_with_given_subject(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "um")
    _write(folder, "2024-01-01.md", b"## Nutricao\n- [x] 2 ovos\n")
    uploads, rejects = scan_notes(spark, folder, subject_id=7)
    assert [(r.subject_id, r.nome_arquivo) for r in uploads.collect()] == [(7, "2024-01-01.md")]
    assert rejects.count() == 0
