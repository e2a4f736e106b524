"""Hand-traced example notes and a stub food dimension, shared by tests.

All note content is invented for the tests.
"""

import datetime as dt

NOTE_06 = """---
peso: 80,0
satisfacao: 4
---
## Tarefas
- [x] Estudo: ler capítulo ++
- [ ] Casa: lavar louça

## Nutrição
- [x] [2 ovos + 1 copo de leite]
- [x] 1 prato de arroz com 150g de frango
- [x] academia - 90min
- [ ] 1 fatia de bolo

## Reflexão
Dia produtivo.
"""

NOTE_07 = "---\npeso:\n---\n## Nutrição\n- [x] 3 ovos\n- [x] 100g de ovo\n\n## Reflexão\nOk.\n"
NOTE_08 = "## Tarefas\n- [x] sem categoria\n\n## Reflexão\nNada.\n"
NOTE_10 = "---\npeso: 82,0\n---\n## Reflexão\nFim.\n"

SUBJECT = 1

NOTE_SCHEMA = "upload_id BIGINT, subject_id BIGINT, nome_arquivo STRING, text STRING, uploaded_at TIMESTAMP"
PROFILE_SCHEMA = (
    "subject_id BIGINT, birth_year INT, altura BIGINT, sexo STRING, atividade STRING, updated_at TIMESTAMP"
)


def note_rows():
    t = dt.datetime(2026, 7, 11, 8, 0, 0)
    return [
        (1, SUBJECT, "2026-07-06.md", NOTE_06, t),
        (2, SUBJECT, "2026-07-07.md", NOTE_07, t),
        (3, SUBJECT, "2026-07-08.md", NOTE_08, t),
        (4, SUBJECT, "2026-07-10.md", NOTE_10, t),
    ]


def profile_rows():
    return [(SUBJECT, 2003, 180, "M", "Academia", dt.datetime(2026, 1, 1))]


def stub_dimension_rows():
    """(name, unit, reference quantity, kcal, protein) per reference quantity."""
    return [
        ("ovo", "unidade", 1, 70, 6),
        ("leite", "mililitro", 100, 60, 3),
        ("arroz", "grama", 100, 130, 3),
        ("frango", "grama", 100, 165, 31),
        ("academia", "hora", 1, -300, 0),
    ]
