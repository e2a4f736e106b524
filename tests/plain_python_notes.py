"""A plain, row-at-a-time Python version of the note and meal grammar, for comparison in tests.

It follows the rules one statement at a time on Python strings, with no Spark;
tests run it over every note of a table and compare with the Spark jobs.
"""

import re
from decimal import ROUND_HALF_UP, Decimal

from caderno.functions.text import fold_one

PLURALS = [("aes", "ao"), ("oes", "ao"), ("ens", "em"), ("ies", "ie"), ("eis", "el"),
           ("ps", "p"), ("as", "a"), ("os", "o"), ("es", "e")]
N = r"\d+(?:\.\d+)?"
U = "h|min|g|ml|kg|l|xicara|copo|fatia|scoop"
FACTORS = {"copo": ("ml", 200), "xicara": ("ml", 200), "pratinho": ("g", 250), "prato": ("g", 500),
           "scoop": ("g", 15), "kg": ("g", 1000), "l": ("ml", 1000)}
NAMES = {"h": "hora", "g": "grama", "ml": "mililitro", "un": "unidade"}


def sections(folded):
    out = []
    for i, piece in enumerate(folded.split("## ")):
        lines = [ln for ln in piece.split("\n") if any(not c.isspace() for c in ln)]
        if lines:
            out.append((i, lines[0].replace("#", "").strip(), lines))
    return out


def checklist(secs):
    out = []
    for no, title, lines in secs:
        if title not in ("tarefas", "nutricao"):
            continue
        for j, line in enumerate(lines[1:], 1):
            done = True if "- [x]" in line else (False if "- [ ]" in line else None)
            item = None
            if done is not None:
                item = (line.removeprefix("- [x]") if done else line.removeprefix("- [ ]")).strip()
            out.append((no, j, title, line, done, item))
    return out


def parse(text):
    secs = sections(fold_one(text))
    cl = checklist(secs)
    reject = None
    for no, j, title, line, done, item in cl:
        if done is None:
            reject = ("not_a_checklist", line)
            break
        if title == "tarefas" and ":" not in item:
            reject = ("task_without_colon", line)
            break
    return secs, cl, reject


def tasks(cl):
    out = []
    for k, (no, j, title, line, done, item) in enumerate(c for c in cl if c[2] == "tarefas"):
        cat, rest = item.split(":", 1)
        rest = rest.strip()
        tok = rest.split(" ")[-1]
        if tok in ("+", "++", "+++"):
            out.append((k, done, cat.strip(), rest[: len(rest) - len(tok)].strip(), len(tok)))
        else:
            out.append((k, done, cat.strip(), rest, None))
    return out


def meals(cl):
    return [(k, done, item.startswith("["), item) for k, (_, _, _, _, done, item) in enumerate(c for c in cl if c[2] == "nutricao")]


def attributes(secs):
    last = {}
    for no, title, lines in secs:
        if title in ("tarefas", "nutricao", "reflexao"):
            continue
        for line in lines:
            if ":" in line:
                k, v = line.split(":", 1)
                last[k.strip()] = v.strip()
    return last


def reflection(secs):
    refl = [lines for no, title, lines in secs if title == "reflexao"]
    return "\n".join(refl[-1][1:]) if refl else None


def singular(text):
    for suf, rep in PLURALS:
        text = re.sub(suf + r"\Z", rep, text)
    for suf, rep in PLURALS:
        text = re.sub(suf + r"(?= )", rep, text)
    return text


def quantity(item):
    m = re.search(rf"({N})\s*({U}|pratinho|prato)\s+(?:de|com)?\s*(.+)", item)
    if m:
        return m.group(1), m.group(2), m.group(3).strip()
    m = re.search(rf"({N})\s+(.+)", item)
    if m:
        return m.group(1), "un", m.group(2).strip()
    m = re.search(rf"(.+)\s*-\s*({N})\s*({U})?", item)
    if m:
        return m.group(2), m.group(3), m.group(1).strip()
    return "1", "un", (item if item != "" else None)


def convert(q, unit):
    q = float(q)
    if unit == "min":
        return float(Decimal(repr(q / 60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), "h"
    if unit in FACTORS:
        base, f = FACTORS[unit]
        return q * f, base
    return q, unit


def items(meal_rows):
    """meal_rows: (ordem, foi_feito, eh_meta, descricao) -> (ordem, item_no, part_no, flag, q, unit, food)."""
    out = []
    for ordem, done, meta, desc in meal_rows:
        if not done:
            continue
        text = singular(desc.replace("[", "").replace("]", ""))
        for item_no, piece in enumerate(text.split("+")):
            piece = piece.strip()
            flag = re.search(r"\s+com\s+\d", piece) is not None
            parts = [p.strip() for p in piece.split("com")] if flag else [piece]
            for part_no, part in enumerate(parts):
                q, unit, food = quantity(part)
                qq, unit = convert(q, unit)
                out.append((ordem, item_no, part_no, flag, qq, NAMES.get(unit, unit), food))
    return out
