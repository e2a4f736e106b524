"""Notes to bronze tables: current versions, folding, sections, checklists, extraction.

Design: after :func:`current_notes` (one shuffle, keyed by subject and file
name) every step is row-local. A note is parsed once into array columns
(``sections`` and ``checklist``) with Spark's higher-order functions, the
accept/reject decision is an ``exists``-style test over those arrays, and each
bronze table is a generator (``posexplode``/``inline``) over the parsed row.
So the parse never shuffles, a hot subject costs nothing extra, and a long
note stays one row processed by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.functions.text import fold_text as _fold, has_non_ws, strip_ws

NOTE_KEY = ["subject_id", "nome_arquivo"]
CHECKLIST_TITLES = ["tarefas", "nutricao"]
TASKS, MEALS, REFLECTION = "tarefas", "nutricao", "reflexao"
DONE_MARK, OPEN_MARK = "- [x]", "- [ ]"


def current_notes(note_files: DataFrame) -> DataFrame:
    """Latest upload per (subject_id, nome_arquivo); ties go to the greatest upload_id.

    ``max_by`` over a struct keeps one partial aggregate per key on the map
    side, so redelivered copies and older uploads are dropped before the
    shuffle. Identical repeated rows share an upload_id and collapse.
    """
    latest = note_files.groupBy(*NOTE_KEY).agg(
        F.max_by(
            F.struct("upload_id", "uploaded_at", "text"),
            F.struct("uploaded_at", "upload_id"),
        ).alias("u")
    )
    return latest.select(
        "subject_id",
        "nome_arquivo",
        F.substring_index("nome_arquivo", ".", 1).alias("data_referencia"),
        F.col("u.upload_id").alias("upload_id"),
        F.col("u.uploaded_at").alias("uploaded_at"),
        F.col("u.text").alias("text"),
    )


def fold_notes(current: DataFrame) -> DataFrame:
    """Add ``folded``: LF line endings, lower case, accents stripped by NFKD."""
    return current.withColumn("folded", _fold(F.col("text")))


def _title_of(first_line: Column) -> Column:
    return strip_ws(F.replace(first_line, F.lit("#"), F.lit("")))


def _sections(folded: Column) -> Column:
    """array<struct<section_no, title, lines>> of a folded text, blank lines removed."""
    pieces = F.split(folded, "## ", -1)
    numbered = F.transform(
        pieces,
        lambda piece, i: F.struct(
            i.alias("section_no"),
            F.filter(F.split(piece, "\n", -1), lambda line: has_non_ws(line)).alias("lines"),
        ),
    )
    kept = F.filter(numbered, lambda s: F.size(s["lines"]) > 0)
    return F.transform(
        kept,
        lambda s: F.struct(
            s["section_no"].alias("section_no"),
            _title_of(s["lines"][0]).alias("title"),
            s["lines"].alias("lines"),
        ),
    )


def _checklist_entry(section: Column, line: Column, line_no: Column) -> Column:
    done = F.when(line.contains(DONE_MARK), F.lit(True)).when(line.contains(OPEN_MARK), F.lit(False))
    return F.struct(
        section["section_no"].alias("section_no"),
        line_no.alias("line_no"),
        section["title"].alias("title"),
        line.alias("line"),
        done.alias("done"),
    )


def _item(line: Column, done: Column) -> Column:
    """Text of a checklist line without its leading mark; NULL for a line without any mark.

    Taken after the lines have become rows, where it is compiled; inside the arrays it would be interpreted.
    """
    unmarked = F.when(
        done & line.startswith(DONE_MARK), F.substring(line, len(DONE_MARK) + 1, 1 << 30)
    ).when(~done & line.startswith(OPEN_MARK), F.substring(line, len(OPEN_MARK) + 1, 1 << 30))
    return F.when(done.isNotNull(), strip_ws(F.coalesce(unmarked, line)))


def _checklist(sections: Column) -> Column:
    """Body lines of task and meal sections, in (section_no, line_no) order."""
    listed = F.filter(sections, lambda s: s["title"].isin(*CHECKLIST_TITLES))
    per_section = F.transform(
        listed,
        lambda s: F.filter(
            F.transform(s["lines"], lambda line, j: _checklist_entry(s, line, j)),
            lambda e: e["line_no"] >= 1,
        ),
    )
    return F.flatten(per_section)


def _offence(entry: Column) -> Column:
    # Marks hold no colon, so the line has one exactly when its item has.
    return entry["done"].isNull() | (
        (entry["title"] == TASKS) & ~entry["line"].contains(":")
    )


def parse_notes(current: DataFrame) -> DataFrame:
    """Fold and parse current notes into one row per note with its sections and accept or reject decision.

    Columns: subject_id, nome_arquivo, data_referencia, uploaded_at, sections,
    checklist, reject_reason, reject_line (both NULL for accepted notes).
    """
    folded = fold_notes(current).select(
        "subject_id", "nome_arquivo", "data_referencia", "uploaded_at", "folded"
    )
    parsed = folded.select(
        "subject_id",
        "nome_arquivo",
        "data_referencia",
        "uploaded_at",
        _sections(F.col("folded")).alias("sections"),
    ).withColumn("checklist", _checklist(F.col("sections")))
    # A column of its own, so that the checklist is searched once.
    first_bad = F.col("first_bad")
    parsed = parsed.withColumn("first_bad", F.try_element_at(F.filter("checklist", _offence), F.lit(1)))
    return parsed.withColumn(
        "reject_reason",
        F.when(
            first_bad.isNotNull(),
            F.when(first_bad["done"].isNull(), F.lit("not_a_checklist")).otherwise(
                F.lit("task_without_colon")
            ),
        ),
    ).withColumn("reject_line", first_bad["line"]).drop("first_bad")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def _if_accepted(values: Column) -> Column:
    """``values`` for accepted notes, NULL (so a generator emits nothing) for rejected ones.

    Selecting inside the generator instead of with a ``filter`` matters: a
    filter would be pushed below the parse projection with the parse
    expressions substituted into it, and every row would be parsed twice.
    """
    return F.when(F.col("reject_reason").isNull(), values)


def split_sections(parsed: DataFrame) -> DataFrame:
    """One row per kept line: section_no, line_no, title and the unchanged line."""
    sections = parsed.select(*NOTE_KEY, F.explode("sections").alias("s"))
    return sections.select(
        *NOTE_KEY,
        F.col("s.section_no").cast("int").alias("section_no"),
        F.posexplode("s.lines").alias("line_no", "line"),
        F.col("s.title").alias("title"),
    ).select(
        *NOTE_KEY,
        "section_no",
        F.col("line_no").cast("int").alias("line_no"),
        "title",
        "line",
    )


def extract_checklist(parsed: DataFrame) -> DataFrame:
    """Body lines of task and meal sections with done (true/false/NULL) and item text."""
    return parsed.select(*NOTE_KEY, F.inline("checklist")).select(
        *NOTE_KEY,
        F.col("section_no").cast("int").alias("section_no"),
        F.col("line_no").cast("int").alias("line_no"),
        "title",
        "done",
        _item(F.col("line"), F.col("done")).alias("item"),
    )


def quarantine_notes(parsed: DataFrame) -> DataFrame:
    """Rejected notes with the reason and line of their first offending checklist line."""
    reject = F.struct(F.col("reject_reason").alias("reason"), F.col("reject_line").alias("line"))
    return parsed.select(
        *NOTE_KEY, F.inline(F.when(F.col("reject_reason").isNotNull(), F.array(reject)))
    )


def _section_items(parsed: DataFrame, title: str) -> DataFrame:
    items = F.filter("checklist", lambda e: e["title"] == title)
    rows = parsed.select(
        *NOTE_KEY, "data_referencia", F.posexplode(_if_accepted(items)).alias("ordem", "e")
    )
    done = F.col("e.done")
    return rows.select(
        *NOTE_KEY, "data_referencia", "ordem", done.alias("done"), _item(F.col("e.line"), done).alias("item")
    )


def extract_tasks(parsed: DataFrame) -> DataFrame:
    """Bronze task table: category, description and trailing-plus effort of each task item."""
    rows = _section_items(parsed, TASKS)
    item = F.col("item")
    colon = F.instr(item, ":")
    rest = strip_ws(item.substr(colon + 1, F.lit(1 << 30)))
    token = F.substring_index(rest, " ", -1)
    is_effort = token.isin("+", "++", "+++")
    return rows.select(
        *NOTE_KEY,
        F.col("ordem").cast("bigint").alias("ordem"),
        "data_referencia",
        F.col("done").alias("foi_feito"),
        strip_ws(item.substr(F.lit(1), colon - 1)).alias("categoria"),
        F.when(is_effort, strip_ws(rest.substr(F.lit(1), F.length(rest) - F.length(token))))
        .otherwise(rest)
        .alias("descricao"),
        F.when(is_effort, F.length(token).cast("bigint")).alias("quantidade_esforco"),
    )


def extract_meals(parsed: DataFrame) -> DataFrame:
    """Bronze meal table: each meal item with its done flag and goal flag (``[...]``)."""
    rows = _section_items(parsed, MEALS)
    return rows.select(
        *NOTE_KEY,
        F.col("ordem").cast("bigint").alias("ordem"),
        "data_referencia",
        F.col("done").alias("foi_feito"),
        F.col("item").startswith("[").alias("eh_meta"),
        F.col("item").alias("descricao"),
    )


def extract_attributes(parsed: DataFrame) -> DataFrame:
    """Bronze attribute table: ``key: value`` lines outside task, meal and reflection sections.

    The last line of a key within a note wins. Lines are numbered, sorted by
    (key, position) inside the row and the last of each key kept, so the
    dedup needs no shuffle.
    """
    free = F.filter(
        "sections", lambda s: ~s["title"].isin(TASKS, MEALS, REFLECTION)
    )
    labelled = F.flatten(
        F.transform(
            free,
            lambda s: F.transform(
                F.filter(s["lines"], lambda line: line.contains(":")),
                lambda line: F.struct(
                    strip_ws(F.substring_index(line, ":", 1)).alias("tipo"),
                    line.alias("line"),
                ),
            ),
        )
    )
    positioned = F.transform(
        labelled,
        lambda e, i: F.struct(e["tipo"].alias("tipo"), i.alias("pos"), e["line"].alias("line")),
    )
    rows = parsed.select(
        *NOTE_KEY, "data_referencia", _if_accepted(F.array_sort(positioned)).alias("labels")
    )
    last_per_key = F.filter(
        "labels",
        lambda e, i: F.coalesce(
            F.try_element_at(F.col("labels"), i + 2)["tipo"] != e["tipo"], F.lit(True)
        ),
    )
    exploded = rows.select(*NOTE_KEY, "data_referencia", F.inline(last_per_key))
    line = F.col("line")
    return exploded.select(
        *NOTE_KEY,
        "data_referencia",
        "tipo",
        strip_ws(line.substr(F.instr(line, ":") + 1, F.lit(1 << 30))).alias("valor"),
    )


def extract_reflections(parsed: DataFrame) -> DataFrame:
    """Bronze reflection table: body of the note's last ``reflexao`` section, or NULL."""
    last = F.try_element_at(
        F.filter("sections", lambda s: s["title"] == REFLECTION), F.lit(-1)
    )
    body = F.when(
        last.isNotNull(),
        F.array_join(F.slice(last["lines"], 2, F.greatest(F.size(last["lines"]) - 1, F.lit(0))), "\n"),
    )
    one_row = F.array(F.struct(body.alias("descricao")))
    return parsed.select(*NOTE_KEY, "data_referencia", F.inline(_if_accepted(one_row)))
