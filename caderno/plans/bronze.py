"""Query plans from raw note uploads to bronze and enriched tables.

Each public function takes ``(spark, root)``, where ``root`` is a folder holding
``<table>.parquet`` inputs, and returns a lazy DataFrame over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.operators import health as H
from caderno.operators import meals as M
from caderno.operators import notes as N
from caderno.sources import tables
from caderno.sources.lake import default_root, ensure_checkpoint_dir


def parsed_notes(spark: SparkSession, root: str) -> DataFrame:
    """Current notes folded and parsed into sections, checklist and accept or reject decision (one row per note)."""
    return N.parse_notes(N.current_notes(tables.note_files(spark, root)))


def shared_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed notes for tasks, meals and labels, written once to the checkpoint folder.

    For plans with several branches over them (the extraction of reflections
    needs :func:`parsed_notes`).

    Without it each branch (items for the dimension, items for the fact,
    attributes for health) would scan, fold and parse the notes again. The
    checkpoint is reliable (shared storage), so a lost executor does not
    force a re-parse; ``spark.checkpoint.dir`` is used when set.
    """
    ensure_checkpoint_dir(spark, f"{default_root(spark)}/_checkpoints")
    parsed = parsed_notes(spark, root)
    # Keep what tasks, meals and labels need: the checklist and the free (label) sections.
    # Task, meal and reflection sections are dropped, so long reflections are never written.
    labels_only = F.filter(
        "sections", lambda s: ~s["title"].isin(N.TASKS, N.MEALS, N.REFLECTION)
    )
    # Line and section numbers are left out too: the lines stay in order without them.
    entries = F.transform("checklist", lambda e: F.struct(e["title"].alias("title"), e["line"].alias("line"), e["done"].alias("done")))
    trimmed = parsed.select(
        "subject_id", "nome_arquivo", "data_referencia", "uploaded_at",
        labels_only.alias("sections"), entries.alias("checklist"), "reject_reason", "reject_line",
    )
    return trimmed.checkpoint(eager=True)


def current_notes(spark: SparkSession, root: str) -> DataFrame:
    """Latest upload of every (subject, file name), with the day string cut from the name."""
    return N.current_notes(tables.note_files(spark, root))


def fold_text(spark: SparkSession, root: str) -> DataFrame:
    """Folded text of every current note: LF line endings, lower case, no accents."""
    cur = current_notes(spark, root)
    return N.fold_notes(cur).select("subject_id", "nome_arquivo", "folded")


def split_sections(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines of every '## ' section with section and line numbers and the section title."""
    return N.split_sections(parsed_notes(spark, root))


def extract_checklist(spark: SparkSession, root: str) -> DataFrame:
    """Body lines of task and meal sections classified as done, open or not a checklist item."""
    return N.extract_checklist(parsed_notes(spark, root))


def quarantine_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes rejected whole, with the reason and their first offending line."""
    return N.quarantine_notes(parsed_notes(spark, root))


def extract_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Bronze tasks of accepted notes: category, description, effort and done flag."""
    return N.extract_tasks(parsed_notes(spark, root))


def extract_meals(spark: SparkSession, root: str) -> DataFrame:
    """Bronze meals of accepted notes: text, done flag and goal flag."""
    return N.extract_meals(parsed_notes(spark, root))


def extract_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Bronze labels of accepted notes: last 'key: value' per note and key outside task, meal and reflection sections."""
    return N.extract_attributes(parsed_notes(spark, root))


def extract_reflections(spark: SparkSession, root: str) -> DataFrame:
    """Bronze reflections: body of each accepted note's last reflection section, NULL if none."""
    return N.extract_reflections(parsed_notes(spark, root))


def select_done_meals(spark: SparkSession, root: str) -> DataFrame:
    """Done meals with square brackets removed."""
    return M.select_done_meals(extract_meals(spark, root))


def singularize_words(spark: SparkSession, root: str) -> DataFrame:
    """Done meal text with Portuguese plural suffixes turned singular."""
    return M.singularize_words(select_done_meals(spark, root))


def split_meal_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per '+'-separated piece of each done meal."""
    return M.split_meal_items(singularize_words(spark, root))


def split_compound_items(spark: SparkSession, root: str) -> DataFrame:
    """Items joined by 'com' and a number split into parts, with the flag kept."""
    return M.split_compound_items(split_meal_items(spark, root))


_ITEM_OUT = ["subject_id", "nome_arquivo", "ordem", "item_no", "part_no", "quantidade", "unidade", "alimento"]


def extract_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Quantity text, unit code and food of every item part by the four ordered patterns."""
    return M.extract_quantities(split_compound_items(spark, root)).select(*_ITEM_OUT)


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """Quantities as numbers with household measures and minutes converted to base units."""
    q = M.extract_quantities(split_compound_items(spark, root))
    return M.convert_units(q).select(*_ITEM_OUT)


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    """Unit codes renamed to the warehouse unit names."""
    q = M.extract_quantities(split_compound_items(spark, root))
    return M.normalize_units(M.convert_units(q)).select(*_ITEM_OUT)


def enrich_meals(spark: SparkSession, root: str) -> DataFrame:
    """Whole meal enrichment: one typed row per food item of every done meal."""
    return M.enrich_meals(extract_meals(spark, root))


def distinct_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units among the enriched items."""
    return enrich_meals(spark, root).select("unidade").distinct()


def pivot_attributes_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """One row per subject and day with one column per label key."""
    return H.pivot_attributes(extract_attributes(spark, root))


def silver_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Weight and satisfaction per subject and day by string maximum."""
    return H.silver_attributes(extract_attributes(spark, root))


def derive_date_fields(spark: SparkSession, root: str) -> DataFrame:
    """Strict date, yyyyMMdd key and age in that year per subject and day."""
    return H.derive_date_fields(pivot_attributes_dynamic(spark, root), tables.profiles(spark, root))


def clean_weight(spark: SparkSession, root: str) -> DataFrame:
    """Written weight as a number (decimal comma accepted), else NULL."""
    return H.clean_weight(pivot_attributes_dynamic(spark, root))


def _dated_weights(spark: SparkSession, root: str) -> DataFrame:
    pivoted = pivot_attributes_dynamic(spark, root)
    return pivoted.select(
        "subject_id",
        "data_referencia",
        H.strict_date(F.col("data_referencia")).alias("data"),
        H.clean_number(F.col("peso")).alias("peso_kg"),
    ).filter(F.col("data").isNotNull())


def interpolate_weight(spark: SparkSession, root: str) -> DataFrame:
    """Daily weights with gaps filled linearly by elapsed days, per subject."""
    return H.interpolate_weight(_dated_weights(spark, root))


def basal_energy(spark: SparkSession, root: str) -> DataFrame:
    """Basal energy need per subject and day from weight, height and age."""
    prof = tables.profiles(spark, root).select("subject_id", "birth_year", "altura")
    filled = H.interpolate_linear(_dated_weights(spark, root), ["subject_id"], "data", "peso_kg", "peso")
    idade = F.year("data") - F.col("birth_year")
    return filled.join(prof, "subject_id", "left").select(
        "subject_id", "data", H.basal_energy(F.col("peso"), F.col("altura"), idade).alias("caloria_basal")
    )


def enrich_health(spark: SparkSession, root: str) -> DataFrame:
    """Whole health enrichment: one typed row per subject and dated day."""
    return H.enrich_health(extract_attributes(spark, root), tables.profiles(spark, root))


# Same result as current_notes, in plain SQL over the raw uploads table.
CURRENT_NOTES_SQL = """
SELECT subject_id, nome_arquivo,
       split_part(nome_arquivo, '.', 1) AS data_referencia,
       upload_id, uploaded_at, text
FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, nome_arquivo
                               ORDER BY uploaded_at DESC, upload_id DESC) AS rn
  FROM note_files
) WHERE rn = 1
"""
