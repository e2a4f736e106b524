"""Batch jobs that write the layered tables: ingestion, enrichment and the warehouse build.

Each job reads its inputs, writes every result through :class:`Lake` (one
atomic snapshot per table) and returns ``(table_name, row_count)`` rows.
Ingestion keeps a progress ledger keyed by a fingerprint of its input, so a
job stopped part-way resumes from the tables it already committed and a
repeated run over the same uploads is a no-op that reports the same counts.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.operators import catalog as C
from caderno.operators import dimensions as D
from caderno.operators import facts as FT
from caderno.operators import health as H
from caderno.operators import meals as M
from caderno.operators import insights as I
from caderno.operators import notes as N
from caderno.operators import similar_names as SN
from caderno.plans import catalog as CP
from caderno.plans import monthly_facts as MF
from caderno.plans import warehouse as W
from caderno.sources import tables
from caderno.sources.lake import Lake, default_root

BRONZE_TABLES = ["notas_tarefas", "notas_nutricao", "notas_atributos", "notas_introspeccao", "rejects"]
_EXTRACTORS = {
    "notas_tarefas": N.extract_tasks,
    "notas_nutricao": N.extract_meals,
    "notas_atributos": N.extract_attributes,
    "notas_introspeccao": N.extract_reflections,
    "rejects": N.quarantine_notes,
}
UPLOADS = "upload_id BIGINT, subject_id BIGINT, nome_arquivo STRING, text STRING, uploaded_at TIMESTAMP"
FILE_KEY = ["subject_id", "nome_arquivo"]
PROGRESS = "ingest_progress"
WATERMARK = "ingest_watermark"
COUNTS_SCHEMA = "table_name STRING, row_count BIGINT"


class IngestStopped(RuntimeError):
    """Raised when an ingestion is stopped on purpose after some tables were committed."""


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(t, int(n)) for t, n in rows], COUNTS_SCHEMA)


def input_fingerprint(note_files: DataFrame) -> str:
    """Order-independent fingerprint of an upload set (count, greatest time, hash sum)."""
    row = note_files.agg(
        F.count(F.lit(1)).alias("n"),
        F.max("uploaded_at").cast("string").alias("t"),
        F.sum(F.xxhash64("upload_id", "subject_id", "nome_arquivo", "uploaded_at", "text") % 1000000007).alias("h"),
    ).first()
    return hashlib.sha1(f"{row['n']}|{row['t']}|{row['h']}".encode()).hexdigest()


def _progress(lake: Lake, run_key: str) -> dict[str, int]:
    if not lake.exists("control", PROGRESS):
        return {}
    rows = lake.read("control", PROGRESS).filter(F.col("run_key") == run_key).collect()
    # A table that another run has replaced since then is not done any more.
    return {r["table_name"]: r["row_count"] for r in rows if r["version"] == _version(lake, r["table_name"])}


def _version(lake: Lake, table: str) -> str:
    """Folder of the bronze table's current version, empty for a table never written."""
    return lake.location("bronze", table) if lake.exists("bronze", table) else ""


def _record(lake: Lake, run_key: str, table: str, rows: int) -> None:
    done = lake.spark.createDataFrame(
        [(run_key, table, int(rows), _version(lake, table))],
        "run_key STRING, table_name STRING, row_count BIGINT, version STRING",
    )
    lake.append(done, "control", PROGRESS)


def bronze_table(lake: Lake, table: str) -> DataFrame:
    """A bronze table; without any rows yet, an empty one with its columns."""
    if lake.exists("bronze", table):
        return lake.read("bronze", table)
    uploads = lake.spark.createDataFrame([], UPLOADS)
    return _EXTRACTORS[table](N.parse_notes(N.current_notes(uploads)))


def ingest_notes_job(
    spark: SparkSession, note_files: DataFrame, lake: Lake, stop_after: int | None = None
) -> DataFrame:
    """Uploads to the four bronze tables and the rejects table, resumable per table.

    The parsed notes are persisted once and fan out to five projections. A
    table whose result is empty is not published (its previous snapshot stays).
    ``stop_after`` stops the job after that many newly committed tables.
    """
    run_key = input_fingerprint(note_files)
    done = _progress(lake, run_key)
    parsed = N.parse_notes(N.current_notes(note_files)).persist(StorageLevel.MEMORY_AND_DISK)
    committed = 0
    try:
        for table in BRONZE_TABLES:
            if table in done:
                continue
            if stop_after is not None and committed >= stop_after:
                raise IngestStopped(f"stopped before {table}")
            rows = lake.commit(_EXTRACTORS[table](parsed), "bronze", table, skip_empty=True)
            _record(lake, run_key, table, rows)
            done[table] = rows
            committed += 1
    finally:
        parsed.unpersist()
    _store_watermark(spark, lake, note_files.agg(F.max("uploaded_at")).first()[0])
    return _counts(spark, [(t, done[t]) for t in BRONZE_TABLES])


def _store_watermark(spark: SparkSession, lake: Lake, newest) -> None:
    """Record the greatest upload time processed, for later incremental runs."""
    if newest is None:
        return
    lake.commit(spark.createDataFrame([(newest,)], "last_uploaded_at TIMESTAMP"), "control", WATERMARK)


def incremental_ingest(spark: SparkSession, note_files: DataFrame, lake: Lake) -> DataFrame:
    """Apply only uploads newer than the stored watermark, replacing changed files' rows.

    For every file with a newer upload, its bronze and reject rows are
    removed (anti-join on the file key) and the rows of its newest upload are
    added; each table is then committed as a new snapshot. The watermark is
    stored last, so a stopped run is simply repeated: replacing by file key is
    idempotent.
    """
    mark = None
    if lake.exists("control", WATERMARK):
        mark = lake.read("control", WATERMARK).agg(F.max("last_uploaded_at")).first()[0]
    later = note_files if mark is None else note_files.filter(F.col("uploaded_at") > F.lit(mark))
    later = later.persist(StorageLevel.MEMORY_AND_DISK)
    newest = later.agg(F.max("uploaded_at")).first()[0]
    if newest is None:
        later.unpersist()
        return _counts(spark, [(t, lake.count("bronze", t)) for t in BRONZE_TABLES])
    parsed = N.parse_notes(N.current_notes(later)).persist(StorageLevel.MEMORY_AND_DISK)
    changed = later.select(*FILE_KEY).distinct()
    out = []
    for table in BRONZE_TABLES:
        fresh = _EXTRACTORS[table](parsed)
        if lake.exists("bronze", table):
            kept = lake.read("bronze", table).join(changed, FILE_KEY, "left_anti")
            fresh = kept.unionByName(fresh)
        out.append((table, lake.commit(fresh, "bronze", table)))
    _store_watermark(spark, lake, newest)
    parsed.unpersist()
    later.unpersist()
    return _counts(spark, out)


def enrich_notes_job(spark: SparkSession, lake: Lake, profiles: DataFrame) -> DataFrame:
    """Meal and health enrichment as two independent jobs over the bronze snapshots.

    If one fails, the other is still written, and the failure is raised afterwards.
    """
    meals = bronze_table(lake, "notas_nutricao").select(
        "subject_id", "nome_arquivo", "ordem", "data_referencia", "foi_feito", "eh_meta", "descricao"
    )
    attrs = bronze_table(lake, "notas_atributos").select(
        "subject_id", "nome_arquivo", "data_referencia", "tipo", "valor"
    )
    results = {
        "notas_nutricao_enriquecida": lambda: M.enrich_meals(meals),
        "notas_atributos_enriquecido": lambda: H.enrich_health(attrs, profiles),
    }
    out, failures = [], []
    for table, result in results.items():
        try:
            out.append((table, lake.commit(result(), "bronze", table)))
        except Exception as failure:
            failures.append(failure)
    if failures:
        raise ExceptionGroup("enrichment failed", failures)
    return _counts(spark, out)


def publish_tasks_job(lake: Lake) -> list[tuple[str, int]]:
    """Copy the bronze task table to the silver and gold layers by full refresh."""
    tasks = bronze_table(lake, "notas_tarefas")
    return [
        ("silver.notas_tarefas", lake.commit(tasks, "silver", "notas_tarefas")),
        ("gold.notas_tarefas", lake.commit(tasks, "gold", "notas_tarefas")),
    ]


def warehouse_run_job(
    spark: SparkSession,
    lake: Lake,
    profiles: DataFrame,
    food_catalog: DataFrame,
    unit_alternates: DataFrame,
    now: Column,
    fail_on_tests: bool = True,
) -> DataFrame:
    """Dimension, dead-letter table, facts, silver attributes, tasks and calendar, in order.

    The stored dimension and dead-letter table are the lake's tables when they
    exist, else the given seeds. New rows are appended; stored rows are never
    rewritten. The dimension is committed before the facts read it. Facts are stored by month.

    The nine data tests of the dimension run last and are stored; the run fails if one of
    them does, unless ``fail_on_tests`` is off.
    """
    items = lake.read("bronze", "notas_nutricao_enriquecida")
    stored_dim = lake.read("gold", "d_alimento") if lake.exists("gold", "d_alimento") else None
    if stored_dim is None:
        lake.commit(D.conform_dimension(food_catalog), "gold", "d_alimento")
        stored_dim = lake.read("gold", "d_alimento")
    new_foods = D.new_dimension_rows(D.new_food_keys(D.canonical_unit(D.count_food_units(items)), stored_dim))
    lake.append(new_foods, "gold", "d_alimento")
    if not lake.exists("silver", "dlq_alimento"):
        lake.commit(unit_alternates.select(*D.DLQ_COLUMNS), "silver", "dlq_alimento")
    stored_dlq = lake.read("silver", "dlq_alimento")
    lake.append(D.new_dlq_rows(items, stored_dlq, now), "silver", "dlq_alimento")

    dim = lake.read("gold", "d_alimento")
    out = [("gold.d_alimento", dim.count()), ("silver.dlq_alimento", lake.count("silver", "dlq_alimento"))]
    out.append(("gold.f_dieta_diaria", MF.store_fact(lake, MF.DIET, FT.diet_fact(items, dim))))
    fact = MF.read_fact(lake, MF.DIET)
    health = lake.read("bronze", "notas_atributos_enriquecido")
    daily = FT.daily_measures(fact, FT.subject_activity_ids(profiles, dim, health))
    out.append(("gold.f_saude", MF.store_fact(lake, MF.HEALTH, FT.health_fact(health, daily))))
    attrs = bronze_table(lake, "notas_atributos")
    out.append(("silver.notas_atributos", lake.commit(H.silver_attributes(attrs), "silver", "notas_atributos")))
    out += publish_tasks_job(lake)
    out.append(("gold.d_calendario", lake.commit(FT.calendar_dimension(spark), "gold", "d_calendario")))
    suite = C.quality_suite(dim)
    lake.commit(suite, "control", "catalog_tests")
    if fail_on_tests:
        C.assert_quality(lake.read("control", "catalog_tests"))
    return _counts(spark, out)


def notes_to_warehouse_job(
    spark: SparkSession,
    lake: Lake,
    note_files: DataFrame,
    profiles: DataFrame,
    food_catalog: DataFrame,
    unit_alternates: DataFrame,
    now: Column,
    fail_on_tests: bool = True,
) -> DataFrame:
    """Uploads through bronze, enrichment and warehouse; returns the health fact."""
    ingest_notes_job(spark, note_files, lake)
    enrich_notes_job(spark, lake, profiles)
    warehouse_run_job(spark, lake, profiles, food_catalog, unit_alternates, now, fail_on_tests)
    return MF.read_fact(lake, MF.HEALTH)


def diet_dashboard_job(lake: Lake) -> DataFrame:
    """The monthly diet page from the stored facts and labels, written as its own table."""
    composition = I.body_composition(bronze_table(lake, "notas_atributos"), lake.read("bronze", "notas_atributos_enriquecido"))
    lake.commit(I.diet_dashboard(MF.read_fact(lake, MF.HEALTH), composition), "gold", "painel_dieta")
    return lake.read("gold", "painel_dieta")


def apply_estimates_job(lake: Lake, replies: DataFrame) -> DataFrame:
    """Fill pending and model-enriched foods of the stored dimension from raw replies."""
    estimates = C.latest_estimates(C.parse_responses(replies)[0])
    lake.commit(C.apply_estimates(lake.read("gold", "d_alimento"), estimates), "gold", "d_alimento")
    return lake.read("gold", "d_alimento")


class DuplicateSourceKeys(ValueError):
    """Raised when an upsert source holds a key more than once."""


def upsert_table(lake: Lake, layer: str, table: str, source: DataFrame, keys: list[str]) -> int:
    """Keyed upsert of ``source`` into a stored table, written as a new snapshot.

    Duplicate source keys are refused before anything is written; the merged
    table goes to a new location and the table is repointed in one step. Source
    rows without a key cannot be merged and go to ``control.<table>_rejects``.
    """
    dups = C.require_unique_keys(source, keys)
    if not dups.isEmpty():
        raise DuplicateSourceKeys(f"{dups.count()} source keys occur more than once")
    rejects = C.unmergeable_rows(source, keys).withColumn("reject_reason", F.lit("null_key"))
    lake.commit(rejects, "control", f"{table}_rejects")
    merged = C.upsert(lake.read(layer, table), source, keys)
    return lake.commit(merged, layer, table)


def food_enrichment_cycle_job(
    spark: SparkSession, lake: Lake, catalog_seed: DataFrame, reviews: DataFrame, replies: DataFrame
) -> DataFrame:
    """One enrichment round over the stored dimension; returns the new dimension.

    Order: the batch requests for pending foods are written before any
    service call; new raw replies are appended unchanged (by response id);
    replies are validated and rejected bodies and items are written with a
    reason; estimates fill pending and model-enriched foods; human reviews are
    applied last (reviews of unknown foods are listed); the dimension is
    replaced in one step. Running it again with the same inputs changes nothing.
    """
    if not lake.exists("gold", "d_alimento"):
        lake.commit(D.conform_dimension(catalog_seed), "gold", "d_alimento")
    dim = lake.read("gold", "d_alimento")
    lake.commit(C.build_requests(dim), "control", "enrichment_requests")
    if lake.exists("control", "provider_replies"):
        stored = lake.read("control", "provider_replies")
        replies = D.new_keys(replies, stored, [("response_id", "response_id")])
    lake.append(replies, "control", "provider_replies")
    valid, rejects = C.parse_responses(lake.read("control", "provider_replies"))
    lake.commit(rejects, "control", "reply_rejects")
    lake.commit(C.unknown_reviews(dim, reviews), "control", "unknown_reviews")
    updated = C.apply_reviews(C.apply_estimates(dim, C.latest_estimates(valid)), reviews)
    lake.commit(updated, "gold", "d_alimento")
    return lake.read("gold", "d_alimento")


# Query forms: each runs over the tables in ``root`` with a lake in the
# session's warehouse folder, one lake per input folder. A stored catalog may hold
# legacy rows that fail data tests, so failures are only reported here.

LOAD_TIME = _dt.datetime(2027, 1, 1, 0, 0, 0)


def lake_for(spark: SparkSession, root: str, purpose: str = "warehouse") -> Lake:
    """The lake of an input folder; ``purpose`` keeps independent jobs' state apart."""
    tag = hashlib.sha1(f"{root.rstrip('/')}|{purpose}".encode()).hexdigest()[:10]
    return Lake(spark, f"{default_root(spark)}/caderno_{tag}", prefix=f"c{tag}_")


def ingest_notes(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion job over the uploads in root; returns row counts per table."""
    return ingest_notes_job(spark, tables.note_files(spark, root), lake_for(spark, root))


def enrich_notes(spark: SparkSession, root: str) -> DataFrame:
    """Ingest (resuming if already done), then run both enrichment jobs; returns row counts."""
    lake = lake_for(spark, root)
    ingest_notes_job(spark, tables.note_files(spark, root), lake)
    return enrich_notes_job(spark, lake, tables.profiles(spark, root))


def publish_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then publish tasks to silver and gold; returns the gold task table."""
    lake = lake_for(spark, root)
    ingest_notes_job(spark, tables.note_files(spark, root), lake)
    publish_tasks_job(lake)
    return lake.read("gold", "notas_tarefas")


def warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest and enrich, then build the warehouse; returns row counts per written table."""
    lake = lake_for(spark, root)
    enrich_notes(spark, root)
    return warehouse_run_job(
        spark,
        lake,
        tables.profiles(spark, root),
        tables.food_catalog(spark, root),
        tables.unit_alternates(spark, root),
        F.lit(LOAD_TIME),
        fail_on_tests=False,
    )


def notes_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end daily run; returns the health fact as written."""
    return notes_to_warehouse_job(
        spark,
        lake_for(spark, root),
        tables.note_files(spark, root),
        tables.profiles(spark, root),
        tables.food_catalog(spark, root),
        tables.unit_alternates(spark, root),
        F.lit(LOAD_TIME),
        fail_on_tests=False,
    )


def food_enrichment_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment round over the stored catalog, stored replies and reviews."""
    return food_enrichment_cycle_job(
        spark,
        lake_for(spark, root, "enrichment"),
        tables.food_catalog(spark, root),
        tables.food_reviews(spark, root),
        tables.provider_responses(spark, root),
    )


def merge_reviews_into_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Latest review per food upserted into a fresh copy of the catalog, written and repointed."""
    lake = lake_for(spark, root, "review_merge")
    lake.commit(D.conform_dimension(tables.food_catalog(spark, root)), "gold", "d_alimento")
    upsert_table(lake, "gold", "d_alimento", C.latest_review_rows(tables.food_reviews(spark, root)), ["id_alimento"])
    return lake.read("gold", "d_alimento")


def diet_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly diet page per subject, read from the warehouse after its daily run."""
    notes_to_warehouse(spark, root)
    return diet_dashboard_job(lake_for(spark, root))


def retrieval_estimate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests for estimates of all pending foods with similar reviewed foods, stored before any is sent."""
    lake, reviewed = lake_for(spark, root, "retrieval"), tables.reviewed_foods(spark, root)
    lake.commit(W.load_food_dimension(spark, root), "gold", "d_alimento")
    dimension = lake.read("gold", "d_alimento")
    requests = C.build_example_requests(dimension, SN.similar_reviewed_foods(dimension, reviewed), reviewed)
    lake.commit(requests, "control", "estimate_requests")
    return lake.read("control", "estimate_requests")


def call_nutrient_provider(spark: SparkSession, root: str) -> DataFrame:
    """Answer batch requests for pending foods by the in-cluster estimator; returns its raw replies as stored."""
    lake = lake_for(spark, root, "provider")
    lake.commit(CP.call_nutrient_provider(spark, root), "control", "raw_replies")
    return lake.read("control", "raw_replies")


def load_expert_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fill the stored dimension's pending foods from expert labels; the table is replaced in one step."""
    lake = lake_for(spark, root, "labels")
    lake.commit(W.load_expert_labels(spark, root), "gold", "d_alimento")
    return lake.read("gold", "d_alimento")
