"""Jobs and streams over small built uploads: reruns, incremental loads, restarts and streams agree."""

import datetime as dt
import os
import threading
import uuid

import pytest
from pyspark.sql import functions as F
from caderno.operators import notes as N
from caderno.plans import jobs
from caderno.sources.lake import Lake, ensure_checkpoint_dir

from golden import NOTE_06, NOTE_07, NOTE_08, NOTE_10, NOTE_SCHEMA

T0 = dt.datetime(2026, 7, 11, 8, 0, 0)


def uploads(spark):
    rows = [
        (1, 1, "2026-07-06.md", NOTE_06, T0),
        (2, 1, "2026-07-07.md", NOTE_07, T0),
        (3, 1, "2026-07-08.md", NOTE_08, T0 + dt.timedelta(days=1)),
        (4, 1, "2026-07-10.md", NOTE_10, T0 + dt.timedelta(days=2)),
        (5, 1, "2026-07-07.md", NOTE_07.replace("3 ovos", "4 ovos"), T0 + dt.timedelta(days=3)),
        (5, 1, "2026-07-07.md", NOTE_07.replace("3 ovos", "4 ovos"), T0 + dt.timedelta(days=3)),
        (6, 2, "rascunho.md", "## Tarefas\n- [x] a: b\n", T0 + dt.timedelta(days=4)),
    ]
    return spark.createDataFrame(rows, NOTE_SCHEMA)


def fresh_lake(spark, scratch_dir):
    tag = "t" + uuid.uuid4().hex[:6]
    return Lake(spark, os.path.join(scratch_dir, tag), prefix=tag + "_")


def table_rows(lake, table):
    return sorted((tuple(r) for r in lake.read("bronze", table).collect()), key=repr)


def test_ingest_twice_is_identical(spark, scratch_dir):
    lake = fresh_lake(spark, scratch_dir)
    first = jobs.ingest_notes_job(spark, uploads(spark), lake).collect()
    snap = {t: table_rows(lake, t) for t in jobs.BRONZE_TABLES}
    second = jobs.ingest_notes_job(spark, uploads(spark), lake).collect()
    assert first == second
    assert {t: table_rows(lake, t) for t in jobs.BRONZE_TABLES} == snap


@pytest.mark.parametrize("cut_days", [0, 1, 2, 3])
def test_incremental_equals_full(spark, scratch_dir, cut_days):
    up = uploads(spark)
    full = fresh_lake(spark, scratch_dir)
    jobs.ingest_notes_job(spark, up, full)
    inc = fresh_lake(spark, scratch_dir)
    jobs.ingest_notes_job(spark, up.filter(F.col("uploaded_at") <= F.lit(T0 + dt.timedelta(days=cut_days))), inc)
    jobs.incremental_ingest(spark, up, inc)
    jobs.incremental_ingest(spark, up, inc)
    for t in jobs.BRONZE_TABLES:
        assert table_rows(inc, t) == table_rows(full, t), t


def test_resume_after_stop_equals_clean_run(spark, scratch_dir):
    up = uploads(spark)
    clean = fresh_lake(spark, scratch_dir)
    jobs.ingest_notes_job(spark, up, clean)
    lake = fresh_lake(spark, scratch_dir)
    with pytest.raises(jobs.IngestStopped):
        jobs.ingest_notes_job(spark, up, lake, stop_after=2)
    assert not lake.exists("bronze", "notas_introspeccao")
    jobs.ingest_notes_job(spark, up, lake)
    for t in jobs.BRONZE_TABLES:
        assert table_rows(lake, t) == table_rows(clean, t), t


def test_enrichment_cycle_job_is_idempotent_and_matches_operators(spark, scratch_dir, data_dir):
    from caderno.operators import catalog as C
    from caderno.sources import tables

    root = os.path.join(data_dir, "sf0.01")
    catalog, reviews, replies = (
        tables.food_catalog(spark, root),
        tables.food_reviews(spark, root),
        tables.provider_responses(spark, root),
    )
    lake = fresh_lake(spark, scratch_dir)
    first = sorted((tuple(r) for r in jobs.food_enrichment_cycle_job(spark, lake, catalog, reviews, replies).collect()), key=repr)
    second = sorted((tuple(r) for r in jobs.food_enrichment_cycle_job(spark, lake, catalog, reviews, replies).collect()), key=repr)
    valid, _ = C.parse_responses(replies)
    want = C.apply_reviews(C.apply_estimates(catalog, C.latest_estimates(valid)), reviews)
    assert first == second == sorted((tuple(r) for r in want.collect()), key=repr)
    assert lake.read("control", "provider_replies").count() == replies.count()
    assert lake.read("control", "reply_rejects").count() > 0


def test_upsert_refuses_duplicate_source_keys(spark, scratch_dir):
    lake = fresh_lake(spark, scratch_dir)
    lake.commit(spark.createDataFrame([(1, "a")], "k BIGINT, v STRING"), "gold", "t")
    dup = spark.createDataFrame([(2, "b"), (2, "c")], "k BIGINT, v STRING")
    with pytest.raises(jobs.DuplicateSourceKeys):
        jobs.upsert_table(lake, "gold", "t", dup, ["k"])
    assert [tuple(r) for r in lake.read("gold", "t").collect()] == [(1, "a")]


def test_ingest_tables_equal_the_extraction_queries(spark, scratch_dir):
    up = uploads(spark)
    lake = fresh_lake(spark, scratch_dir)
    jobs.ingest_notes_job(spark, up, lake)
    parsed = N.parse_notes(N.current_notes(up))
    for table in jobs.BRONZE_TABLES:
        want = sorted((tuple(r) for r in jobs._EXTRACTORS[table](parsed).collect()), key=repr)
        assert table_rows(lake, table) == want, table
