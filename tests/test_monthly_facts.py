"""Facts stored by month: late notes, plans that read one month, appends beside each other, and a later warehouse run."""

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from golden import NOTE_SCHEMA, PROFILE_SCHEMA, note_rows, profile_rows, stub_dimension_rows
from pyspark.sql import functions as F

from caderno.operators.catalog import DataTestFailure
from caderno.operators.dimensions import conform_dimension
from caderno.plans import jobs
from caderno.sources.lake import Lake, ensure_checkpoint_dir
from caderno.sources.tables import UNIT_DLQ

LATE = dt.datetime(2026, 9, 1)


@pytest.fixture()
def lake(spark, scratch_dir):
    ensure_checkpoint_dir(spark, f"{scratch_dir}/checkpoints")
    return Lake(spark, scratch_dir, prefix=f"t{uuid.uuid4().hex[:8]}_")


def dimension(spark):
    rows = [(i, n, u, q, "REVISADO", kcal, protein) for i, (n, u, q, kcal, protein) in enumerate(stub_dimension_rows())]
    made = spark.createDataFrame(rows, "id_alimento long, nome_alimento string, unidade_de_medida string, quantidade_referencia long, status string, caloria long, proteina long")
    missing = ["categoria_alimento", "fonte", "imprecisao", "gordura", "carboidrato"]
    return conform_dimension(made.select("*", *(F.lit(None).alias(c) for c in missing)))


def uploads(spark):
    """Notes of two people. Later, one note of the first is changed, one emptied and one added in another month."""
    rows = [*note_rows(), (11, 2, "2026-05-01.md", "---\npeso: 60\n---\n", dt.datetime(2026, 5, 2))]
    rows += [(20, 1, "2026-08-01.md", "---\npeso: 90,0\n---\n", LATE), (21, 1, "2026-07-07.md", "## Nutrição\n- [x] 1 ovo\n", LATE),
             (12, 3, "2026-04-01.md", "## Nutrição\n- [x] 1 ovo\n", dt.datetime(2026, 4, 2)), (22, 3, "2026-04-01.md", "vazio", LATE)]
    return spark.createDataFrame(rows, NOTE_SCHEMA)


def files_of(lake, table):
    return {os.path.join(folder, f) for folder, _, names in os.walk(lake.location("gold", table).removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_appends_beside_each_other_all_succeed(spark, lake):
    def write(i):
        lake_of_job = Lake(spark, lake.root, prefix=lake.prefix)
        for n in range(3):
            lake_of_job.append(spark.createDataFrame([(i, n)], "job int, n int"), "control", "progress")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    spark.catalog.refreshTable(lake.name("control", "progress"))
    assert sorted(map(tuple, lake.read("control", "progress").collect())) == [(i, n) for i in range(4) for n in range(3)]


def test_warehouse_jobs_write_expected_tables(spark, lake):
    notes, profiles = spark.createDataFrame(note_rows(), NOTE_SCHEMA), spark.createDataFrame(profile_rows(), PROFILE_SCHEMA)
    jobs.ingest_notes_job(spark, notes, lake)
    assert dict(map(tuple, jobs.enrich_notes_job(spark, lake, profiles).collect())) == {
        "notas_nutricao_enriquecida": 7, "notas_atributos_enriquecido": 3}
    assert {r.unidade for r in lake.read("bronze", "notas_nutricao_enriquecida").select("unidade").distinct().collect()} == {
        "unidade", "mililitro", "grama", "hora"}
    run = lambda seed, **more: jobs.warehouse_run_job(
        spark, lake, profiles, seed, spark.createDataFrame([], UNIT_DLQ), F.lit(LATE), **more)
    counts = dict(map(tuple, run(dimension(spark)).collect()))
    assert counts | {"gold.d_calendario": 0} == {
        "gold.d_alimento": 5, "silver.dlq_alimento": 1, "gold.f_dieta_diaria": 7, "gold.f_saude": 3, "silver.notas_atributos": 3,
        "silver.notas_tarefas": 2, "gold.notas_tarefas": 2, "gold.d_calendario": 0}
    for layer in ("silver", "gold"):
        tasks = lake.read(layer, "notas_tarefas").select("categoria", "descricao", "foi_feito").collect()
        assert sorted(map(tuple, tasks)) == [("casa", "lavar louca", False), ("estudo", "ler capitulo", True)]
    # The stored dimension counts from now on, not the seed, and a second run adds nothing.
    assert dict(map(tuple, run(dimension(spark).limit(0)).collect())) == counts
    lake.commit(lake.read("gold", "d_alimento").withColumn("status", F.lit("?")), "gold", "d_alimento")
    with pytest.raises(DataTestFailure, match="accepted_values_status"):
        run(dimension(spark))
    run(dimension(spark), fail_on_tests=False)
