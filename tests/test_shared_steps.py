"""Plans that read the food dimension or the labels several times compute them once."""

import datetime as dt

from caderno.plans import warehouse
from caderno.sources import tables

NOTE = "peso: 80\n\n## Nutrição\n- [x] 100g de arroz\n- [x] 2h de academia\n"  # made up for the test


def _inputs(spark, root):
    day = dt.datetime(2026, 1, 1, 20)
    rows = {
        "note_files": [(1, 7, "2026-01-01.md", NOTE, day)],
        "profiles": [(7, 1990, 180, "f", "Academia", day)],
        "food_catalog": [(1, "arroz", "grama", 100, "REVISADO", "prato", "revisao", "Baixo", 7, 5, 57, 294)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, tables.SCHEMAS[name]).write.parquet(tables.table_path(root, name))


def test_dimension_and_labels_are_computed_once(spark, scratch_dir):
    root = f"{scratch_dir}/inputs"
    _inputs(spark, root)
    health = warehouse.build_health_fact(spark, root)
    hours = warehouse.daily_activity_hours(spark, root)
    for result in (health, hours, warehouse.day_detail(spark, root)):
        assert not [f for f in result.inputFiles() if "food_catalog" in f]
    # Labels come out of a generator over the parsed notes.
    assert "Generate" not in health._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.subject_id, r.peso, r.caloria_consumida, r.horas_academia) for r in health.collect()] == [(7, 80.0, 294.0, 2.0)]
    assert [(r.subject_id, r.horas) for r in hours.collect()] == [(7, 2.0)]
