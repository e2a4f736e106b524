"""Results do not depend on how the input is split into partitions or on shuffle width."""

import os

from caderno.operators import dimensions as D
from caderno.operators import facts as FT
from caderno.operators import health as H
from caderno.operators import meals as M
from caderno.operators import notes as N
from caderno.sources import tables


def _run(spark, root, input_parts, shuffle_parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
    try:
        uploads = tables.note_files(spark, root).repartition(input_parts)
        parsed = N.parse_notes(N.current_notes(uploads))
        items = M.enrich_meals(N.extract_meals(parsed))
        dim = D.load_food_dimension(items, tables.food_catalog(spark, root))
        profiles = tables.profiles(spark, root)
        health = H.enrich_health(N.extract_attributes(parsed), profiles)
        daily = FT.daily_measures(FT.diet_fact(items, dim), FT.subject_activity_ids(profiles, dim, health))
        fact = FT.health_fact(health, daily)
        return sorted((tuple(r) for r in fact.collect()), key=repr), sorted((tuple(r) for r in items.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_same_result_for_any_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    a = _run(spark, root, 1, 3)
    b = _run(spark, root, 7, 13)
    assert a[1] == b[1]
    assert len(a[0]) == len(b[0])
    for x, y in zip(a[0], b[0]):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 0.0100001)
