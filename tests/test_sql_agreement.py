"""Queries whose result plain SQL states exactly agree with DuckDB on the same tables."""

import os

import pytest

from caderno.plans import bronze, catalog, jobs, warehouse

from sql_compare import assert_same

CASES = [
    (bronze.current_notes, bronze.CURRENT_NOTES_SQL),
    (warehouse.late_uploads_report, warehouse.LATE_UPLOADS_SQL),
    (warehouse.note_streaks, warehouse.NOTE_STREAKS_SQL),
    (catalog.check_catalog_unique, catalog.CATALOG_UNIQUE_SQL),
    (catalog.check_catalog_not_null, catalog.CATALOG_NOT_NULL_SQL),
    (catalog.check_catalog_accepted_values, catalog.CATALOG_ACCEPTED_VALUES_SQL),
    (catalog.merge_reviews_into_catalog, catalog.MERGE_REVIEWS_SQL),
    (jobs.merge_reviews_into_catalog, catalog.MERGE_REVIEWS_SQL),
    (catalog.apply_food_reviews, catalog.APPLY_REVIEWS_SQL),
]


# "odd" is the small copy of the tables with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    assert_same(query(spark, root), root, sql)
