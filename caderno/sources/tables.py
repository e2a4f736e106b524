"""Declared schemas of the input tables and readers for a folder of Parquet files.

Inputs are never schema-inferred: each reader applies the declared schema, so a
drifted file fails loudly instead of silently changing column types, and the
scan only reads the columns a plan asks for (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NOTE_FILES = (
    "upload_id BIGINT, subject_id BIGINT, nome_arquivo STRING, text STRING, uploaded_at TIMESTAMP"
)
PROFILES = (
    "subject_id BIGINT, birth_year INT, altura BIGINT, sexo STRING, atividade STRING, "
    "updated_at TIMESTAMP"
)
FOOD_DIMENSION = (
    "id_alimento BIGINT, nome_alimento STRING, unidade_de_medida STRING, "
    "quantidade_referencia BIGINT, status STRING, categoria_alimento STRING, fonte STRING, "
    "imprecisao STRING, proteina BIGINT, gordura BIGINT, carboidrato BIGINT, caloria BIGINT"
)
FOOD_REVIEWS = (
    "review_id BIGINT, id_alimento BIGINT, categoria_alimento STRING, imprecisao STRING, "
    "proteina BIGINT, gordura BIGINT, carboidrato BIGINT, caloria BIGINT, revisor STRING, "
    "reviewed_at TIMESTAMP"
)
PROVIDER_RESPONSES = (
    "response_id BIGINT, request_id BIGINT, attempt INT, requested_ids ARRAY<BIGINT>, "
    "body STRING, received_at TIMESTAMP"
)
UNIT_DLQ = (
    "id_alimento_dlq BIGINT, nome_alimento STRING, unidade_observada STRING, "
    "quantidade BIGINT, motivo STRING, created_at TIMESTAMP"
)

REVIEWED_FOODS = (
    "label_id BIGINT, nome_alimento STRING, unidade_de_medida STRING, quantidade_referencia BIGINT, "
    "categoria_alimento STRING, proteina BIGINT, gordura BIGINT, carboidrato BIGINT, caloria BIGINT, "
    "revisor STRING, reviewed_at TIMESTAMP"
)

SCHEMAS = {
    "note_files": NOTE_FILES,
    "profiles": PROFILES,
    "food_catalog": FOOD_DIMENSION,
    "food_reviews": FOOD_REVIEWS,
    "provider_responses": PROVIDER_RESPONSES,
    "unit_alternates": UNIT_DLQ,
    "reviewed_foods": REVIEWED_FOODS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def note_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "note_files")


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles")


def food_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_catalog")


def food_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_reviews")


def provider_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_responses")


def unit_alternates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unit_alternates")


def reviewed_foods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviewed_foods")
