"""Query plans for food-dimension maintenance and the dimension's history replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.operators import catalog as C
from caderno.operators import dimensions as D
from caderno.operators import estimation as E
from caderno.plans import bronze as B
from caderno.sources import tables


def check_catalog_unique(spark: SparkSession, root: str) -> DataFrame:
    """Data test: food ids and names that occur more than once."""
    return C.check_unique(tables.food_catalog(spark, root))


def check_catalog_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Data test: dimension rows with a NULL in a required column."""
    return C.check_not_null(tables.food_catalog(spark, root))


def check_catalog_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Data test: units and statuses outside their accepted lists."""
    return C.check_accepted_values(tables.food_catalog(spark, root))


def catalog_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The dimension's nine data tests with failures and pass flags."""
    return C.quality_suite(tables.food_catalog(spark, root))


def merge_reviews_into_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Latest review per food upserted into the catalog; review NULLs overwrite."""
    return C.merge_reviews(tables.food_catalog(spark, root), tables.food_reviews(spark, root))


def apply_food_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed attributes win per attribute and reviewed foods become REVISADO."""
    return C.apply_reviews(tables.food_catalog(spark, root), tables.food_reviews(spark, root))


def validate_provider_responses(spark: SparkSession, root: str) -> DataFrame:
    """One trusted estimate per food from the valid items of the raw replies."""
    valid, _rejects = C.parse_responses(tables.provider_responses(spark, root))
    return C.latest_estimates(valid)


def apply_food_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Pending and model-enriched foods filled with the validated estimates."""
    return C.apply_estimates(
        tables.food_catalog(spark, root), validate_provider_responses(spark, root)
    )


def build_enrichment_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pending foods grouped into batch requests with JSON payloads."""
    return C.build_requests(tables.food_catalog(spark, root))


def food_enrichment_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Estimates from the stored replies, then human reviews, over the stored dimension."""
    enriched = apply_food_enrichment(spark, root)
    return C.apply_reviews(enriched, tables.food_reviews(spark, root))


def food_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Category and nutrients of pending foods, learned from the reviewed foods.

    Reviews are applied first, so every human-reviewed food is a label.
    """
    reviewed = C.apply_reviews(tables.food_catalog(spark, root), tables.food_reviews(spark, root))
    return E.estimate_foods(reviewed)


def call_nutrient_provider(spark: SparkSession, root: str) -> DataFrame:
    """Batch requests for the pending foods and the raw replies of the in-cluster estimator.

    Replies have the stored-reply shape (response_id, request_id, attempt,
    requested_ids, body, received_at), so they pass through the same
    validation as an external service's replies.
    """
    reviewed = C.apply_reviews(tables.food_catalog(spark, root), tables.food_reviews(spark, root))
    requests = C.build_requests(reviewed)
    replies = E.replies_from_estimates(requests, E.estimate_foods(reviewed), F.current_timestamp())
    return replies.select(
        F.col("request_id").alias("response_id"),
        "request_id",
        F.lit(1).alias("attempt"),
        "requested_ids",
        "body",
        "received_at",
    )


def replay_food_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Food dimension as day-by-day loads would have built it: first day, that day's leading unit."""
    return D.replay_food_dimension(B.enrich_meals(spark, root))


def replay_unit_dlq(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter table as day-by-day loads would have built it, counts frozen at first insertion."""
    return D.replay_unit_dlq(B.enrich_meals(spark, root))


# The dimension's data tests in plain SQL over the stored catalog.
CATALOG_UNIQUE_SQL = """
SELECT 'id_alimento' AS column_name, CAST(id_alimento AS VARCHAR) AS valor, count(*) AS n
FROM food_catalog WHERE id_alimento IS NOT NULL GROUP BY id_alimento HAVING count(*) > 1
UNION ALL
SELECT 'nome_alimento', nome_alimento, count(*)
FROM food_catalog WHERE nome_alimento IS NOT NULL GROUP BY nome_alimento HAVING count(*) > 1
"""

CATALOG_NOT_NULL_SQL = """
SELECT 'id_alimento' AS column_name, id_alimento, nome_alimento FROM food_catalog WHERE id_alimento IS NULL
UNION ALL SELECT 'nome_alimento', id_alimento, nome_alimento FROM food_catalog WHERE nome_alimento IS NULL
UNION ALL SELECT 'unidade_de_medida', id_alimento, nome_alimento FROM food_catalog WHERE unidade_de_medida IS NULL
UNION ALL SELECT 'status', id_alimento, nome_alimento FROM food_catalog WHERE status IS NULL
UNION ALL SELECT 'quantidade_referencia', id_alimento, nome_alimento FROM food_catalog WHERE quantidade_referencia IS NULL
"""

CATALOG_ACCEPTED_VALUES_SQL = """
SELECT 'unidade_de_medida' AS column_name, unidade_de_medida AS valor, count(*) AS n FROM food_catalog
WHERE unidade_de_medida IS NOT NULL
  AND unidade_de_medida NOT IN ('grama', 'mililitro', 'unidade', 'hora', 'fatia')
GROUP BY unidade_de_medida
UNION ALL
SELECT 'status', status, count(*) FROM food_catalog
WHERE status IS NOT NULL AND status NOT IN ('PENDENTE', 'ENRIQUECIDO', 'REVISADO')
GROUP BY status
"""

# Latest review per food merged into the catalog; review values, NULLs included, overwrite.
MERGE_REVIEWS_SQL = """
WITH src AS (
  SELECT id_alimento, categoria_alimento, imprecisao, proteina, gordura, carboidrato, caloria FROM (
    SELECT *, row_number() OVER (PARTITION BY id_alimento ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM food_reviews) WHERE rn = 1
)
SELECT COALESCE(c.id_alimento, s.id_alimento) AS id_alimento, c.nome_alimento, c.unidade_de_medida,
       c.quantidade_referencia, c.status,
       CASE WHEN s.id_alimento IS NOT NULL THEN s.categoria_alimento ELSE c.categoria_alimento END AS categoria_alimento,
       c.fonte,
       CASE WHEN s.id_alimento IS NOT NULL THEN s.imprecisao ELSE c.imprecisao END AS imprecisao,
       CASE WHEN s.id_alimento IS NOT NULL THEN s.proteina ELSE c.proteina END AS proteina,
       CASE WHEN s.id_alimento IS NOT NULL THEN s.gordura ELSE c.gordura END AS gordura,
       CASE WHEN s.id_alimento IS NOT NULL THEN s.carboidrato ELSE c.carboidrato END AS carboidrato,
       CASE WHEN s.id_alimento IS NOT NULL THEN s.caloria ELSE c.caloria END AS caloria
FROM food_catalog c FULL OUTER JOIN src s ON c.id_alimento = s.id_alimento
"""

# Reviewed attributes win per attribute (latest non-NULL value); reviewed foods become REVISADO.
APPLY_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM food_reviews),
w AS (
  SELECT id_alimento,
    arg_max(categoria_alimento, (reviewed_at, review_id)) FILTER (WHERE categoria_alimento IS NOT NULL) AS categoria_alimento,
    arg_max(imprecisao, (reviewed_at, review_id)) FILTER (WHERE imprecisao IS NOT NULL) AS imprecisao,
    arg_max(proteina, (reviewed_at, review_id)) FILTER (WHERE proteina IS NOT NULL) AS proteina,
    arg_max(gordura, (reviewed_at, review_id)) FILTER (WHERE gordura IS NOT NULL) AS gordura,
    arg_max(carboidrato, (reviewed_at, review_id)) FILTER (WHERE carboidrato IS NOT NULL) AS carboidrato,
    arg_max(caloria, (reviewed_at, review_id)) FILTER (WHERE caloria IS NOT NULL) AS caloria
  FROM r GROUP BY id_alimento
)
SELECT c.id_alimento, c.nome_alimento, c.unidade_de_medida, c.quantidade_referencia,
  CASE WHEN w.id_alimento IS NOT NULL THEN 'REVISADO' ELSE c.status END AS status,
  COALESCE(w.categoria_alimento, c.categoria_alimento) AS categoria_alimento,
  CASE WHEN w.id_alimento IS NOT NULL THEN 'revisao' ELSE c.fonte END AS fonte,
  COALESCE(w.imprecisao, c.imprecisao) AS imprecisao,
  COALESCE(w.proteina, c.proteina) AS proteina,
  COALESCE(w.gordura, c.gordura) AS gordura,
  COALESCE(w.carboidrato, c.carboidrato) AS carboidrato,
  COALESCE(w.caloria, c.caloria) AS caloria
FROM food_catalog c LEFT JOIN w ON c.id_alimento = w.id_alimento
"""
