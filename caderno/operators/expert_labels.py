"""Expert labels settled into one value per food, which then needs no model estimate.

Labels of a food are reduced by aggregates that combine in every task, so a food that
experts label very often is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.functions.text import fold_text, strip_ws
from caderno.operators.catalog import NUTRIENTS, SOURCE_REVIEW, STATUS_PENDING, STATUS_REVIEWED
from caderno.operators.dimensions import DIMENSION_COLUMNS, conform_dimension
from caderno.operators.similar_names import REVIEWED, compared_name

MEASURE = ["unidade_de_medida", "quantidade_referencia"]


def settled_values(reviewed: DataFrame) -> DataFrame:
    """Per compared name, unit and amount: the most frequent group and each nutrient's lower median."""
    complete = reviewed.dropna(subset=[*REVIEWED, *MEASURE]).select(
        compared_name(F.col("nome_alimento")).alias("nome"), *MEASURE,
        strip_ws(fold_text(F.col("categoria_alimento"))).alias("categoria_alimento"), *NUTRIENTS,
    )
    middle = lambda c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("bigint").alias(c)
    return complete.groupBy("nome", *MEASURE).agg(
        F.mode("categoria_alimento", deterministic=True).alias("categoria_alimento"), *map(middle, NUTRIENTS)
    )


def apply_expert_labels(dimension: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``dimension`` with pending foods filled from labels of their name, unit and amount.

    Such foods become reviewed. All other rows and columns stay as they are, so applying
    the same labels again changes nothing.
    """
    settled = settled_values(reviewed).withColumnsRenamed({c: f"_{c}" for c in REVIEWED})
    foods = conform_dimension(dimension).withColumn(
        "nome", F.when(F.col("status") == STATUS_PENDING, compared_name(F.col("nome_alimento")))
    )
    labelled = F.col("_categoria_alimento").isNotNull()
    changed = {c: F.col(f"_{c}") for c in REVIEWED} | {"fonte": F.lit(SOURCE_REVIEW), "status": F.lit(STATUS_REVIEWED)}
    return foods.join(settled, ["nome", *MEASURE], "left").select(
        *(F.when(labelled, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c, _ in DIMENSION_COLUMNS)
    )
