"""Estimating food attributes: a category model learned from reviewed foods, and provider calls.

The model is Spark ML end to end: name and unit tokens, hashed term
frequencies and a regularised multinomial logistic regression for the category, then
nutrients as the mean of reviewed foods with the same predicted category and
unit (falling back to the unit's mean). Training aggregates are keyed by
token, category and unit, never by pairs of foods, so the cost grows with
the number of foods, not its square.

Calling an external estimation service goes through :func:`call_provider`,
which runs a user-supplied function on batches of requests with
``mapInPandas`` and returns the raw reply text, to be written once before
it is parsed (a retried task calls the provider again, so replies are
stored, never re-derived).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.operators.catalog import NUTRIENTS, STATUS_PENDING, STATUS_REVIEWED

KEY = "id_alimento"
FEATURE_BUCKETS = 1 << 12
MIN_GROUP_FOR_MEDIUM = 3


def _features_text(name: Column, unit: Column) -> Column:
    # The unit joins the name as one more token ("u_grama"), so the model can use both.
    return F.concat_ws(" ", F.coalesce(name, F.lit("")), F.concat(F.lit("u_"), F.coalesce(unit, F.lit("nenhuma"))))


def training_rows(dimension: DataFrame) -> DataFrame:
    """Reviewed foods with a category: the expert labels the model learns from."""
    return dimension.filter(
        (F.col("status") == STATUS_REVIEWED) & F.col("categoria_alimento").isNotNull()
    ).withColumn("_text", _features_text(F.col("nome_alimento"), F.col("unidade_de_medida")))


def fit_category_model(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Tokens -> hashed term counts -> multinomial logistic regression over the category."""
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^a-z0-9_]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=FEATURE_BUCKETS),
        StringIndexer(inputCol="categoria_alimento", outputCol="_label", handleInvalid="skip"),
        LogisticRegression(
            featuresCol="_tf",
            labelCol="_label",
            predictionCol="_pred",
            family="multinomial",
            regParam=reg_param,
            maxIter=200,
        ),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[2].labels
    to_name = IndexToString(inputCol="_pred", outputCol="categoria_prevista", labels=labels)
    return PipelineModel(stages=[*model.stages, to_name])


def predict_categories(model: PipelineModel, foods: DataFrame) -> DataFrame:
    """Add ``categoria_prevista`` to ``foods`` (name and unit columns of the dimension)."""
    staged = foods.withColumn("_text", _features_text(F.col("nome_alimento"), F.col("unidade_de_medida")))
    # The label indexer is a training stage; prediction rows carry no label.
    scoring = PipelineModel(stages=[model.stages[0], model.stages[1], model.stages[3], model.stages[4]])
    out = scoring.transform(staged)
    return out.drop("_text", "_tokens", "_tf", "rawPrediction", "probability", "_pred")


def nutrient_profiles(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean nutrients per (category, unit) and per unit over the reviewed foods."""
    means = [F.avg(F.col(n)).alias(n) for n in NUTRIENTS]
    by_group = train.groupBy("categoria_alimento", "unidade_de_medida").agg(
        F.count(F.lit(1)).alias("_n"), *means
    )
    by_unit = train.groupBy("unidade_de_medida").agg(*[F.avg(F.col(n)).alias(f"_u_{n}") for n in NUTRIENTS])
    return by_group, by_unit


def estimate_foods(dimension: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Estimated category and nutrients for ``targets`` (default: the pending foods).

    Output has the shape of a validated provider estimate: id_alimento,
    categoria_alimento, imprecisao, proteina, gordura, carboidrato, caloria,
    plus nome_alimento and unidade_de_medida. ``imprecisao`` is ``Medio`` when
    the nutrients come from at least three reviewed foods of the same
    category and unit, else ``Alto``.
    """
    train = training_rows(dimension)
    if targets is None:
        targets = dimension.filter(F.col("status") == STATUS_PENDING)
    targets = targets.select(KEY, "nome_alimento", "unidade_de_medida")
    if train.isEmpty():
        raise ValueError("no reviewed foods with a category to learn from")
    model = fit_category_model(train)
    predicted = predict_categories(model, targets)
    by_group, by_unit = nutrient_profiles(train)
    j = predicted.join(
        by_group.withColumnRenamed("categoria_alimento", "categoria_prevista"),
        ["categoria_prevista", "unidade_de_medida"],
        "left",
    ).join(by_unit, "unidade_de_medida", "left")
    group_hit = F.col("_n").isNotNull()
    nutrients = [
        F.round(F.when(group_hit, F.col(n)).otherwise(F.col(f"_u_{n}"))).cast("bigint").alias(n) for n in NUTRIENTS
    ]
    return j.select(
        KEY,
        "nome_alimento",
        "unidade_de_medida",
        F.col("categoria_prevista").alias("categoria_alimento"),
        F.when(group_hit & (F.col("_n") >= MIN_GROUP_FOR_MEDIUM), F.lit("Medio")).otherwise(F.lit("Alto")).alias(
            "imprecisao"
        ),
        *nutrients,
    )


def holdout_accuracy(dimension: DataFrame, test_fraction_pct: int = 30) -> DataFrame:
    """Category accuracy of the model and of always predicting the commonest category.

    Reviewed foods are split by a hash of their id (deterministic), the model
    is trained on the rest and scored on the held-out part.
    """
    labelled = training_rows(dimension)
    held = F.pmod(F.xxhash64(F.col(KEY)), F.lit(100)) < test_fraction_pct
    train, test = labelled.filter(~held), labelled.filter(held)
    model = fit_category_model(train)
    scored = predict_categories(model, test.drop("_text").select(KEY, "nome_alimento", "unidade_de_medida", "categoria_alimento"))
    majority = train.groupBy("categoria_alimento").count().orderBy(F.desc("count"), "categoria_alimento").first()
    top = majority["categoria_alimento"] if majority else None
    return scored.agg(
        F.count(F.lit(1)).alias("avaliados"),
        F.avg((F.col("categoria_prevista") == F.col("categoria_alimento")).cast("double")).alias("acuracia"),
        F.avg((F.col("categoria_alimento") == F.lit(top)).cast("double")).alias("acuracia_maioria"),
    )


REPLY_SCHEMA = "request_id BIGINT, requested_ids ARRAY<BIGINT>, body STRING, received_at TIMESTAMP"


def call_provider(requests: DataFrame, provider: Callable[[str], str | None]) -> DataFrame:
    """Run ``provider(payload) -> reply text`` on every request, one Arrow batch at a time.

    ``requests`` has request_no, food_ids and payload (see
    ``catalog.build_requests``). A provider failure is stored as a NULL body,
    which validation rejects; the stage never fails on one bad call.
    """

    def run(batches):
        for pdf in batches:
            bodies = []
            for payload in pdf["payload"]:
                try:
                    bodies.append(provider(payload))
                except Exception:
                    bodies.append(None)
            yield pd.DataFrame(
                {
                    "request_id": pdf["request_no"].astype("int64"),
                    "requested_ids": pdf["food_ids"],
                    "body": bodies,
                    "received_at": [_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)] * len(pdf),
                }
            )

    return requests.select("request_no", "food_ids", "payload").mapInPandas(run, REPLY_SCHEMA)


def replies_from_estimates(requests: DataFrame, estimates: DataFrame, received_at: Column) -> DataFrame:
    """Reply bodies an in-cluster estimator gives for each request: a JSON array per request.

    Same shape as the stored replies of an external service, so the same
    validation applies to both.
    """
    wanted = requests.select("request_no", "food_ids", F.explode("food_ids").alias(KEY))
    answered = wanted.join(
        estimates.select(KEY, "categoria_alimento", "imprecisao", *NUTRIENTS), KEY, "left"
    )
    item = F.when(
        F.col("categoria_alimento").isNotNull(),
        F.struct(KEY, "categoria_alimento", "imprecisao", *NUTRIENTS),
    )
    grouped = answered.groupBy("request_no", "food_ids").agg(F.sort_array(F.collect_list(item)).alias("items"))
    return grouped.select(
        F.col("request_no").alias("request_id"),
        F.col("food_ids").alias("requested_ids"),
        F.to_json("items").alias("body"),
        received_at.cast("timestamp").alias("received_at"),
    )
