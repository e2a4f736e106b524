"""Diet and health facts, their daily aggregates, and the calendar dimension.

Shuffles: the diet fact joins items to the food dimension (broadcast when the
dimension is small, which AQE decides from its measured size at run time, else
a sort-merge join whose skewed partitions AQE splits); the daily aggregates
are one partial aggregation keyed by (subject, day); the health fact joins two
per-(subject, day) tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.functions.dates import day_string_key
from caderno.functions.text import fold_text

NUTRIENTS = ["proteina", "gordura", "carboidrato", "caloria"]
DAY = ["subject_id", "data_referencia"]
ITEM_KEY = ["subject_id", "nome_arquivo", "ordem", "item_no", "part_no"]
DEFAULT_ACTIVITY = "academia"
PROTEIN_PER_KG = 1.8

CALENDAR_START = _dt.date(2000, 1, 1)
CALENDAR_END = _dt.date(2050, 12, 31)


def dimension_by_food_unit(dimension: DataFrame) -> DataFrame:
    """One dimension row per (name, unit): the smallest id if several."""
    cols = ["id_alimento", "quantidade_referencia", *NUTRIENTS]
    return (
        dimension.filter(F.col("nome_alimento").isNotNull() & F.col("unidade_de_medida").isNotNull())
        .groupBy("nome_alimento", "unidade_de_medida")
        .agg(F.min_by(F.struct(*cols), F.col("id_alimento")).alias("d"))
        .select("nome_alimento", "unidade_de_medida", *[F.col(f"d.{c}").alias(c) for c in cols])
    )


def diet_fact(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each item priced in nutrients by its food and unit; unmatched items keep NULLs."""
    dim = dimension_by_food_unit(dimension)
    joined = items.join(
        dim,
        (items["alimento"] == dim["nome_alimento"]) & (items["unidade"] == dim["unidade_de_medida"]),
        "left",
    )
    per_ref = {
        n: F.try_divide(F.col(n).cast("double") * F.col("quantidade"), F.col("quantidade_referencia").cast("double"))
        for n in NUTRIENTS
    }
    ref_ok = F.col("quantidade_referencia").isNotNull() & (F.col("quantidade_referencia") != 0)
    return joined.select(
        *ITEM_KEY,
        day_string_key(F.col("data_referencia")).alias("data_referencia"),
        F.col("id_alimento"),
        F.col("quantidade"),
        *[F.when(ref_ok, per_ref[n]).alias(n) for n in NUTRIENTS],
    )


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("data_referencia").isNotNull())


def daily_exercise(fact: DataFrame) -> DataFrame:
    """|sum of calories| of negative-calorie rows per subject and day."""
    neg = _dated(fact).filter(F.col("caloria") < 0)
    return neg.groupBy(*DAY).agg(F.abs(F.sum("caloria")).alias("caloria_exercicio"))


def daily_intake(fact: DataFrame) -> DataFrame:
    """|sum| of calories and of protein over positive-calorie rows per subject and day."""
    pos = _dated(fact).filter(F.col("caloria") > 0)
    return pos.groupBy(*DAY).agg(
        F.abs(F.sum("caloria")).alias("caloria_consumida"),
        F.abs(F.sum("proteina")).alias("proteina_consumida"),
    )


def subject_activity_ids(profiles: DataFrame, dimension: DataFrame, subjects: DataFrame) -> DataFrame:
    """(subject_id, id_alimento) of each subject's tracked activity food.

    The activity is the profile's folded ``atividade``, or the default when
    the profile or value is missing; it resolves to every dimension row of
    that name. ``subjects`` lists the subjects that need one.
    """
    named = subjects.select("subject_id").distinct().join(
        profiles.select("subject_id", "atividade"), "subject_id", "left"
    )
    activity = F.coalesce(fold_text(F.col("atividade")), F.lit(DEFAULT_ACTIVITY))
    named = named.select("subject_id", activity.alias("activity"))
    foods = dimension.select(F.col("nome_alimento").alias("activity"), "id_alimento").filter(
        F.col("id_alimento").isNotNull()
    )
    return named.join(foods, "activity").select("subject_id", "id_alimento").distinct()


def daily_activity_hours(fact: DataFrame, activity_ids: DataFrame) -> DataFrame:
    """Hours of each subject's tracked activity per day."""
    rows = _dated(fact).filter(F.col("id_alimento").isNotNull())
    hits = rows.join(activity_ids, ["subject_id", "id_alimento"], "left_semi")
    return hits.groupBy(*DAY).agg(F.sum("quantidade").alias("horas"))


def daily_measures(fact: DataFrame, activity_ids: DataFrame) -> DataFrame:
    """Exercise, activity hours and intake per (subject, day) in one aggregation."""
    flagged = _dated(fact).join(
        activity_ids.withColumn("_is_activity", F.lit(True)), ["subject_id", "id_alimento"], "left"
    )
    neg, pos = F.col("caloria") < 0, F.col("caloria") > 0
    return flagged.groupBy(*DAY).agg(
        F.abs(F.sum(F.when(neg, F.col("caloria")))).alias("caloria_exercicio"),
        F.sum(F.when(F.col("_is_activity"), F.col("quantidade"))).alias("horas"),
        F.max(F.col("_is_activity")).alias("_has_activity"),
        F.max(pos).alias("_has_intake"),
        F.abs(F.sum(F.when(pos, F.col("caloria")))).alias("caloria_consumida"),
        F.abs(F.sum(F.when(pos, F.col("proteina")))).alias("proteina_consumida"),
    )


def _round2(col: Column) -> Column:
    """Round half away from zero to two decimals, applied once at the end."""
    return F.round(col, 2)


def health_fact(health: DataFrame, daily: DataFrame) -> DataFrame:
    """Health fact per (subject, day): weight, basal need, intake, exercise, surplus, protein target.

    ``health`` is the enriched attribute table; ``daily`` is :func:`daily_measures`.
    Days with meals but no attributes are absent.
    """
    h = health.select(
        "subject_id",
        F.col("data_referencia").cast("bigint").alias("data_referencia"),
        F.col("idade").cast("bigint").alias("idade"),
        "peso",
        "altura",
        "caloria_basal",
    )
    j = h.join(daily, DAY, "left")
    consumed = F.coalesce(F.when(F.col("_has_intake"), F.col("caloria_consumida")), F.lit(0.0))
    protein = F.coalesce(F.when(F.col("_has_intake"), F.col("proteina_consumida")), F.lit(0.0))
    total = F.col("caloria_basal") + F.coalesce(F.col("caloria_exercicio"), F.lit(0.0))
    hours = F.when(F.col("_has_activity"), F.col("horas"))
    r = _round2
    return j.select(
        "subject_id",
        "data_referencia",
        "idade",
        r(F.col("peso")).alias("peso"),
        "altura",
        r(F.col("caloria_basal")).alias("caloria_basal"),
        r(consumed).alias("caloria_consumida"),
        r(total).alias("caloria_total"),
        r(consumed - total).alias("caloria_superavit"),
        r(hours).alias("horas_academia"),
        r(protein).alias("proteina_consumida"),
        r(PROTEIN_PER_KG * F.col("peso")).alias("meta_proteina"),
    )


def calendar_dimension(
    spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day: key, date, day, month, English month name, year, ISO week, quarter, weekday flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("data")
    )
    return days.select(
        F.date_format("data", "yyyyMMdd").cast("bigint").alias("id_calendario"),
        "data",
        F.dayofmonth("data").cast("bigint").alias("dia"),
        F.month("data").cast("bigint").alias("mes"),
        F.date_format("data", "MMMM").alias("mes_nome"),
        F.year("data").cast("bigint").alias("ano"),
        F.weekofyear("data").cast("bigint").alias("semana_do_ano"),
        F.quarter("data").cast("bigint").alias("trimestre"),
        F.dayofweek("data").between(2, 6).alias("eh_semana_util"),
    )
