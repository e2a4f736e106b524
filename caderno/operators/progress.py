"""Progress over weeks and months: phases of losing and gaining weight, and meal plans against what was eaten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderno.functions.dates import month_of, strict_date
from caderno.operators.facts import diet_fact
from caderno.operators.insights import month_of_key
from caderno.operators.meals import enrich_meals

MEAL = ["subject_id", "nome_arquivo", "ordem"]


def week_start(year: Column, week: Column) -> Column:
    """Monday of an ISO week; the fourth of January lies in the first week of its year."""
    first = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(F.date_trunc("week", first).cast("date"), (week - 1) * 7)


def phase(surplus: Column, goal: float) -> Column:
    return (
        F.when(surplus < -goal, "deficit_excessivo").when(surplus < 0, "cutting")
        .when(surplus <= goal, "bulking").when(surplus > goal, "superavit_excessivo")
    )


def diet_phases(weeks: DataFrame, composition: DataFrame, goal: float = 300.0) -> DataFrame:
    """Longest runs of consecutive weeks in the same phase, with weight and lean mass at both ends.

    ``weeks`` is the weekly health summary. A week without a surplus, or without a row, ends a
    phase; a new year does not.
    """
    dated = weeks.select(
        "subject_id", week_start(F.col("ano_iso"), F.col("semana")).alias("inicio"), phase(F.col("superavit_medio"), goal).alias("fase"), "peso_medio"
    ).filter(F.col("fase").isNotNull())
    lean = composition.filter(F.col("massa_magra").isNotNull()).groupBy("subject_id", F.date_trunc("week", "data").cast("date").alias("inicio")).agg(
        F.min(F.struct("data", "massa_magra")).alias("primeira"), F.max(F.struct("data", "massa_magra")).alias("ultima")
    )
    nth = F.row_number().over(Window.partitionBy("subject_id", "fase").orderBy("inicio"))
    # Weeks of one run keep the same distance from their number.
    runs = dated.withColumn("run", F.date_sub("inicio", (nth * 7).cast("int"))).join(lean, ["subject_id", "inicio"], "left")
    return runs.groupBy("subject_id", "fase", "run").agg(
        F.min("inicio").alias("inicio"), F.count(F.lit(1)).alias("semanas"),
        F.min_by("peso_medio", "inicio").alias("peso_inicial"), F.max_by("peso_medio", "inicio").alias("peso_final"),
        F.min("primeira")["massa_magra"].alias("massa_magra_inicial"), F.max("ultima")["massa_magra"].alias("massa_magra_final"),
    ).select("subject_id", "inicio", "fase", "semanas", "peso_inicial", "peso_final", "massa_magra_inicial", "massa_magra_final")


def meal_plan_adherence(meals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Goals written in the notes per subject and month: how many were met, and what they would and did amount to.

    The items of a goal are priced as if it had been met. Meals that are not goals don't count.
    """
    goals = meals.filter(F.col("eh_meta") & strict_date(F.col("data_referencia")).isNotNull())
    key = ["subject_id", "mes"]
    months = goals.groupBy("subject_id", month_of(strict_date(F.col("data_referencia"))).alias("mes")).agg(
        F.count(F.lit(1)).alias("metas"), F.count(F.when(F.col("foi_feito"), 1)).alias("metas_feitas")
    )
    priced = diet_fact(enrich_meals(goals.withColumn("foi_feito", F.lit(True))), dimension).join(goals.select(*MEAL, "foi_feito"), MEAL)
    eaten, burned = F.col("caloria") > 0, F.col("caloria") < 0
    total = lambda kind, value: F.coalesce(F.abs(F.sum(F.when(kind, F.col(value)))), F.lit(0.0))
    sums = [
        total(kind & when, value).alias(f"{name}_{end}")
        for name, kind, value in (("caloria", eaten, "caloria"), ("proteina", eaten, "proteina"), ("exercicio", burned, "caloria"))
        for when, end in ((F.lit(True), "planejad" + name_ending(name)), (F.col("foi_feito"), "feit" + name_ending(name)))
    ]
    items = priced.groupBy("subject_id", month_of_key(F.col("data_referencia")).alias("mes")).agg(
        *sums, F.count(F.when(F.col("caloria").isNull(), 1)).alias("itens_sem_caloria")
    )
    return months.join(items, key, "left").na.fill(0)


def name_ending(name: str) -> str:
    """Ending of the participle that goes with a measure's name."""
    return "o" if name.endswith("o") else "a"
