"""Habits that often fall on the same day, found by frequent-pattern mining over all subjects' days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.functions.dates import strict_date
from caderno.functions.text import strip_ws

HABITS = "habitos"


def _named(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def daily_habits(tasks: DataFrame, items: DataFrame, health: DataFrame) -> DataFrame:
    """One row per subject and day with its habits: done tasks, foods and exercise, mood and satisfaction.

    Takes the bronze tasks, the enriched meal items and the enriched labels. Days without a
    valid date, and labels that are missing or blank, are left out.
    """
    labels = F.explode(F.array(*[
        _named(kind, F.when(strip_ws(F.col(kind)) != "", strip_ws(F.col(kind)))) for kind in ("humor", "satisfacao")
    ]))
    day = strict_date(F.col("data_referencia"))
    rows = (
        tasks.filter("foi_feito").select("subject_id", day.alias("data"), _named("tarefa", F.col("categoria")).alias("habito"))
        .unionByName(items.select("subject_id", day.alias("data"), _named("alimento", F.col("alimento")).alias("habito")))
        .unionByName(health.select("subject_id", F.to_date("data_referencia", "yyyyMMdd").alias("data"), labels.alias("habito")))
    )
    known = rows.filter(F.col("data").isNotNull() & F.col("habito").isNotNull())
    return known.groupBy("subject_id", "data").agg(F.collect_set("habito").alias(HABITS))


def _one_more(sets: DataFrame) -> DataFrame:
    """Each set with each one of the habits that may still follow it on its day."""
    longer = sets.select(HABITS, "resto", F.posexplode("resto").alias("i", "habito"))
    return longer.select(
        F.concat(HABITS, F.array("habito")).alias(HABITS),
        F.slice("resto", F.col("i") + 2, F.size("resto")).alias("resto"),
    )


def habit_patterns(days: DataFrame, min_pct: float = 1.0) -> DataFrame:
    """Sets of two or more habits found together on at least ``min_pct`` percent of the days.

    ``days`` holds a set of texts per row in ``habitos`` and is read several times. ``lift``
    tells how much more often the set occurs than if its habits were independent. No days
    give no rows.

    Sets are counted by size, and only the frequent ones of a size are made longer. So memory
    depends on the number of different sets, not on that of the days. Needs a checkpoint folder.
    """
    total = days.count()
    often = F.lit(100) * F.col("dias") >= F.lit(min_pct) * total
    count = F.count(F.lit(1)).alias("dias")
    single = days.select(F.explode(HABITS).alias("habito")).groupBy("habito").agg(count).filter(often).checkpoint()
    # Few habits can be on one percent of the days each, so their list is short.
    usual = single.agg(F.array_sort(F.collect_list("habito")).alias("usuais"))
    # From here on a habit is its place in that list, which is quicker to copy and compare.
    places = F.transform(F.array_intersect("usuais", HABITS), lambda h: F.array_position("usuais", h).cast("int"))
    of_day = days.crossJoin(F.broadcast(usual)).select(places.alias("resto")).filter(F.size("resto") > 1).checkpoint()
    sets = _one_more(_one_more(of_day.withColumn(HABITS, F.array().cast("array<int>"))))
    found = larger = sets.groupBy(HABITS).agg(count).filter(often).checkpoint()
    while not larger.isEmpty():
        sets = _one_more(sets.join(F.broadcast(larger.select(HABITS)), HABITS, "left_semi"))
        larger = sets.groupBy(HABITS).agg(count).filter(often).checkpoint()
        found = found.unionByName(larger)
    names = F.transform(HABITS, lambda i: F.element_at("usuais", i))
    found = found.crossJoin(F.broadcast(usual)).select(names.alias(HABITS), "dias")
    support = F.col("dias") / total
    return (
        found.select(HABITS, "dias", F.explode(HABITS).alias("habito"))
        .join(single.select("habito", support.alias("parte")), "habito")
        .groupBy(HABITS, "dias")
        .agg(F.product("parte").alias("chance"))
        .select(HABITS, "dias", support.alias("suporte"), (support / F.col("chance")).alias("lift"))
    )
