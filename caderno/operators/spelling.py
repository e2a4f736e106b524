"""Misspelled food names and the usual spelling of each.

Two names are alike if one is the other with a single character left out. They meet by an
equality join of names with those shortened names, never by comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.operators.similar_names import compared_name

SHORTEST = 5


def name_counts(*names: DataFrame) -> DataFrame:
    """Occurrences of each compared name (``nome``, ``ocorrencias``) in one-column tables; empty names are left out."""
    counts = None
    for rows in names:
        # Counted as written first, so that each spelling is folded once.
        part = rows.toDF("nome").groupBy("nome").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    folded = counts.select(compared_name(F.col("nome")).alias("nome"), "n").filter("nome != ''")
    return folded.groupBy("nome").agg(F.sum("n").alias("ocorrencias"))


def next_names(counts: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """For each name the alike one that occurs most, if it occurs more often: nome, proximo."""
    size = F.char_length("nome")
    places = F.sequence(F.lit(1), size)
    without = F.transform(places, lambda i: F.concat(F.substring("nome", F.lit(1), i - 1), F.substr("nome", i + 1)))
    shortened = counts.filter(size > shortest).select(
        F.col("nome").alias("longo"), F.col("ocorrencias").alias("n_longo"), F.explode(F.array_distinct(without)).alias("nome")
    )
    alike = shortened.join(counts, "nome")
    longer, shorter = F.struct(F.col("longo").alias("nome"), F.col("n_longo").alias("n")), F.struct("nome", F.col("ocorrencias").alias("n"))
    both = F.inline(F.array(F.struct(longer.alias("de"), shorter.alias("para")), F.struct(shorter.alias("de"), longer.alias("para"))))
    better = alike.select(both).filter("para.n > de.n")
    return better.groupBy(F.col("de.nome").alias("nome")).agg(
        F.min_by("para.nome", F.struct((-F.col("para.n")).alias("n"), F.col("para.nome").alias("nome"))).alias("proximo")
    )


def correct_spelling(counts: DataFrame) -> DataFrame:
    """Names that lead to a more frequent one, with the last name of that way and how often both occur.

    Every round doubles the steps that are followed, so long ways take few rounds.
    """
    ways = next_names(counts).checkpoint()
    while True:
        onward = ways.select(F.col("nome").alias("proximo"), F.col("proximo").alias("depois"))
        longer = ways.join(onward, "proximo", "left").select("nome", F.coalesce("depois", "proximo").alias("proximo"), "depois").checkpoint()
        ways = longer.select("nome", "proximo")
        if longer.filter("depois is not null").isEmpty():
            break
    target = counts.select(F.col("nome").alias("nome_corrigido"), F.col("ocorrencias").alias("ocorrencias_corrigido"))
    return ways.withColumnRenamed("proximo", "nome_corrigido").join(counts, "nome").join(target, "nome_corrigido").select(
        "nome", "ocorrencias", "nome_corrigido", "ocorrencias_corrigido"
    )
