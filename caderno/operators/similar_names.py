"""Reviewed foods with names similar to a pending food's, as evidence for its nutrients.

Names are compared by their runs of three characters. Most names share frequent runs with
very many others, so joining names on runs would make a row for nearly every pair. Instead
labels are dealt into blocks and names into parts, and each task counts the shared runs of
one part and one block in arrays. A task's memory depends on the sizes of these two alone,
and only the best labels of each name leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderno.functions.text import WS, fold_text, strip_ws

RUN = 3
BLOCK, PART = 50_000, 2_000
REVIEWED = ["categoria_alimento", "proteina", "gordura", "carboidrato", "caloria"]


def compared_name(name: Column) -> Column:
    """A name without case, accents and surplus white space."""
    return F.regexp_replace(strip_ws(fold_text(name)), f"{WS}+", " ")


def settled_labels(reviewed: DataFrame) -> DataFrame:
    """One complete label (``nome``, ``label_id``) per compared name: the latest, then the greatest id."""
    complete = reviewed.dropna(subset=REVIEWED).withColumn("nome", compared_name(F.col("nome_alimento")))
    return complete.groupBy("nome").agg(F.max_by("label_id", F.struct("reviewed_at", "label_id")).alias("label_id"))


def runs_of(names: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of each name as (row, run); a shorter name is its own single run."""
    sizes = names.str.len().to_numpy(np.int64)
    text = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.int64)
    text = np.append(text + 1, np.zeros(RUN, np.int64))
    counts = np.maximum(sizes - RUN + 1, 1)
    row = np.repeat(np.arange(len(names)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start, run = (np.cumsum(sizes) - sizes)[row] + nth, np.zeros(len(row), np.int64)
    for i in range(RUN):
        # A character takes 21 bits, and zero stands for none.
        run = (run << 21) | np.where(nth + i < sizes[row], text[start + i], 0)
    order = np.lexsort((run, row))
    row, run = row[order], run[order]
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(run, prepend=-1) != 0)
    return row[new], run[new]


def best_labels(least: float, most: int):
    """Function from a part of the names and a block of labels to the best labels of each name."""

    def find(names: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
        labels = labels.sort_values("label_id", ignore_index=True)
        found = []
        if len(names) and len(labels):
            row, run = runs_of(labels["nome"])
            sizes = np.bincount(row, minlength=len(labels))
            order = np.argsort(run, kind="stable")
            row, run = row[order], run[order]
            mine, wanted = runs_of(names["nome"])
            first, last = np.searchsorted(run, wanted), np.searchsorted(run, wanted, side="right")
            edges = np.searchsorted(mine, np.arange(len(names) + 1))
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                shared = np.bincount(np.concatenate([row[first[k] : last[k]] for k in range(a, b)]), minlength=len(labels))
                near = np.flatnonzero(shared >= max((b - a) * least - 1e-9, 1))
                likeness = shared[near] / (b - a + sizes[near] - shared[near])
                near, likeness = near[likeness >= least], likeness[likeness >= least]
                best = np.argsort(-likeness, kind="stable")[:most]
                found.append((np.full(len(best), i), near[best], likeness[best]))
        which, label, likeness = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pd.DataFrame(
            {"nome": names["nome"].to_numpy()[which], "label_id": labels["label_id"].to_numpy()[label], "semelhanca": likeness}
        )

    return find


def similar_labels(names: DataFrame, labels: DataFrame, least: float = 0.3, most: int = 3) -> DataFrame:
    """Per ``nome`` in ``names`` its ``most`` similar ``labels`` (``nome``, ``label_id``): posicao, label_id, semelhanca.

    ``semelhanca`` is the share of the runs of either name that both have. Labels below
    ``least`` are left out; of equal ones the smaller ``label_id`` comes first. Both inputs
    are counted first, so they should be stored.
    """
    names, labels = names.select("nome").dropna().distinct(), labels.select("nome", "label_id").dropna()
    parts, blocks = (max(-(-rows.count() // size), 1) for rows, size in ((names, PART), (labels, BLOCK)))
    dealt = lambda n: F.pmod(F.xxhash64("nome"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    together = lambda rows: rows.repartition(parts * blocks, "parte", "bloco").groupBy("parte", "bloco")
    ours = together(names.select("nome", dealt(parts).alias("parte"), every(blocks).alias("bloco")))
    theirs = together(labels.select("nome", "label_id", every(parts).alias("parte"), dealt(blocks).alias("bloco")))
    found = ours.cogroup(theirs).applyInPandas(best_labels(least, most), "nome string, label_id long, semelhanca double")
    order = Window.partitionBy("nome").orderBy(F.desc("semelhanca"), "label_id")
    ranked = found.withColumn("posicao", F.row_number().over(order).cast("int")).filter(F.col("posicao") <= most)
    return ranked.select("nome", "posicao", "label_id", "semelhanca")


def similar_reviewed_foods(dimension: DataFrame, reviewed: DataFrame, status: str = "PENDENTE") -> DataFrame:
    """Up to three reviewed foods for each food of ``status``: id_alimento, posicao, label_id, semelhanca."""
    pending = dimension.filter(F.col("status") == status).select("id_alimento", compared_name(F.col("nome_alimento")).alias("nome")).checkpoint()
    found = similar_labels(pending, settled_labels(reviewed).checkpoint())
    return pending.join(found, "nome").select("id_alimento", "posicao", "label_id", "semelhanca")
