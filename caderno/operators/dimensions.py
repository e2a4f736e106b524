"""Food dimension and unit dead-letter table: frequencies, ranking, keys, incremental loads.

All rankings run on the aggregated ``(food, unit)`` counts, never on items:
``count_food_units`` is a partial (map-side) aggregation, so a food that makes
up a third of all items becomes one pre-summed row per task before the
shuffle, and the per-food ranking sees at most a handful of units per food.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caderno.functions.dates import strict_date
from caderno.functions.text import food_key, pair_key

PENDING = "PENDENTE"
ALTERNATE_REASON = "Unidade Alternativa"

# Reference quantity of a food by canonical unit: nutrients are stored per
# 1 unit, hour or slice, and per 100 grams or millilitres.
REFERENCE_QUANTITY = {"unidade": 1, "hora": 1, "fatia": 1, "grama": 100, "mililitro": 100}

DIMENSION_COLUMNS = [
    ("id_alimento", "bigint"),
    ("nome_alimento", "string"),
    ("unidade_de_medida", "string"),
    ("quantidade_referencia", "bigint"),
    ("status", "string"),
    ("categoria_alimento", "string"),
    ("fonte", "string"),
    ("imprecisao", "string"),
    ("proteina", "bigint"),
    ("gordura", "bigint"),
    ("carboidrato", "bigint"),
    ("caloria", "bigint"),
]
DLQ_COLUMNS = [
    "id_alimento_dlq",
    "nome_alimento",
    "unidade_observada",
    "quantidade",
    "motivo",
    "created_at",
]


def count_food_units(items: DataFrame, entity: str = "alimento", variant: str = "unidade") -> DataFrame:
    """Item rows per (food, unit); NULL foods are left out, a NULL unit is a value."""
    return (
        items.filter(F.col(entity).isNotNull())
        .groupBy(entity, variant)
        .agg(F.count(F.lit(1)).alias("quantidade"))
    )


def _rank_key(variant: str) -> Column:
    # Greatest count first, then smallest unit in binary order, NULL unit last.
    return F.struct(
        (-F.col("quantidade")).alias("neg_count"),
        F.col(variant).isNull().alias("unit_is_null"),
        F.col(variant).alias("unit"),
    )


def canonical_unit(counts: DataFrame, entity: str = "alimento", variant: str = "unidade") -> DataFrame:
    """Leading unit per food: most frequent, ties to the smallest unit, NULL losing ties."""
    best = counts.groupBy(entity).agg(
        F.min_by(F.struct(variant, "quantidade"), _rank_key(variant)).alias("best")
    )
    return best.select(
        entity, F.col(f"best.{variant}").alias(variant), F.col("best.quantidade").alias("quantidade")
    )


def alternate_units(counts: DataFrame, entity: str = "alimento", variant: str = "unidade") -> DataFrame:
    """Non-leading units of foods with two or more units, with their 1-based rank."""
    from pyspark.sql import Window

    w = Window.partitionBy(entity).orderBy(
        F.col("quantidade").desc(), F.col(variant).asc_nulls_last()
    )
    ranked = counts.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("posicao") >= 2).select(entity, variant, "quantidade", "posicao")


def food_surrogate_key(counts: DataFrame) -> DataFrame:
    return counts.select(
        "alimento",
        "unidade",
        food_key(F.col("alimento")).alias("id_alimento"),
        pair_key(F.col("alimento"), F.col("unidade")).alias("id_par"),
    )


def new_keys(rows: DataFrame, existing: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``rows`` with no match in ``existing`` on the given column pairs.

    NULLs compare equal (``<=>``), so a NULL key is stored once instead of
    being re-inserted by every load.
    """
    cond = None
    for left, right in on:
        c = rows[left].eqNullSafe(existing[right])
        cond = c if cond is None else cond & c
    return rows.join(existing, cond, "left_anti")


def new_food_keys(canonical: DataFrame, dimension: DataFrame) -> DataFrame:
    """Canonical foods whose exact name the stored dimension does not hold."""
    names = dimension.select(F.col("nome_alimento")).filter(F.col("nome_alimento").isNotNull())
    return new_keys(canonical.filter(F.col("alimento").isNotNull()), names, [("alimento", "nome_alimento")])


def _typed_null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def reference_quantity(unit: Column) -> Column:
    out = None
    for name, qty in REFERENCE_QUANTITY.items():
        out = F.when(unit == name, F.lit(qty)) if out is None else out.when(unit == name, F.lit(qty))
    return out.cast("bigint")


def new_dimension_rows(canonical_new: DataFrame) -> DataFrame:
    """Pending dimension rows for new foods, with their canonical unit."""
    fixed = {
        "id_alimento": food_key(F.col("alimento")).alias("id_alimento"),
        "nome_alimento": F.col("alimento").alias("nome_alimento"),
        "unidade_de_medida": F.col("unidade").alias("unidade_de_medida"),
        "quantidade_referencia": reference_quantity(F.col("unidade")).alias("quantidade_referencia"),
        "status": F.lit(PENDING).alias("status"),
    }
    cols = [fixed.get(n, _typed_null(n, t)) for n, t in DIMENSION_COLUMNS]
    return canonical_new.select(*cols)


def conform_dimension(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in DIMENSION_COLUMNS])


def load_food_dimension(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored dimension rows unchanged plus one pending row per new food."""
    return extend_dimension(count_food_units(items), stored)


def extend_dimension(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """:func:`load_food_dimension` from the items already counted by food and unit."""
    new_rows = new_dimension_rows(new_food_keys(canonical_unit(counts), stored))
    return conform_dimension(stored).unionByName(new_rows)


def new_dlq_rows(items: DataFrame, stored: DataFrame, now: Column) -> DataFrame:
    """Alternate (food, unit) pairs not yet stored, with their current count."""
    alternates = alternate_units(count_food_units(items))
    unseen = new_keys(
        alternates, stored, [("alimento", "nome_alimento"), ("unidade", "unidade_observada")]
    )
    return unseen.select(
        pair_key(F.col("alimento"), F.col("unidade")).alias("id_alimento_dlq"),
        F.col("alimento").alias("nome_alimento"),
        F.col("unidade").alias("unidade_observada"),
        F.col("quantidade").cast("bigint").alias("quantidade"),
        F.lit(ALTERNATE_REASON).alias("motivo"),
        now.cast(T.TimestampType()).alias("created_at"),
    )


def load_unit_dlq(items: DataFrame, stored: DataFrame, now: Column) -> DataFrame:
    """Stored dead-letter rows unchanged plus unseen alternate pairs, counts frozen."""
    return stored.select(*DLQ_COLUMNS).unionByName(new_dlq_rows(items, stored, now))


def daily_unit_counts(items: DataFrame) -> DataFrame:
    """Items per (food, day, unit) over dated items with a food; a partial aggregation."""
    dated = items.select("alimento", "unidade", strict_date(F.col("data_referencia")).alias("dia"))
    return (
        dated.filter(F.col("dia").isNotNull() & F.col("alimento").isNotNull())
        .groupBy("alimento", "dia", "unidade")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def replay_food_dimension(items: DataFrame) -> DataFrame:
    """The dimension daily loads build from an empty start: each food on its first day, with
    the leading unit among that day's items, frozen afterwards."""
    # Reduced to one row per food in two aggregations, so that the items are read once and never joined.
    best = F.min_by("unidade", _rank_key("unidade")).alias("unidade")
    of_day = daily_unit_counts(items).withColumnRenamed("n", "quantidade").groupBy("alimento", "dia").agg(best)
    lead = of_day.groupBy("alimento").agg(F.min_by(F.struct("unidade", "dia"), "dia").alias("first"))
    unit = F.col("first.unidade")
    return lead.select(
        food_key(F.col("alimento")).alias("id_alimento"),
        F.col("alimento").alias("nome_alimento"),
        unit.alias("unidade_de_medida"),
        reference_quantity(unit).alias("quantidade_referencia"),
        F.lit(PENDING).alias("status"),
        F.col("first.dia").alias("primeiro_dia"),
    )


_REPLAY_SCHEMA = "alimento STRING, unidade STRING, quantidade BIGINT, primeiro_dia DATE"


def _replay_food(food, days, units, counts_in, out: list) -> None:
    """Replay one food's (day, unit, count) rows in day order; append its stored pairs to ``out``."""
    counts: dict = {}
    stored: dict = {}
    i, total = 0, len(days)
    while i < total:
        day = days[i]
        while i < total and days[i] == day:
            counts[units[i]] = counts.get(units[i], 0) + counts_in[i]
            i += 1
        if len(counts) < 2:
            continue
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        for unit, n in ranked[1:]:
            if unit not in stored:
                stored[unit] = (n, day)
    out.extend((food, u, n, d) for u, (n, d) in stored.items())


def _replay_sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    foods = pdf["alimento"].tolist()
    days = pdf["dia"].tolist()
    units = [None if pd.isna(u) else u for u in pdf["unidade"].tolist()]
    counts = pdf["n"].astype("int64").tolist()
    out: list = []
    start = 0
    for i in range(1, len(foods) + 1):
        if i == len(foods) or foods[i] != foods[start]:
            _replay_food(foods[start], days[start:i], units[start:i], counts[start:i], out)
            start = i
    return pd.DataFrame(out, columns=["alimento", "unidade", "quantidade", "primeiro_dia"])


def _replay_partitions(batches):
    """Partitions sorted by (food, day): replay food by food, carrying a food split across batches."""
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["alimento"].iloc[-1]
        tail = pdf["alimento"] == last
        carry = pdf[tail]
        if (~tail).any():
            yield _replay_sorted(pdf[~tail])
    if carry is not None and not carry.empty:
        yield _replay_sorted(carry)


def replay_unit_dlq(items: DataFrame) -> DataFrame:
    """The dead-letter table daily loads build from an empty start, counts frozen at first insertion.

    The ranking needs the running count of every unit of a food, which is
    sequential per food: the per-(food, day, unit) counts are hash-partitioned
    by food, sorted by food and day inside each partition, and replayed by one
    Python pass per partition (``mapInPandas``). A food's rows are bounded by
    its days times its units, whatever its item count.
    """
    daily = daily_unit_counts(items)
    ordered = daily.repartition("alimento").sortWithinPartitions("alimento", "dia")
    pairs = ordered.mapInPandas(_replay_partitions, _REPLAY_SCHEMA)
    return pairs.select(
        F.col("alimento").alias("nome_alimento"),
        F.col("unidade").alias("unidade_observada"),
        pair_key(F.col("alimento"), F.col("unidade")).alias("id_alimento_dlq"),
        "quantidade",
        "primeiro_dia",
        F.lit(ALTERNATE_REASON).alias("motivo"),
    )


def dimension_unit_drift(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored foods whose frozen unit is no longer the one they are written with most.

    The dimension keeps a food's first leading unit for good, so when another
    unit takes the lead, the items in the new unit find no dimension row and
    get no nutrients. One row per such food: alimento, unidade_dimensao
    (stored), unidade_atual (current leader), itens (all items of the food)
    and itens_sem_preco (its items in a unit other than the stored one).
    """
    counts = count_food_units(items)
    leaders = canonical_unit(counts)
    per_food = counts.groupBy("alimento").agg(F.sum("quantidade").alias("itens"))
    dims = stored.select(
        F.col("nome_alimento").alias("alimento"), F.col("unidade_de_medida").alias("unidade_dimensao")
    ).filter(F.col("alimento").isNotNull()).dropDuplicates(["alimento"])
    drift = (
        leaders.join(dims, "alimento")
        .filter(~F.col("unidade").eqNullSafe(F.col("unidade_dimensao")))
        .select("alimento", "unidade_dimensao", F.col("unidade").alias("unidade_atual"))
    )
    in_stored_unit = counts.join(
        dims, (counts["alimento"] == dims["alimento"]) & counts["unidade"].eqNullSafe(dims["unidade_dimensao"]), "left_semi"
    ).groupBy("alimento").agg(F.sum("quantidade").alias("_priced_unit"))
    return (
        drift.join(per_food, "alimento")
        .join(in_stored_unit, "alimento", "left")
        .select(
            "alimento",
            "unidade_dimensao",
            "unidade_atual",
            F.col("itens").cast("bigint").alias("itens"),
            (F.col("itens") - F.coalesce(F.col("_priced_unit"), F.lit(0))).cast("bigint").alias("itens_sem_preco"),
        )
    )
