"""Health enrichment: attribute labels to one typed row per subject and day.

Shuffles: one ``groupBy(subject, day)`` for the pivot and one window
partitioned by subject for the interpolation. A subject's window holds one row
per note day, so its size is bounded by the calendar span of its notes (a few
thousand rows), however many notes the subject writes per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderno.functions.dates import strict_date
from caderno.functions.text import strip_ws

DEFAULT_KEYS: Sequence[str] = ("peso", "satisfacao", "sono", "humor")
DAY_KEY = ["subject_id", "data_referencia"]

# Mifflin-St Jeor basal energy (kcal/day) with its constants, times an activity factor.
WEIGHT_FACTOR = 10.0
HEIGHT_FACTOR = 6.25
AGE_FACTOR = 5.0
OFFSET = 5.0
ACTIVITY_FACTOR = 1.2

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def pivot_attributes(attributes: DataFrame, keys: Sequence[str] | None = DEFAULT_KEYS) -> DataFrame:
    """One row per (subject, day) with one STRING column per key.

    Within a day the note with the greatest file name wins. With ``keys=None``
    the keys are discovered from the data (an extra job, bounded by Spark's
    pivot limit), so the columns depend on the data; pass a key list at scale.
    """
    grouped = attributes.groupBy(*DAY_KEY)
    if keys is None:
        return grouped.pivot("tipo").agg(F.max_by("valor", "nome_arquivo"))
    aggs = []
    for key in keys:
        hit = F.col("tipo") == key
        aggs.append(F.max_by(F.when(hit, F.col("valor")), F.when(hit, F.col("nome_arquivo"))).alias(key))
    # Days whose labels are all outside ``keys`` still get a (NULL) row.
    return grouped.agg(*aggs)


def silver_attributes(attributes: DataFrame, keys: Sequence[str] = ("peso", "satisfacao")) -> DataFrame:
    """Per (subject, day): the string maximum of each key's values."""
    aggs = [F.max(F.when(F.col("tipo") == k, F.col("valor"))).alias(k) for k in keys]
    return attributes.groupBy(*DAY_KEY).agg(*aggs)


def derive_date_fields(pivoted: DataFrame, profiles: DataFrame) -> DataFrame:
    """Strict day, its ``yyyyMMdd`` key and the age in that year from the birth year."""
    births = profiles.select("subject_id", "birth_year")
    data = strict_date(F.col("data_referencia"))
    return (
        pivoted.select(*DAY_KEY, data.alias("data"))
        .join(births, "subject_id", "left")
        .select(
            *DAY_KEY,
            "data",
            F.date_format("data", "yyyyMMdd").alias("data_key"),
            (F.year("data") - F.col("birth_year")).cast("int").alias("idade"),
        )
    )


def clean_number(col: Column) -> Column:
    """Written number to DOUBLE: blank is NULL, decimal comma accepted, anything else NULL."""
    text = F.regexp_replace(strip_ws(col), ",", ".")
    return F.when(text.rlike(_DECIMAL), text.cast("double"))


def clean_weight(pivoted: DataFrame) -> DataFrame:
    return pivoted.select(*DAY_KEY, clean_number(F.col("peso")).alias("peso_kg"))


def interpolate_linear(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` filled linearly by elapsed days within ``keys``.

    Known values stay; a gap between two known values is filled on the line
    between them; values after the last known one repeat it; values before the
    first stay NULL; no rows are added. The previous known point comes from an
    ascending running frame and the next one from a descending running frame,
    so both are O(n) per partition and share one shuffle by ``keys``.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(time).alias("t"), F.col(value).alias("v")))
    up = Window.partitionBy(*keys).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn("_prev", F.last(known, ignorenulls=True).over(up)).withColumn(
        "_next", F.last(known, ignorenulls=True).over(down)
    )
    p, n = F.col("_prev"), F.col("_next")
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
        .when(p.isNull(), F.lit(None).cast("double"))
        .when(n.isNull(), p["v"].cast("double"))
        .otherwise(
            p["v"] + (n["v"] - p["v"]) * F.datediff(F.col(time), p["t"]) / F.datediff(n["t"], p["t"])
        )
    )
    return staged.withColumn(out, filled).drop("_prev", "_next")


def interpolate_weight(weights: DataFrame) -> DataFrame:
    """Fill missing weights per subject linearly over elapsed days.

    Input columns: subject_id, data (DATE, non-NULL), peso_kg.
    """
    filled = interpolate_linear(weights, ["subject_id"], "data", "peso_kg", "peso")
    return filled.select("subject_id", "data", "peso")


def basal_energy(peso: Column, altura: Column, idade: Column) -> Column:
    """Daily basal need in kcal; NULL without weight, height in cm or age.

    A height of 1 or 2 was typed in whole metres, which says too little to convert.
    """
    height = F.when(~altura.isin(1, 2), altura)
    return (
        WEIGHT_FACTOR * peso + HEIGHT_FACTOR * height - AGE_FACTOR * idade + OFFSET
    ) * ACTIVITY_FACTOR


def enrich_health(attributes: DataFrame, profiles: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Attribute labels to one typed row per subject and dated day.

    Columns: subject_id, data_referencia (yyyyMMdd), the other label columns,
    peso (cleaned and interpolated), idade, altura, caloria_basal.
    """
    keys = list(keys)
    pivoted = pivot_attributes(attributes, keys)
    prof = profiles.select("subject_id", "birth_year", "altura")
    data = strict_date(F.col("data_referencia"))
    dated = (
        pivoted.withColumn("data", data)
        .filter(F.col("data").isNotNull())
        .withColumn("peso_kg", clean_number(F.col("peso")))
    )
    staged = interpolate_linear(dated, ["subject_id"], "data", "peso_kg", "peso")
    joined = staged.join(prof, "subject_id", "left")
    idade = (F.year("data") - F.col("birth_year")).cast("int")
    others = [k for k in keys if k != "peso"]
    return joined.select(
        "subject_id",
        F.date_format("data", "yyyyMMdd").alias("data_referencia"),
        *others,
        "peso",
        idade.alias("idade"),
        F.col("altura").cast("bigint").alias("altura"),
        basal_energy(F.col("peso"), F.col("altura"), idade).alias("caloria_basal"),
    )
