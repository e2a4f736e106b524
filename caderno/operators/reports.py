"""Reports over the bronze tables and facts: previews, top-k, rollups, streaks, trends, sketches.

Top-k reports use ``orderBy().limit()`` (planned as ``TakeOrderedAndProject``,
a per-partition top-k and one small merge) or a ranked window that Spark
plans with ``WindowGroupLimit``, which prunes each group before the shuffle.
Windows are partitioned by subject over per-day rows, whose count per subject
is bounded by the calendar span, never by how many notes a subject writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderno.functions.dates import month_of, strict_date
from caderno.operators.facts import NUTRIENTS, dimension_by_food_unit


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` rows, unordered."""
    return df.limit(n)


def done_tasks(tasks: DataFrame, n: int = 1000) -> DataFrame:
    return (
        tasks.filter(F.col("foi_feito"))
        .select("subject_id", "data_referencia", "categoria", "descricao")
        .limit(n)
    )


def recent_meals(meals: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest done meals (day string descending, then a total key)."""
    return (
        meals.filter(F.col("foi_feito"))
        .select("subject_id", "nome_arquivo", "ordem", "data_referencia", "descricao")
        .orderBy(
            F.col("data_referencia").desc(),
            F.col("subject_id").asc(),
            F.col("nome_arquivo").asc(),
            F.col("ordem").asc(),
        )
        .limit(n)
    )


def audit_quantities(items: DataFrame, values: Sequence[float] = (10.0, 0.5), n: int = 100) -> DataFrame:
    """Items whose quantity equals one of ``values`` (numbers, not strings), at most ``n``."""
    return items.filter(F.col("quantidade").isin(*[float(v) for v in values])).limit(n)


def daily_macros(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net nutrient sums per subject and calendar date, newest first.

    The calendar has a fixed size (one row per day of a bounded range), so it
    is broadcast and the join runs map-side; a single aggregation follows.
    """
    cal = F.broadcast(calendar.select("id_calendario", "data"))
    joined = fact.join(cal, fact["data_referencia"] == cal["id_calendario"], "left")
    return (
        joined.groupBy("subject_id", "data")
        .agg(*[F.sum(n).alias(n) for n in NUTRIENTS])
        .orderBy(F.col("data").desc_nulls_last(), F.col("subject_id"))
    )


def day_detail(fact: DataFrame, dimension: DataFrame, days: Sequence[int] = (20260708,)) -> DataFrame:
    """Fact rows of the chosen days with the food name, newest first."""
    names = (
        dimension.filter(F.col("id_alimento").isNotNull())
        .groupBy("id_alimento")
        .agg(F.min("nome_alimento").alias("nome_alimento"))
    )
    chosen = fact.filter(F.col("data_referencia").isin(*[int(d) for d in days]))
    return (
        chosen.join(names, "id_alimento", "left")
        .select(
            "subject_id",
            "nome_arquivo",
            "ordem",
            "item_no",
            "part_no",
            "data_referencia",
            "id_alimento",
            "nome_alimento",
            "quantidade",
            *NUTRIENTS,
        )
        .orderBy(
            F.col("data_referencia").desc(),
            "subject_id",
            "nome_arquivo",
            "ordem",
            "item_no",
            "part_no",
        )
    )


def health_history(health_fact: DataFrame, n: int = 50) -> DataFrame:
    """Each subject's ``n`` newest health-fact days with their position (1 = newest)."""
    w = Window.partitionBy("subject_id").orderBy(F.col("data_referencia").desc())
    ranked = health_fact.withColumn("posicao", F.row_number().over(w).cast("int"))
    return (
        ranked.filter(F.col("posicao") <= n)
        .select(
            "subject_id",
            "data_referencia",
            "posicao",
            "peso",
            "caloria_basal",
            "caloria_consumida",
            "caloria_total",
            "caloria_superavit",
            "horas_academia",
            "proteina_consumida",
            "meta_proteina",
        )
        .orderBy("subject_id", F.col("data_referencia").desc())
    )


def goal_tracking(health_fact: DataFrame, band: float = 300.0) -> DataFrame:
    """Calorie band targets and flags for calorie band, protein target and exercise."""
    total = F.col("caloria_total")
    low, high = total - F.lit(float(band)), total + F.lit(float(band))
    exercised = F.coalesce(F.col("horas_academia") > 0, F.lit(False)) | F.coalesce(
        F.col("caloria_total") > F.col("caloria_basal"), F.lit(False)
    )
    return health_fact.select(
        "subject_id",
        "data_referencia",
        low.alias("meta_caloria_deficit"),
        high.alias("meta_caloria_superavit"),
        F.col("caloria_consumida").between(low, high).alias("na_faixa"),
        (F.col("proteina_consumida") >= F.col("meta_proteina")).alias("proteina_ok"),
        exercised.alias("exercitou"),
    )


def iso_year(date_col: Column) -> Column:
    """ISO week-numbering year: the year of the Thursday of the date's ISO week."""
    weekday = (F.dayofweek(date_col) + 5) % 7  # Monday 0 .. Sunday 6
    return F.year(F.date_add(F.date_sub(date_col, weekday), 3))


def weekly_health_summary(health_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = F.broadcast(
        calendar.select(
            "id_calendario",
            iso_year(F.col("data")).cast("int").alias("ano_iso"),
            F.col("semana_do_ano").cast("int").alias("semana"),
        )
    )
    j = health_fact.join(cal, health_fact["data_referencia"] == cal["id_calendario"])
    return j.groupBy("subject_id", "ano_iso", "semana").agg(
        F.count(F.lit(1)).alias("dias"),
        F.avg("peso").alias("peso_medio"),
        F.avg("caloria_consumida").alias("caloria_consumida_media"),
        F.avg("caloria_superavit").alias("superavit_medio"),
        F.coalesce(F.sum("horas_academia"), F.lit(0.0)).alias("horas_academia"),
    )


def task_completion_by_category(tasks: DataFrame) -> DataFrame:
    data = strict_date(F.col("data_referencia"))
    dated = tasks.withColumn("_d", data).filter(F.col("_d").isNotNull())
    done = F.col("foi_feito")
    agg = dated.groupBy("subject_id", month_of(F.col("_d")).alias("mes"), "categoria").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(done, 1)).alias("feitas"),
        F.coalesce(F.sum(F.when(done, F.col("quantidade_esforco"))), F.lit(0)).cast("bigint").alias("esforco_feito"),
    )
    return agg.select(
        "subject_id",
        "mes",
        "categoria",
        "total",
        "feitas",
        (F.col("feitas") / F.col("total")).alias("taxa"),
        "esforco_feito",
    )


def _dated_items(items: DataFrame) -> DataFrame:
    return items.withColumn("_d", strict_date(F.col("data_referencia"))).filter(F.col("_d").isNotNull())


def monthly_top_foods(items: DataFrame, k: int = 5) -> DataFrame:
    """Each subject's ``k`` most frequent foods per month (ties by name)."""
    counts = (
        _dated_items(items)
        .filter(F.col("alimento").isNotNull())
        .groupBy("subject_id", month_of(F.col("_d")).alias("mes"), "alimento")
        .agg(F.count(F.lit(1)).alias("itens"))
    )
    w = Window.partitionBy("subject_id", "mes").orderBy(F.col("itens").desc(), F.col("alimento").asc())
    ranked = counts.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("posicao") <= k).select("subject_id", "mes", "posicao", "alimento", "itens")


def unknown_food_backlog(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Foods whose items get no calories, with item and subject counts and the reason.

    Items are counted per food, unit and subject first, so only these counts meet the dimension.
    An item has calories if its food and unit have them and it has a quantity.
    """
    per_subject = (
        items.filter(F.col("alimento").isNotNull() & F.col("unidade").isNotNull())
        .groupBy("alimento", "unidade", "subject_id")
        .agg(F.count(F.lit(1)).alias("_all"), F.count("quantidade").alias("_measured"))
    )
    prices = (
        dimension_by_food_unit(dimension)
        .filter(F.col("caloria").isNotNull() & (F.col("quantidade_referencia") != 0))
        .select(F.col("nome_alimento").alias("alimento"), F.col("unidade_de_medida").alias("unidade"), F.lit(True).alias("_priced"))
    )
    unpriced = F.col("_all") - F.when(F.col("_priced"), F.col("_measured")).otherwise(0)
    counts = (
        per_subject.join(prices, ["alimento", "unidade"], "left")
        .withColumn("_unpriced", unpriced)
        .filter(F.col("_unpriced") > 0)
        .groupBy("alimento", "unidade")
        .agg(F.sum("_unpriced").alias("itens"), F.count("subject_id").alias("sujeitos"))
    )
    names = dimension.filter(F.col("nome_alimento").isNotNull()).groupBy(
        F.col("nome_alimento").alias("alimento")
    ).agg(F.collect_set("unidade_de_medida").alias("_units"))
    j = counts.join(names, "alimento", "left")
    motivo = (
        F.when(F.col("_units").isNull(), F.lit("sem_alimento"))
        .when(~F.array_contains(F.col("_units"), F.col("unidade")), F.lit("unidade_diferente"))
        .otherwise(F.lit("sem_nutrientes"))
    )
    return j.select("alimento", "unidade", "itens", "sujeitos", motivo.alias("motivo"))


def rejected_notes_report(rejects: DataFrame, current: DataFrame) -> DataFrame:
    totals = current.groupBy("subject_id").agg(F.count(F.lit(1)).alias("total_notas"))
    per = rejects.groupBy("subject_id", "reason").agg(
        F.count(F.lit(1)).alias("notas"), F.max("nome_arquivo").alias("ultima")
    )
    return per.join(totals, "subject_id", "left").select(
        "subject_id", "reason", "notas", "total_notas", "ultima"
    )


def late_uploads_report(note_files: DataFrame) -> DataFrame:
    """Per subject: uploads, late ones (> 1 day), the greatest delay, and re-sends.

    Every file has exactly one first upload, so re-sends are uploads minus
    distinct files. Two partial aggregations (per file, then per subject)
    replace a window per file, so a file re-sent any number of times is
    pre-summed in every task instead of gathered into one.
    """
    uploads = note_files.dropDuplicates(["upload_id"]).select(
        "subject_id",
        "nome_arquivo",
        "uploaded_at",
        strict_date(F.substring_index("nome_arquivo", ".", 1)).alias("_d"),
    ).filter(F.col("_d").isNotNull())
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("uploaded_at") / 86400).cast("int"))
    delay = F.datediff(utc_day, F.col("_d"))
    per_file = uploads.withColumn("_delay", delay).groupBy("subject_id", "nome_arquivo").agg(
        F.count(F.lit(1)).alias("_uploads"),
        F.count(F.when(F.col("_delay") > 1, 1)).alias("_late"),
        F.max("_delay").alias("_max"),
    )
    return per_file.groupBy("subject_id").agg(
        F.sum("_uploads").cast("bigint").alias("uploads"),
        F.sum("_late").cast("bigint").alias("atrasados"),
        F.max("_max").cast("bigint").alias("atraso_max"),
        (F.sum("_uploads") - F.count(F.lit(1))).cast("bigint").alias("reenvios"),
    )


def note_streaks(current: DataFrame) -> DataFrame:
    """Distinct note days, longest streak (earliest on ties) and the streak ending on the last day."""
    days = (
        current.select("subject_id", strict_date(F.col("data_referencia")).alias("d"))
        .filter(F.col("d").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("subject_id").orderBy("d")
    grouped = days.withColumn("_run", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    runs = grouped.groupBy("subject_id", "_run").agg(
        F.count(F.lit(1)).alias("len"), F.min("d").alias("start"), F.max("d").alias("end")
    )
    return runs.groupBy("subject_id").agg(
        F.sum("len").alias("dias"),
        F.max("len").alias("maior_sequencia"),
        F.min_by(F.col("start"), F.struct((-F.col("len")).alias("l"), F.col("start").alias("s"))).alias(
            "inicio_maior"
        ),
        F.max_by(F.col("len"), F.col("end")).alias("ultima_sequencia"),
    )


def weight_rolling_average(health: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing mean and count of recorded weight."""
    d = F.to_date(F.col("data_referencia"), "yyyyMMdd")
    w = Window.partitionBy("subject_id").orderBy(F.col("_day")).rangeBetween(-6, 0)
    staged = health.withColumn("_day", F.unix_date(d))
    return staged.select(
        "subject_id",
        "data_referencia",
        "peso",
        F.avg("peso").over(w).alias("media_7d"),
        F.count("peso").over(w).alias("n_7d"),
    )


def weight_trend_forecast(health: DataFrame, window_days: int = 28, horizon: int = 7) -> DataFrame:
    """Least-squares weight line over each subject's last ``window_days`` days; forecast ahead.

    Sums are centred on the last day (t - L), so the fit stays well conditioned;
    everything is one aggregation per subject with no Python.
    """
    pts = health.filter(F.col("peso").isNotNull()).select(
        "subject_id", F.unix_date(F.to_date("data_referencia", "yyyyMMdd")).alias("t"), "peso"
    )
    last = pts.groupBy("subject_id").agg(F.max("t").alias("L"))
    win = pts.join(last, "subject_id").filter(F.col("t") >= F.col("L") - (window_days - 1))
    x = (F.col("t") - F.col("L")).cast("double")
    stats = win.groupBy("subject_id", "L").agg(
        F.count(F.lit(1)).alias("pontos"),
        F.countDistinct("t").alias("_distinct"),
        F.sum(x).alias("sx"),
        F.sum(F.col("peso")).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * F.col("peso")).alias("sxy"),
    )
    n = F.col("pontos").cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    intercept_at_last = (F.col("sy") - slope * F.col("sx")) / n
    return stats.filter(F.col("_distinct") >= 2).select(
        "subject_id",
        F.date_from_unix_date("L").alias("ultimo_dia"),
        "pontos",
        slope.alias("inclinacao_kg_dia"),
        (intercept_at_last + slope * float(horizon)).alias("previsao_7d"),
    )


def approx_distinct_foods_monthly(items: DataFrame, precision: int = 15) -> DataFrame:
    """Distinct foods and subjects per month by HyperLogLog sketches, plus the exact item count.

    One pass over the items; a month's sketch has up to 2**``precision`` registers and
    gives small counts exactly.
    """
    dated = _dated_items(items).withColumn("mes", month_of(F.col("_d")))
    distinct = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, precision)), F.lit(0)).cast("bigint")
    return dated.groupBy("mes").agg(
        distinct("alimento").alias("alimentos"),
        distinct("subject_id").alias("sujeitos"),
        F.count(F.lit(1)).alias("itens"),
    )


def approx_calorie_percentiles(intake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of daily intake per month (Greenwald-Khanna sketch)."""
    month = F.concat_ws(
        "-",
        F.substring(F.col("data_referencia").cast("string"), 1, 4),
        F.substring(F.col("data_referencia").cast("string"), 5, 2),
    )
    return (
        intake.groupBy(month.alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("dias"),
            F.percentile_approx("caloria_consumida", [0.5, 0.9], accuracy).alias("_p"),
        )
        .select("mes", "dias", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def approx_frequent_foods(items: DataFrame, support: float = 0.01) -> DataFrame:
    """Foods making up at least ``support`` of all items.

    The item total is one scalar computed first. Counting per food is a
    partial aggregation (map-side combine), so a food holding a third of all
    items is pre-summed in every task before the shuffle; counts are exact,
    which is within any undercount bound.
    """
    total = items.count()
    counts = (
        items.filter(F.col("alimento").isNotNull())
        .groupBy("alimento")
        .agg(F.count(F.lit(1)).alias("itens"))
    )
    return counts.filter(F.col("itens") >= F.lit(total * support))
