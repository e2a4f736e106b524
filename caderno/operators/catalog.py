"""Food dimension maintenance: data tests, keyed upsert, reviews, model estimates.

The dimension is keyed by ``id_alimento``. Every update here is a join on
that key followed by column-wise ``when``/``coalesce``: no row-by-row merge,
and the same code runs whether the dimension has sixty rows or sixty million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caderno.operators.dimensions import DIMENSION_COLUMNS, conform_dimension

KEY = "id_alimento"
ATTRIBUTES = ["categoria_alimento", "imprecisao", "proteina", "gordura", "carboidrato", "caloria"]
NUTRIENTS = ["proteina", "gordura", "carboidrato", "caloria"]
STATUS_PENDING, STATUS_ENRICHED, STATUS_REVIEWED = "PENDENTE", "ENRIQUECIDO", "REVISADO"
SOURCE_MODEL, SOURCE_REVIEW = "modelo", "revisao"
IMPRECISION_LEVELS = ["Baixo", "Medio", "Alto"]

# The dimension's data tests: unique and required columns, and accepted values.
UNIQUE_COLUMNS = ["id_alimento", "nome_alimento"]
REQUIRED_COLUMNS = ["id_alimento", "nome_alimento", "unidade_de_medida", "status", "quantidade_referencia"]
ACCEPTED_VALUES = {
    "unidade_de_medida": ["grama", "mililitro", "unidade", "hora", "fatia"],
    "status": [STATUS_PENDING, STATUS_ENRICHED, STATUS_REVIEWED],
}


class DataTestFailure(Exception):
    """Raised when a data test finds violations and the caller asked to fail."""


def check_unique(df: DataFrame, columns: Sequence[str] = UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL values occurring in more than one row, per column."""
    out = None
    for c in columns:
        part = (
            df.filter(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("valor"))
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(c).alias("column_name"), "valor", "n")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per (required column, row) where the column is NULL."""
    out = None
    for c in columns:
        part = df.filter(F.col(c).isNull()).select(
            F.lit(c).alias("column_name"), "id_alimento", "nome_alimento"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_accepted_values(df: DataFrame, accepted: dict[str, list[str]] = ACCEPTED_VALUES) -> DataFrame:
    """Non-NULL values outside each column's accepted list, with their row counts."""
    out = None
    for c, values in accepted.items():
        part = (
            df.filter(F.col(c).isNotNull() & ~F.col(c).isin(*values))
            .groupBy(F.col(c).cast("string").alias("valor"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(c).alias("column_name"), "valor", "n")
        )
        out = part if out is None else out.unionByName(part)
    return out


def quality_suite(df: DataFrame) -> DataFrame:
    """The nine dimension tests in one pass: test_name, failures, passed.

    Unique tests count duplicated values (one grouped aggregation per column);
    not-null and accepted-value tests are conditional counts of a single scan.
    """
    counts = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"not_null_{c}") for c in REQUIRED_COLUMNS]
    counts += [
        F.count(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*v), 1)).alias(f"accepted_values_{c}")
        for c, v in ACCEPTED_VALUES.items()
    ]
    scan = df.agg(*counts)
    names = [f"not_null_{c}" for c in REQUIRED_COLUMNS] + [f"accepted_values_{c}" for c in ACCEPTED_VALUES]
    stacked = scan.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(n).alias("failures")) for n in names])
        ).alias("t")
    ).select("t.*")
    dup = check_unique(df)
    unique = (
        df.sparkSession.createDataFrame([(c,) for c in UNIQUE_COLUMNS], "column_name STRING")
        .join(dup.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures")), "column_name", "left")
        .select(
            F.concat(F.lit("unique_"), F.col("column_name")).alias("test_name"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        )
    )
    return unique.unionByName(stacked).select(
        "test_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed")
    )


def assert_quality(suite: DataFrame) -> None:
    """Fail the run when any data test has failures (the suite is nine rows)."""
    failed = [r["test_name"] for r in suite.filter(~F.col("passed")).select("test_name").collect()]
    if failed:
        raise DataTestFailure("data tests failed: " + ", ".join(sorted(failed)))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert (MERGE semantics) as one full outer join.

    Matched target rows take every non-key source column, NULLs included;
    other target columns stay. Unmatched source rows are inserted with NULL in
    the columns the source lacks. NULL keys never match: target rows with a
    NULL key stay as they are, and source rows with a NULL key are set aside
    (see :func:`unmergeable_rows`), since inserting them would add a new row
    on every merge. Source keys must be unique; use :func:`require_unique_keys`.
    """
    keys = list(keys)
    src_cols = [c for c in source.columns if c not in keys]
    t = target.withColumn("_in_target", F.lit(True))
    s = source.filter(_all_keys_present(keys)).withColumn("_in_source", F.lit(True))
    t_alias, s_alias = t.alias("t"), s.alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t_alias.join(s_alias, cond, "full_outer")
    in_s = F.col("s._in_source").isNotNull()
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.when(F.col("t._in_target").isNotNull(), F.col(f"t.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
        elif name in src_cols:
            out.append(F.when(in_s, F.col(f"s.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}").alias(name))
    return j.select(*out)


def _all_keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def unmergeable_rows(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows an upsert sets aside: those with a NULL key."""
    return source.filter(~_all_keys_present(keys))


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source key values that occur more than once (empty when the source is mergeable)."""
    return source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def latest_review_rows(reviews: DataFrame) -> DataFrame:
    """The single latest review per food (greatest reviewed_at, then review_id)."""
    latest = reviews.groupBy(KEY).agg(
        F.max_by(F.struct(*ATTRIBUTES), F.struct("reviewed_at", "review_id")).alias("r")
    )
    return latest.select(KEY, *[F.col(f"r.{a}").alias(a) for a in ATTRIBUTES])


def merge_reviews(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Latest review per food upserted into the catalog, source NULLs overwriting."""
    source = latest_review_rows(reviews)
    return upsert(conform_dimension(catalog), source, [KEY])


def winning_review_values(reviews: DataFrame) -> DataFrame:
    """Per food and attribute, the non-NULL value of the latest review that sets it."""
    distinct = reviews.dropDuplicates()
    order = F.struct("reviewed_at", "review_id")
    aggs = [F.max_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in ATTRIBUTES]
    return distinct.groupBy(KEY).agg(*aggs)


def apply_reviews(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed attributes win and reviewed foods become ``REVISADO`` with source ``revisao``."""
    won = winning_review_values(reviews).withColumn("_reviewed", F.lit(True))
    cat = conform_dimension(catalog)
    j = cat.join(won.select(KEY, "_reviewed", *[F.col(a).alias(f"_r_{a}") for a in ATTRIBUTES]), KEY, "left")
    hit = F.col("_reviewed").isNotNull()
    out = []
    for name, dtype in DIMENSION_COLUMNS:
        if name in ATTRIBUTES:
            col = F.when(hit, F.coalesce(F.col(f"_r_{name}"), F.col(name))).otherwise(F.col(name))
        elif name == "status":
            col = F.when(hit, F.lit(STATUS_REVIEWED)).otherwise(F.col(name))
        elif name == "fonte":
            col = F.when(hit, F.lit(SOURCE_REVIEW)).otherwise(F.col(name))
        else:
            col = F.col(name)
        out.append(col.cast(dtype).alias(name))
    return j.select(*out)


def unknown_reviews(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose food id the catalog does not hold."""
    return reviews.join(catalog.select(KEY), KEY, "left_anti")


def apply_estimates(catalog: DataFrame, estimates: DataFrame) -> DataFrame:
    """Fill pending or model-enriched foods with estimates; reviewed rows never change."""
    est = estimates.select(KEY, *[F.col(a).alias(f"_e_{a}") for a in ATTRIBUTES]).withColumn("_est", F.lit(True))
    cat = conform_dimension(catalog)
    j = cat.join(est, KEY, "left")
    hit = F.col("_est").isNotNull() & F.col("status").isin(STATUS_PENDING, STATUS_ENRICHED)
    out = []
    for name, dtype in DIMENSION_COLUMNS:
        if name in ATTRIBUTES:
            col = F.when(hit, F.col(f"_e_{name}")).otherwise(F.col(name))
        elif name == "status":
            col = F.when(hit, F.lit(STATUS_ENRICHED)).otherwise(F.col(name))
        elif name == "fonte":
            col = F.when(hit, F.lit(SOURCE_MODEL)).otherwise(F.col(name))
        else:
            col = F.col(name)
        out.append(col.cast(dtype).alias(name))
    return j.select(*out)


FOOD_FIELDS = [KEY, "nome_alimento", "unidade_de_medida", "quantidade_referencia"]


def batched(foods: DataFrame, batch_size: int) -> DataFrame:
    """``foods`` gathered in requests of 1 to ``batch_size``: request_no, foods (ordered by id).

    Foods are spread over ``ceil(foods / batch_size)`` hash buckets of their
    id, numbered by id within each bucket, and cut into runs of
    ``batch_size``. Every window is partitioned by bucket (about one batch of
    rows each), so no step gathers all foods in one task. Their count is one
    scalar action.
    """
    buckets = max(1, -(-foods.count() // batch_size))
    bucket = F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets))
    staged = foods.withColumn("_bucket", bucket)
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(KEY)) - 1
    request = (F.col("_bucket") * F.lit(1 << 20) + F.floor(rn / batch_size)).cast("bigint").alias("request_no")
    staged = staged.select(request, F.struct(*foods.columns).alias("food"))
    return staged.groupBy("request_no").agg(F.sort_array(F.collect_list("food")).alias("foods"))


def request_payload(foods: str = "foods") -> Column:
    """Foods as JSON with all their fields, null ones too."""
    return F.to_json(foods, {"ignoreNullFields": "false"})


def pending_foods(dimension: DataFrame) -> DataFrame:
    return dimension.filter(F.col("status") == STATUS_PENDING).select(*FOOD_FIELDS)


def build_requests(dimension: DataFrame, batch_size: int = 8, template: str = "") -> DataFrame:
    """Group pending foods into batch requests of 1 to ``batch_size`` ids.

    The payload is ``template``, the instructions to the service if it needs any
    (:data:`ESTIMATE_PROMPT` for language models), and then the foods as JSON.
    """
    return batched(pending_foods(dimension), batch_size).select(
        "request_no",
        F.transform("foods", lambda f: f[KEY]).alias("food_ids"),
        F.concat(F.lit(template), request_payload()).alias("payload"),
    )


EXAMPLE_FIELDS = ["nome_alimento", "unidade_de_medida", "quantidade_referencia", "categoria_alimento", *NUTRIENTS]
EXAMPLE_PROMPT = """Estimate the attributes of each food or activity in the list below. Its exemplos are similar ones
that experts have labelled, the most similar first; use them where they fit.

{}

Reply with nothing but a JSON array that has one object for each id_alimento, with these fields:
id_alimento, categoria_alimento, imprecisao (Baixo, Medio or Alto; Alto when unsure), and proteina,
gordura, carboidrato and caloria as integers for quantidade_referencia of unidade_de_medida.
"""


def build_example_requests(
    dimension: DataFrame, similar: DataFrame, reviewed: DataFrame, batch_size: int = 8, template: str = EXAMPLE_PROMPT
) -> DataFrame:
    """Batch requests whose foods carry similar reviewed ones: request_no, food_ids, payload, prompt.

    ``similar`` ranks labels of ``reviewed`` for each food (id_alimento, posicao, label_id).
    ``template`` holds one ``{}``, which the payload replaces. Foods without examples have none.
    """
    labelled = similar.join(reviewed.select("label_id", F.struct(*EXAMPLE_FIELDS).alias("example")), "label_id")
    ranked = labelled.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("posicao", "example"))).alias("ranked"))
    nothing = F.array().cast(ranked.select("ranked.example").schema[0].dataType)
    foods = pending_foods(dimension).join(ranked, KEY, "left").select(
        *FOOD_FIELDS, F.coalesce(F.col("ranked.example"), nothing).alias("exemplos")
    )
    requests = batched(foods, batch_size).select(
        "request_no", F.transform("foods", lambda f: f[KEY]).alias("food_ids"), request_payload().alias("payload")
    )
    return requests.withColumn("prompt", F.replace(F.lit(template), F.lit("{}"), F.col("payload")))


#: Instructions for a language model that estimates nutrients; the foods follow as JSON.
ESTIMATE_PROMPT = """Estimate the attributes of each food or activity in the list below.
Nutrients are whole grams and calories whole kcal for quantidade_referencia of unidade_de_medida;
activities have negative calories. Reply with nothing but a JSON array that has one object for each
id_alimento, with id_alimento, categoria_alimento, imprecisao (Baixo, Medio or Alto), proteina,
gordura, carboidrato and caloria.
"""

# JSON shape the estimation service must return: an array of objects.
ESTIMATE_ITEM = T.StructType(
    [
        T.StructField("id_alimento", T.StringType()),
        T.StructField("categoria_alimento", T.StringType()),
        T.StructField("imprecisao", T.StringType()),
        T.StructField("proteina", T.StringType()),
        T.StructField("gordura", T.StringType()),
        T.StructField("carboidrato", T.StringType()),
        T.StructField("caloria", T.StringType()),
    ]
)
_INT = r"^-?(0|[1-9][0-9]*)$"
_FENCE = r"^```(?:json)?[ \t]*\n([\s\S]*)\n```$"


def _json_int(raw: Column) -> Column:
    # Raw JSON text of a number; a JSON integer has no fraction, exponent or quotes.
    return F.when(raw.rlike(_INT), raw.try_cast("bigint"))


def parse_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw replies into (items, rejects).

    ``items`` has one row per valid item with response_id, request_id,
    received_at and the typed attributes; ``rejects`` has response_id, item
    position (NULL for a whole body), reason and the raw text.
    """
    stripped = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), r"^\s+|\s+$", "")
    unfenced = F.when(stripped.rlike(_FENCE), F.regexp_extract(stripped, _FENCE, 1)).otherwise(stripped)
    text = F.regexp_replace(unfenced, r"^\s+|\s+$", "")
    # from_json stops at the end of the first value. As the only element of another array, the
    # reply has to be one whole value, without text after it.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.ArrayType(T.StringType())))
    raw_items = F.when(text.startswith("[") & (F.size(alone) == 1), F.get(alone, 0))
    staged = responses.select(
        "response_id", "request_id", "requested_ids", "received_at", "body", raw_items.alias("raw")
    )
    bad_body = staged.filter(
        F.col("raw").isNull() | ~F.forall("raw", lambda r: F.coalesce(r.startswith("{"), F.lit(False)))
    ).select(
        "response_id",
        F.lit(None).cast("int").alias("item_no"),
        F.when(F.col("body").isNull(), F.lit("empty_body")).otherwise(F.lit("not_a_json_array")).alias("reason"),
        F.col("body").alias("raw"),
    )
    good = staged.filter(
        F.col("raw").isNotNull() & F.forall("raw", lambda r: F.coalesce(r.startswith("{"), F.lit(False)))
    )
    items = good.select(
        "response_id", "request_id", "requested_ids", "received_at", F.posexplode("raw").alias("item_no", "raw")
    )
    fields = F.from_json(F.col("raw"), ESTIMATE_ITEM, {"allowNumericLeadingZeros": "false"})
    typed = items.withColumn("f", fields)
    id_raw = F.col("f.id_alimento")
    checks = [
        ("missing_id", id_raw.isNull()),
        ("bad_id", ~id_raw.rlike(_INT) | _quoted(F.col("raw"), "id_alimento")),
        ("id_not_requested", ~F.array_contains("requested_ids", id_raw.try_cast("bigint"))),
        (
            "bad_category",
            F.col("f.categoria_alimento").isNull()
            | (F.length(F.col("f.categoria_alimento")) == 0)
            | ~_quoted(F.col("raw"), "categoria_alimento"),
        ),
        ("bad_imprecision", ~F.coalesce(F.col("f.imprecisao").isin(*IMPRECISION_LEVELS), F.lit(False))),
    ]
    for n in NUTRIENTS:
        checks.append((f"bad_{n}", _json_int(F.col(f"f.{n}")).isNull() | _quoted(F.col("raw"), n)))
    reason = None
    for name, cond in checks:
        c = F.coalesce(cond, F.lit(True))
        reason = F.when(c, F.lit(name)) if reason is None else reason.when(c, F.lit(name))
    typed = typed.withColumn("reason", reason)
    same = Window.partitionBy("response_id", F.col("f.id_alimento"))
    typed = typed.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.count(F.lit(1)).over(same) > 1), F.lit("duplicate_id")).otherwise(
            F.col("reason")
        ),
    )
    valid = typed.filter(F.col("reason").isNull()).select(
        "response_id",
        "request_id",
        "received_at",
        F.col("f.id_alimento").try_cast("bigint").alias(KEY),
        F.col("f.categoria_alimento").alias("categoria_alimento"),
        F.col("f.imprecisao").alias("imprecisao"),
        *[F.col(f"f.{n}").try_cast("bigint").alias(n) for n in NUTRIENTS],
    )
    bad_items = typed.filter(F.col("reason").isNotNull()).select(
        "response_id", F.col("item_no").cast("int"), "reason", "raw"
    )
    return valid, bad_body.unionByName(bad_items)


def _quoted(raw: Column, field: str) -> Column:
    # Fields are read as text, so 12 and "12" look alike; the item's own field tells a JSON string apart.
    value = F.try_variant_get(F.try_parse_json(raw), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def latest_estimates(valid_items: DataFrame) -> DataFrame:
    """One estimate per food: the latest received, then greatest response_id."""
    best = valid_items.groupBy(KEY).agg(
        F.max_by(F.struct(*ATTRIBUTES, "response_id"), F.struct("received_at", "response_id")).alias("e")
    )
    return best.select(KEY, *[F.col(f"e.{a}").alias(a) for a in ATTRIBUTES], F.col("e.response_id").alias("response_id"))
