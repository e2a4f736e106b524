"""Meal enrichment: done meal lines to one typed row per food item.

Every step is a JVM expression or a generator over the row, so the whole chain
(:func:`enrich_meals`) runs in one stage with no shuffle and no Python worker.
Rule tables are arguments; the defaults are the Portuguese household grammar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderno.functions.text import strip_ws

MEAL_KEY = ["subject_id", "nome_arquivo", "ordem"]

# Plural-to-singular suffix rules, applied in this order. No replacement ends in "s", so rules never
# feed each other.
PLURAL_RULES: Sequence[tuple[str, str]] = (
    ("aes", "ao"),
    ("oes", "ao"),
    ("ens", "em"),
    ("ies", "ie"),
    ("eis", "el"),
    ("ps", "p"),
    ("as", "a"),
    ("os", "o"),
    ("es", "e"),
)

# Quantity grammar: a number, the unit codes tried in this order, and the
# plate measures that only the first rule accepts.
NUMBER = r"\d+(?:\.\d+)?"
UNITS = "h|min|g|ml|kg|l|xicara|copo|fatia|scoop"
PLATE_UNITS = "pratinho|prato"

# Household measures and their base unit and factor.
UNIT_FACTORS: dict[str, tuple[str, float]] = {
    "copo": ("ml", 200.0),
    "xicara": ("ml", 200.0),
    "pratinho": ("g", 250.0),
    "prato": ("g", 500.0),
    "scoop": ("g", 15.0),
    "kg": ("g", 1000.0),
    "l": ("ml", 1000.0),
}
MINUTE_UNIT, HOUR_UNIT = "min", "h"

# Short unit codes and the warehouse's unit names.
UNIT_NAMES: dict[str, str] = {
    "h": "hora",
    "g": "grama",
    "ml": "mililitro",
    "un": "unidade",
}

# Java regex in Unicode mode, so \d and \s mean what Python's re means on str.
_U = "(?U)"


def select_done_meals(meals: DataFrame) -> DataFrame:
    """Done meals only, with every ``[`` and ``]`` removed from the text."""
    return meals.filter(F.col("foi_feito")).select(
        *MEAL_KEY,
        "data_referencia",
        "eh_meta",
        F.translate("descricao", "[]", "").alias("descricao"),
    )


def singularize(col: Column, rules: Sequence[tuple[str, str]] = PLURAL_RULES) -> Column:
    """Apply suffix rules to the end of every word: before each space and at the very end of the text."""
    # With a space added, the last word ends like the others, and plain replacement does for patterns.
    out = F.concat(col, F.lit(" "))
    for suffix, singular in rules:
        out = F.replace(out, F.lit(f"{suffix} "), F.lit(f"{singular} "))
    return F.substring(out, F.lit(1), F.char_length(out) - 1)


def singularize_words(done_meals: DataFrame, rules=PLURAL_RULES) -> DataFrame:
    return done_meals.withColumn("descricao", singularize(F.col("descricao"), rules))


def split_meal_items(meals: DataFrame, sep: str = "+") -> DataFrame:
    """One stripped row per ``sep``-separated piece; empty pieces are kept."""
    pieces = F.split("descricao", "\\" + sep if sep in "+*?.|()[]{}^$\\" else sep, -1)
    return meals.select(
        *MEAL_KEY,
        F.posexplode(pieces).alias("item_no", "item"),
        "data_referencia",
        "eh_meta",
    ).select(
        *MEAL_KEY,
        F.col("item_no").cast("int").alias("item_no"),
        "data_referencia",
        "eh_meta",
        strip_ws(F.col("item")).alias("item"),
    )


def split_compound_items(
    items: DataFrame, guard: str = r"\s+com\s+\d", sep: str = "com"
) -> DataFrame:
    """Split an item at every ``sep`` when it matches ``guard``; keep the flag."""
    flag = F.col("item").rlike(_U + guard)
    parts = F.when(flag, F.split("item", sep, -1)).otherwise(F.array("item"))
    return items.select(
        *MEAL_KEY,
        "item_no",
        F.posexplode(parts).alias("part_no", "part"),
        "data_referencia",
        "eh_meta",
        flag.alias("tem_com_com_digito"),
    ).select(
        *MEAL_KEY,
        "item_no",
        F.col("part_no").cast("int").alias("part_no"),
        "data_referencia",
        "eh_meta",
        "tem_com_com_digito",
        strip_ws(F.col("part")).alias("item"),
    )


def quantity_rules(units: str = UNITS, plates: str = PLATE_UNITS, number: str = NUMBER):
    """The four ordered item patterns as (regex, quantity group, unit group or literal, food group)."""
    # The third pattern can only match from the start of a line, which it is told: trying every
    # later start too would take time by the square of the length.
    return [
        (rf"({number})\s*({units}|{plates})\s+(?:de|com)?\s*(.+)", 1, 2, 3),
        (rf"({number})\s+(.+)", 1, "un", 2),
        (rf"(?<!.)(.+)\s*-\s*({number})\s*({units})?", 2, 3, 1),
    ]


def parse_quantity(item: Column, rules=None) -> Column:
    """struct(quantidade STRING, unidade STRING, alimento STRING) by the first matching rule.

    A ``CASE WHEN`` chain evaluates a fallback pattern only for items the
    earlier ones missed; an item no rule matches is one unit of itself.
    """
    rules = quantity_rules() if rules is None else rules
    result = None
    for pattern, q_group, unit, food_group in rules:
        rx = _U + pattern
        unit_col = (
            F.lit(unit)
            if isinstance(unit, str)
            else F.nullif(F.regexp_extract(item, rx, unit), F.lit(""))
        )
        value = F.struct(
            F.regexp_extract(item, rx, q_group).alias("quantidade"),
            unit_col.alias("unidade"),
            strip_ws(F.regexp_extract(item, rx, food_group)).alias("alimento"),
        )
        cond = item.rlike(rx)
        result = F.when(cond, value) if result is None else result.when(cond, value)
    whole = F.struct(
        F.lit("1").alias("quantidade"),
        F.lit("un").alias("unidade"),
        F.nullif(strip_ws(item), F.lit("")).alias("alimento"),
    )
    return result.otherwise(whole)


def extract_quantities(parts: DataFrame, rules=None) -> DataFrame:
    """Quantity text, unit code and food in place of every part's ``item``.

    The three come out of a generator, which matches the patterns once per part. As plain
    columns each would match them again, and so would every filter on one of them.
    """
    others = [c for c in parts.columns if c != "item"]
    return parts.select(*others, F.inline(F.array(parse_quantity(F.col("item"), rules))))


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def convert_units(df: DataFrame, factors: dict[str, tuple[str, float]] = UNIT_FACTORS) -> DataFrame:
    """Type quantities as DOUBLE; household measures to base units; minutes to hours."""
    q = F.col("quantidade").try_cast("double")
    unit = F.col("unidade")
    base = _lookup({k: v[0] for k, v in factors.items()}, unit)
    factor = _lookup({k: v[1] for k, v in factors.items()}, unit)
    is_minutes = unit == MINUTE_UNIT
    quantity = (
        F.when(is_minutes, F.round(q / 60.0, 2))
        .when(factor.isNotNull(), q * factor)
        .otherwise(q)
    )
    new_unit = F.when(is_minutes, F.lit(HOUR_UNIT)).otherwise(F.coalesce(base, unit))
    return df.withColumn("quantidade", quantity).withColumn("unidade", new_unit)


def normalize_units(df: DataFrame, names: dict[str, str] = UNIT_NAMES) -> DataFrame:
    """Rename short unit codes by exact whole-value lookup; anything else stays."""
    return df.withColumn("unidade", F.coalesce(_lookup(names, F.col("unidade")), F.col("unidade")))


ITEM_COLUMNS = [
    "subject_id",
    "nome_arquivo",
    "ordem",
    "item_no",
    "part_no",
    "data_referencia",
    "eh_meta",
    "tem_com_com_digito",
    "quantidade",
    "unidade",
    "alimento",
]


def item_parts(meals: DataFrame) -> DataFrame:
    """Bronze meals to one row per food item, whose text is still to be read."""
    return (
        meals.transform(select_done_meals)
        .transform(singularize_words)
        .transform(split_meal_items)
        .transform(split_compound_items)
    )


def read_items(parts: DataFrame) -> DataFrame:
    """The text of each item read into a typed quantity, a unit and a food."""
    return parts.transform(extract_quantities).transform(convert_units).transform(normalize_units)


def enrich_meals(meals: DataFrame) -> DataFrame:
    """Bronze meals to one typed row per food item (all steps, in the order that matters)."""
    return meals.transform(item_parts).transform(read_items).select(*ITEM_COLUMNS)


def count_food_units(meals: DataFrame) -> DataFrame:
    """Items per (food, unit) of bronze meals, as counted over :func:`enrich_meals`.

    Equal item texts are counted first, so that the patterns run once for each text. Most
    items repeat a text: people eat the same things again and again.
    """
    texts = meals.transform(item_parts).groupBy("item").agg(F.count(F.lit(1)).alias("itens"))
    foods = texts.transform(read_items).filter(F.col("alimento").isNotNull())
    return foods.groupBy("alimento", "unidade").agg(F.sum("itens").alias("quantidade"))
