"""Date helpers: strict day parsing and the warehouse's integer day key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(col: Column) -> Column:
    """Read ``yyyy-MM-dd`` strictly (four-digit year, two-digit month and day); else NULL."""
    return F.when(col.rlike(_STRICT_DAY), F.try_to_date(col, "yyyy-MM-dd"))


def day_key(date_col: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date (NULL stays NULL)."""
    return F.date_format(date_col, "yyyyMMdd").cast("bigint")


def day_string_key(day_string: Column) -> Column:
    """``yyyyMMdd`` BIGINT of a day string when it is a valid date, else NULL."""
    return day_key(strict_date(day_string))


def month_of(date_col: Column) -> Column:
    """``yyyy-MM`` month label of a date."""
    return F.date_format(date_col, "yyyy-MM")
