"""Text helpers shared by the note parser and the meal enrichment.

Everything here is a JVM expression except :func:`fold_text`, which needs
Unicode compatibility decomposition (NFKD) that Spark SQL lacks; it runs as an
Arrow-batched pandas UDF with an ASCII fast path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    import regex as _regex

    _MARKS = _regex.compile(r"\p{Mn}+")
except ImportError:
    _MARKS = None

# Unicode white space as Python's str.strip/str.isspace sees it: the Unicode
# White_Space property plus the four ASCII separators U+001C..U+001F.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# The same characters one by one, the usual ones first. Trimming by a list is several times faster
# than by a pattern, and takes no longer for long runs of white space inside a text.
WS_CHARS = " \n\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (like Python ``str.strip``)."""
    return F.btrim(col, F.lit(WS_CHARS))


def has_non_ws(col: Column) -> Column:
    """True when the text holds at least one character that is not white space."""
    # Most texts start with a printable ASCII character, which two comparisons tell without trimming.
    return ((col >= "!") & (col < "\x7f")) | (F.ltrim(col, F.lit(WS_CHARS)) != "")


# Grave, acute, circumflex, tilde and cedilla: all that most accented notes hold.
_USUAL_MARKS = "\u0300\u0301\u0302\u0303\u0327"


def fold_one(text: str | None) -> str | None:
    """Fold one text: LF line endings, full lower-casing, NFKD without combining marks."""
    if text is None:
        return None
    text = text.replace("\r\n", "\n").replace("\r", "\n").lower()
    if text.isascii():
        return text
    decomposed = unicodedata.normalize("NFKD", text)
    for mark in _USUAL_MARKS:
        decomposed = decomposed.replace(mark, "")
    if decomposed.isascii():
        return decomposed
    if _MARKS is not None:
        return _MARKS.sub("", decomposed)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


@F.pandas_udf(T.StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold_one, na_action="ignore")


def fold_text(col: Column) -> Column:
    """Fold note text: unify line endings, lower-case, strip accents by NFKD."""
    return _fold_udf(col)


def food_key(col: Column) -> Column:
    """Deterministic 64-bit key of a text: first 15 hex digits of its MD5, base 16.

    15 hex digits are 60 bits, so the value always fits a non-negative BIGINT.
    NULL in gives NULL out.
    """
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("bigint")


def pair_key(name: Column, unit: Column) -> Column:
    """Key of a ``name|unit`` pair; NULL when either side is NULL."""
    return food_key(F.concat(name, F.lit("|"), unit))
