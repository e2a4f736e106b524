"""Words and word shingles of texts, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, length: int) -> Column:
    """Hash of each run of ``length`` words, repeats included; texts with fewer words have one of all, or none."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    runs = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - length), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(length)))
    )
    # The one-element array gives the hashed words a name, so that they are not hashed again for every run.
    named = F.transform(F.array(hashed), lambda h: F.when(F.size(h) >= length, runs(h)).when(
        F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))
    return F.get(named, 0)
