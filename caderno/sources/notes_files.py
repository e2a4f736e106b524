"""Scanning folders of Markdown note files into the upload-table shape.

One ``*.md`` file per note; the file name up to its first dot is the note's
day. Files are read whole (never line by line) with Spark's ``binaryFile``
source, so every file is one row read by one task, large folders split across
many tasks, and text that is not valid UTF-8 is found and set aside instead of
being decoded into replacement characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.functions.text import food_key


def _file_name(path: Column) -> Column:
    # Paths are URIs: the last segment is percent-encoded (a space is %20).
    return F.url_decode(F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\+", "%2B"))


def scan_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Raw ``*.md`` files under ``path``: path, file name, modification time, bytes, valid UTF-8 flag."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.md")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path)
    return files.select(
        "path",
        _file_name(F.col("path")).alias("nome_arquivo"),
        F.col("modificationTime").alias("uploaded_at"),
        "content",
        F.is_valid_utf8(F.col("content")).alias("utf8_ok"),
    )


def scan_notes(
    spark: SparkSession, path: str, subject_id: int | None = None, recursive: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Note files under ``path`` as (uploads, rejects).

    ``uploads`` has the upload-table columns (upload_id, subject_id,
    nome_arquivo, text, uploaded_at): the text is the whole file, decoded as
    UTF-8 and otherwise unchanged (CRLF stays; folding handles it), the upload
    time is the file's modification time and the upload id a 60-bit key
    (MD5 prefix) of path and time. With ``subject_id`` every file belongs to that subject;
    without it the name of the file's folder must be the subject's number.
    ``rejects`` lists files that are not valid UTF-8 or whose folder names no
    subject, with a reason.
    """
    files = scan_files(spark, path, recursive)
    if subject_id is None:
        folder = F.regexp_extract(F.col("path"), r"([^/]+)/[^/]*$", 1)
        subject = F.when(folder.rlike(r"^[0-9]+$"), folder.cast("bigint"))
    else:
        subject = F.lit(int(subject_id)).cast("bigint")
    staged = files.withColumn("subject_id", subject)
    reason = F.when(~F.col("utf8_ok"), F.lit("invalid_utf8")).when(
        F.col("subject_id").isNull(), F.lit("no_subject")
    )
    staged = staged.withColumn("reason", reason)
    uploads = staged.filter(F.col("reason").isNull()).select(
        food_key(F.concat_ws("|", F.col("path"), F.col("uploaded_at").cast("string"))).alias("upload_id"),
        "subject_id",
        "nome_arquivo",
        F.decode(F.col("content"), "UTF-8").alias("text"),
        "uploaded_at",
    )
    rejects = staged.filter(F.col("reason").isNotNull()).select("path", "nome_arquivo", "reason")
    return uploads, rejects
