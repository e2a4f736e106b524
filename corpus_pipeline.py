"""Prepares the document table for training: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caderno.llm import bpe, decontamination, queries, repeated_passages, simhash, toxicity
from caderno.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score(docs.withColumn("kept", F.struct("*")), queries.toxicity_model(spark, root))
    return scored.filter(F.col("score") < queries.TOXIC_FROM).select("kept.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, and of those the first by content.

    Rows that repeat an id or have none are told apart by their content; of equal rows one stays.
    """
    simple = [f"`{f.name}`" for f in docs.schema.fields if isinstance(f.dataType, T.AtomicType)]
    row = F.struct(F.col("doc_id").isNull(), "doc_id", F.md5("text"), F.xxhash64(*simple))
    named = docs.withColumn("row", row)
    first = simhash.near_duplicate_groups(named, "row").select(F.col("component_id").alias("row")).distinct()
    return named.dropDuplicates(["row"]).join(first, "row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that occur more than once; characters cut in half go too."""
    cut = repeated_passages.remove_repeated_passages(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items. Rows are told apart by their text, so that none needs an id."""
    keyed = docs.withColumn("key", F.xxhash64("text"))
    found = decontamination.contaminated(keyed, queries.table(spark, root, "benchmark"), id="key")
    return keyed.join(found.select("key").distinct(), "key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode(docs, queries.vocabulary("word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    scratch, docs = Scratch(spark), queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, root), name)
    return docs
