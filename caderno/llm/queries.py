"""Corpus operators applied to the stored tables: functions of ``(spark, root)``.

``root`` is a folder with ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``. Vocabulary files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.llm import (
    alignment, bpe, decontamination, fingerprints, language, licenses, quality, repeated_passages, simhash, token_counts,
    toxicity, url_filter,
)

TOXIC_FROM = 0.3
GOOD_FROM = 0.5
TOKEN_LIMIT = 512

#: Hosts and paths whose pages are wanted or not; the longest rule that fits wins.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(count: int) -> Column:
    """Number of the fold that a document belongs to, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur elsewhere: sizes, removed runs and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Model learnt from the labelled documents outside the held-out fold."""
    return toxicity.train(table(spark, root, "labels").filter(fold(4) != 2), table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fourth of them is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, root))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode(table(spark, root, "documents").select("doc_id", "text"), vocabulary("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and its place."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find_licenses(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of them is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    weights = quality.train(table(spark, root, "labels").filter(fold(3) != 1), docs)
    scored = quality.score(docs, weights)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of every document and of its text with the second half overwritten."""
    compared = fingerprints.compare_with_edits(table(spark, root, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fourth of them is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.drop("lang"), language.train(docs.filter(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rated = alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", groups, "links"))
    return rated.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
