"""Runnable corpus jobs: each applies one operator to a whole input table.

Every job takes the session and the folder of the input tables and returns its
result as a DataFrame. Where a result holds digests of texts or ids instead of
the contents, it stays small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import token_digests
from starmart.llm.centroids import cluster_vectors
from starmart.llm.divergence import source_divergence
from starmart.llm.language import fit_language_model, identify_languages
from starmart.llm.line_dedup import line_report
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.nearest import top_inner_products
from starmart.llm.passages import remove_repeated_passages
from starmart.llm.personal_data import find_personal_data
from starmart.llm.quality import quality_report
from starmart.llm.secrets import find_secrets
from starmart.llm.substrings import remove_repeated_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    report = quality_report(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return report.select("doc_id", *[f"quality.{n}" for n in names])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix by source weights takes."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", *[f"mix.{n}" for n in ("size", "source_size", "target", "taken")], "source")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with those that look live."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_example", "max_owners", "max_repositories"
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded as byte-level BPE tokens and decoded again, as digests."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(_table(spark, folder, "documents"), rank_path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows of highest inner product for every twentieth embedding, in steps of 1/64."""
    rows = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = rows.where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents")).drop("row_key", "group_key")


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that an earlier similar line makes superfluous, counted."""
    return line_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words or more that stand elsewhere too."""
    return remove_repeated_passages(_table(spark, folder, "documents"), with_text=False)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 100 bytes or more that stand earlier."""
    return remove_repeated_bytes(_table(spark, folder, "documents"), with_bytes=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with identifiers told by the words around them."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_identifier"
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster among 40, and how tight the clusters are."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and in which terms most."""
    return source_divergence(_table(spark, folder, "documents"))
