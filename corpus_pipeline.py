"""Prepare a training corpus: filter, deduplicate, mix and tokenize documents.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it left, and the folder of the input tables. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import encode_texts
from starmart.llm.jobs import RANK_FILE
from starmart.llm.line_dedup import drop_similar_lines
from starmart.llm.mixing import take_mix
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import keep_good_texts
from starmart.llm.text import WORD
from starmart.sources.tables import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those left without a word go."""
    return drop_similar_lines(docs).where(F.col("text").rlike(WORD))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
