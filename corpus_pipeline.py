"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage gets the documents that the one before it kept and returns documents with the same
columns; the last returns token sequences. ``run`` stores each stage's result, so that a later
failure doesn't repeat it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creatorlake.llm.contamination import remove_contamination
from creatorlake.llm.near_duplicates import drop_near_duplicates
from creatorlake.llm.packing import TOKENIZER_FILE, pack_documents
from creatorlake.llm.quality import keep_good
from creatorlake.llm.secrets import redact_secrets, train_secrets
from creatorlake.sources.tables import table_path
from creatorlake.warehouse import Warehouse


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifiers reject."""
    return keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates, by runs of five words."""
    return drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs, train_secrets(docs))


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", redacted_documents),
    ("packing", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    tables = Warehouse.for_run(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = tables.write(stage(spark, docs, sf_dir), "stages", name)
    return docs
