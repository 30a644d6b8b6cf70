"""A training corpus from raw documents: filtered, deduplicated, decontaminated,
cleared of secrets and packed into sequences.

Every stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns the columns of ``documents``; the last returns the packed
training sequences. ``sf_dir`` is the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immunolake.llm import decontamination, packing, quality_rules, secret_scan, simhash
from immunolake.llm.staging import stage
from immunolake.llm.token_ids import tokenizer_path
from immunolake.session import scratch_path
from immunolake.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the certified quality rules keep."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets overwritten by asterisks."""
    return secret_scan.mask_secrets(docs, scratch_path(spark, "secret-ledger"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.packed_sequences(packing.pack_documents(docs, tokenizer_path()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
