"""A training corpus from raw documents: filter, deduplicate, mask, pack.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as a table
and read again as the next stage's documents. All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import exact_dedup, packing, personal_data, simhash, toxicity
from eventide.llm.queries import tokenizer_file
from eventide.llm.tables import stored
from eventide.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return toxicity.keep_civil(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text up to white space, the longest one stays."""
    return exact_dedup.keep_owners(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by SimHash, the one with the smallest doc_id stays."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data in texts gives way to its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """What is left becomes training sequences of 1024 token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
