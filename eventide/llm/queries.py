"""The corpus operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (byte_bpe, collocations, exact_dedup, main_text, neighbours, packing, personal_data, resampling,
                          sharding, simhash, token_files, toxicity, web_archives)
from eventide.sources.tables import new_run_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a grammar fitted on labelled documents outside the held-out quarter."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def run_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), 40).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of personal data in every document, with counts and a digest of those found by form."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [personal_data.count_of_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece, without its ids."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  length=1024, end_id=0, keep_ids=False)


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the owner of its text, up to ASCII white space."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def run_byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"),
                                       tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and fetched from them by key."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path, keep_ids=False)


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over 3-word shingles, and its group at 3 or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, radius=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_importance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and its place in a draw of 5 % by weight."""
    return resampling.importance_ranks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, equal payloads once, and read back."""
    path = new_run_dir(spark, "web_archives")
    web_archives.write_archives(_table(spark, tables_dir, "pages"), path)
    return web_archives.read_archives(spark, path, keep_payload=False)


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of 2 to 4 words that stick together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
