"""The corpus operators over the landed tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (
    article_text, decontamination, hilbert, id_store, jaccard_join, langid, lexical_search, licenses, quality, secret_scan,
    sql_bpe, toxicity,
)
from rosterflow.session import new_run_folder
from rosterflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of the tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them, by id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return langid.identify_languages(docs, held_out)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of equal row counts, each narrow in language, source and size."""
    return hilbert.shard_documents(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a test item of the benchmark, and which."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_documents(read_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return article_text.extract_articles(read_table(spark, data_dir, "pages"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return jaccard_join.join_similar(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_documents(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and their decoding, as digests."""
    return sql_bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token-id files, and read back where each one lies."""
    path = new_run_folder(spark, "token-ids")
    id_store.write_ids(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return id_store.read_documents(spark, path)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether the quality rules keep it."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"), "doc_id").drop("distance")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them, by id, are held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)
