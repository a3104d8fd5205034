"""From raw documents to token ids: the corpus operators as one chain of stages.

Every stage takes the documents that the stage before it kept and returns those it keeps, with
the columns of ``documents``; the last returns token ids. Between stages the documents are
written as Parquet, so a lost executor never sends a run back over earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import decontamination, jaccard_join, quality, secret_scan, sql_bpe
from rosterflow.llm.queries import tokenizer_file
from rosterflow.operators.common import temporary_tables
from rosterflow.session import new_run_folder
from rosterflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_documents(docs, *docs.columns).where("kept").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    return decontamination.remove_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` counted anew."""
    cleaned = secret_scan.redact(F.col("text"), secret_scan.identifier_dictionary(docs))
    docs = docs.withColumn("text", cleaned)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, as digests."""
    return sql_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one returns."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_tables():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
