"""Landed tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the landed tables of one data folder: ``Tables(spark, d).segment_rows``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
