"""Reading the source tables.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers only name tables; column pruning and filter pushdown reach the
Parquet scan because every job is expressed with DataFrame operations.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (the session is prepared first)."""
    from ..session import prepare

    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table, on whatever file system it lies."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).book_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
