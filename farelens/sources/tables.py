"""Named Parquet tables in one folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A pattern for `table_path` that file streams read alike whether the
    table is one file or a folder of part files."""
    return f"{table_path(folder, name)[:-1]}[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
