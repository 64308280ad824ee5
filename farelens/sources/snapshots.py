"""A table kept as committed snapshots.

Each write goes to a fresh folder; a one-row commit record, appended after
the data is complete, makes it the current version. Readers follow the
latest commit, so they never see half-written data, and a write that stops
early leaves only an unreferenced folder. Replaying a version number that
is already committed is a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.paths import path_exists


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commits_path):
            return None
        return self.spark.read.parquet(self.commits_path)

    def latest(self) -> tuple[int, str] | None:
        """(version, folder) of the current snapshot, or None."""
        commits = self.commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).select("version", "folder").first()
        return None if row is None else (int(row["version"]), row["folder"])

    def is_committed(self, version: int) -> bool:
        commits = self.commits()
        return commits is not None and not commits.where(F.col("version") == version).isEmpty()

    def write(self, df: DataFrame, version: int, partition_by: tuple[str, ...] = (), note: str = "") -> bool:
        """Store `df` as `version` unless that version is committed already;
        returns whether it wrote."""
        if self.is_committed(version):
            return False
        folder = f"{self.root}/v{version:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        self.commit(version, folder, note)
        return True

    def commit(self, version: int, folder: str, note: str = "") -> None:
        """Make a complete `folder` the current version."""
        record = self.spark.createDataFrame([(version, folder, note)], "version bigint, folder string, note string")
        record.coalesce(1).write.mode("append").parquet(self.commits_path)

    def read(self, schema: str | T.StructType | None = None) -> DataFrame | None:
        """The current snapshot, or None before the first commit."""
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(head[1])
