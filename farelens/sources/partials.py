"""Running summaries kept as partial tables.

Every batch appends the partial measures of its own rows in one folder;
readers combine the partials of all batches. So a batch writes no more than
its own groups, whatever the summary holds already. A folder counts once it is
complete, and a batch that has one is not written again, so replays change
nothing. Once there are many folders, all partials so far are combined into
one that readers use instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelens.sources.paths import finished_folders


#: Folders after which partials are combined.
MOST_FOLDERS = 64


class PartialTable:
    """Partial tables of `schema` below `root`, one writer at a time. `merge`
    combines partial rows into fewer of the same schema."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], most_folders: int = MOST_FOLDERS
    ):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.merge, self.most_folders = merge, most_folders

    def _parts(self) -> tuple[int, list[tuple[int, str]]]:
        """The last compacted batch (-1 for none) and the folders to read, with their batches."""
        found: dict[str, dict[int, str]] = {"upto": {}, "batch": {}}
        for path in sorted(finished_folders(self.spark, self.root)):
            kind, number = re.search(r"/(upto|batch)-(\d+)-\w+/?$", path).groups()
            found[kind].setdefault(int(number), path)
        last = max(found["upto"], default=-1)
        whole = [(last, found["upto"][last])] if found["upto"] else []
        return last, whole + sorted((number, path) for number, path in found["batch"].items() if number > last)

    def batches(self) -> int:
        """How many batches the table has, counting from batch 0."""
        last, parts = self._parts()
        return max([last, *(number for number, _ in parts)]) + 1

    def has(self, batch: int) -> bool:
        last, parts = self._parts()
        return batch <= last or batch in (number for number, _ in parts)

    def append(self, partial: DataFrame, batch: int) -> bool:
        """Write the partial rows of one batch unless they are there; returns whether it wrote."""
        if self.has(batch):
            return False
        partial.write.parquet(f"{self.root}/batch-{batch:012d}-{uuid.uuid4().hex}")
        _, parts = self._parts()
        if len(parts) > self.most_folders:
            self.merge(self.read()).write.parquet(f"{self.root}/upto-{batch:012d}-{uuid.uuid4().hex}")
        return True

    def read(self) -> DataFrame:
        """The partial rows of all batches, combined or not."""
        _, parts = self._parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[path for _, path in parts])
