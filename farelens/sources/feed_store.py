"""Durable load of dropped CSV files: curated quotes, quarantined lines and
a per-file ledger.

Each load parses its lines once, into a folder that all executors share. It
then writes its good rows (partitioned by flight year and month) and its bad
lines tagged with a fresh load id, and last the ledger rows of its files in a
folder of their own. The finished ledger folder is the commit: readers see the
rows of committed loads only, and a load skips files the ledger already lists.
A load that stops half way leaves rows no reader sees, and the next load takes
its files again, so every line lands exactly once.

One writer at a time per store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.parallel import broadcast_if_small
from farelens.schema import CURATED_COLUMNS, PARTITION_COLUMNS
from farelens.sources import feed_lines
from farelens.sources.paths import finished_folders, path_exists, remove_folder

# Most ledger entries (file names or load ids) joined by broadcast.
MAX_BROADCAST_FILES = 200_000

LEDGER_SCHEMA = "fileName string, dropDay date, totalLines bigint, goodRows bigint, badLines bigint, blankLines bigint"
LEDGER_COLUMNS = ["fileName", "dropDay", "totalLines", "goodRows", "badLines", "blankLines"]
QUARANTINE_COLUMNS = ["fileName", "lineNumber", "line", "reason"]
LOADED_COLUMNS = ["fileName", "lineNumber", *CURATED_COLUMNS]


class FeedStore:
    """Loaded quotes, quarantine and ledger under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.quotes_path = f"{self.root}/quotes"
        self.quarantine_path = f"{self.root}/quarantine"
        self.ledger_path = f"{self.root}/ledger"
        self.withdrawn_path = f"{self.root}/withdrawn"

    # -- reading ----------------------------------------------------------
    def _ledger_rows(self) -> DataFrame | None:
        loads = finished_folders(self.spark, self.ledger_path)
        return self.spark.read.schema(f"{LEDGER_SCHEMA}, loadId string").parquet(*loads) if loads else None

    def ledger(self) -> DataFrame:
        """One row per finished file."""
        rows = self._ledger_rows()
        if rows is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return rows.select(*LEDGER_COLUMNS)

    def _committed(self, path: str, columns: list[str], schema: str) -> DataFrame:
        rows = self._ledger_rows()
        if rows is None or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        loads = broadcast_if_small(rows.select("loadId").distinct(), MAX_BROADCAST_FILES)
        # The schema is given so that partition columns keep their types even
        # when only the null partition exists.
        stored = self.spark.read.schema(f"{schema}, loadId string").parquet(path)
        return stored.join(loads, "loadId", "left_semi").select(*columns)

    def _without_withdrawn(self, rows: DataFrame) -> DataFrame:
        lists = finished_folders(self.spark, self.withdrawn_path)
        if not lists:
            return rows
        files = self.spark.read.schema("fileName string").parquet(*lists)
        return rows.join(broadcast_if_small(files, MAX_BROADCAST_FILES), "fileName", "left_anti")

    def quotes(self) -> DataFrame:
        """Curated quotes of every committed load, with fileName and lineNumber,
        except those of withdrawn files."""
        schema = (
            "fileName string, lineNumber int, legId string, searchDate date, flightDate date, "
            "startingAirport string, destinationAirport string, travelDuration string, isNonStop boolean, "
            "totalFare float, seatsRemaining int, totalTravelDistance int, segmentsAirlineName string, "
            "segmentsEquipmentDescription string, flightDayOfWeek int, searchDayOfWeek int, year int, "
            "month int, isNonStopInt int, duration int, diffSearchFlightDate int"
        )
        return self._without_withdrawn(self._committed(self.quotes_path, LOADED_COLUMNS, schema))

    def quarantine(self) -> DataFrame:
        """Bad lines of every committed load, with their reason."""
        schema = "fileName string, lineNumber int, line string, reason string"
        return self._committed(self.quarantine_path, QUARANTINE_COLUMNS, schema)

    # -- loading ----------------------------------------------------------
    def pending(self, lines: DataFrame) -> DataFrame:
        """Lines of files the ledger does not list yet."""
        rows = self._ledger_rows()
        if rows is None:
            return lines
        finished = broadcast_if_small(rows.select("fileName"), MAX_BROADCAST_FILES)
        return lines.join(finished, "fileName", "left_anti")

    def load(self, lines: DataFrame) -> str | None:
        """Load the not yet finished files among `lines`; returns the load id,
        or None when nothing was pending. Whole files must be present."""
        pending = self.pending(lines)
        if pending.isEmpty():
            return None
        load_id = uuid.uuid4().hex
        tag = F.lit(load_id).alias("loadId")
        parsed = f"{self.root}/parsed/{load_id}"
        try:
            feed_lines.classify_lines(pending).write.parquet(parsed)
            classified = self.spark.read.parquet(parsed)
            good = feed_lines.good_quotes(classified).select(*LOADED_COLUMNS, tag)
            # Rebalance spreads a hot month over several writers while keeping
            # each writer's output in few partition folders.
            good.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(self.quotes_path)
            bad = feed_lines.quarantined(classified).select(*QUARANTINE_COLUMNS, tag)
            bad.write.mode("append").parquet(self.quarantine_path)
            feed_lines.file_ledger(classified).select(*LEDGER_COLUMNS, tag).write.parquet(f"{self.ledger_path}/{load_id}")
            return load_id
        finally:
            remove_folder(self.spark, parsed)

    def withdraw(self, files: DataFrame) -> None:
        """Take all quotes of `files` (fileName) out of the stored table for good.

        The finished list of their names is the commit. The ledger keeps the
        files, so that they are not loaded again.
        """
        added = self._without_withdrawn(files.select("fileName").distinct())
        if not added.isEmpty():
            added.write.parquet(f"{self.withdrawn_path}/{uuid.uuid4().hex}")


LINES_SCHEMA = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("lineNumber", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
