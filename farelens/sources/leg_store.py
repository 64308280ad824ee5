"""The stored leg summary, kept current by merging newly loaded quotes.

Each merge appends mergeable measures (exact fare sum and fare count rather
than the mean) of the new quotes alone; readers combine them key by key. The
rows carry the drop file they come from, so a file's measures and the note
that it was merged appear together or not at all: merging it twice changes
nothing, and a merge that stops early is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import summaries
from farelens.sources.partials import PartialTable

LEG_STATE_SCHEMA = (
    "legId string, segmentsEquipmentDescription string, segmentsAirlineName string, "
    "startingAirport string, year int, month int, fareSum decimal(38,6), fareCount bigint, "
    "count bigint, SeatsRemaining int, totalNonStop bigint, totalTravelDistance int, duration int"
)
FILE_STATE_SCHEMA = f"fileName string, {LEG_STATE_SCHEMA}"


def without_files(states: DataFrame) -> DataFrame:
    """Leg rows of many files combined, and one row without quotes for each
    file, which keeps its name."""
    names = states.where("fileName IS NOT NULL").select("fileName").distinct().withColumn("count", F.lit(0).cast("long"))
    return summaries.merge_leg_states(states).unionByName(names, allowMissingColumns=True).select(states.columns)


class LegSummaryStore:
    def __init__(self, spark: SparkSession, root: str, most_folders: int = 64):
        self.partials = PartialTable(spark, f"{root.rstrip('/')}/partials", FILE_STATE_SCHEMA, without_files, most_folders)

    def merged_files(self) -> DataFrame:
        """fileName of every drop file merged so far."""
        return self.partials.read().where("fileName IS NOT NULL").select("fileName").distinct()

    def initialize(self, curated: DataFrame) -> None:
        """Start from the leg summary of `curated`, once."""
        if not self.partials.has(0):
            states = summaries.leg_state(curated).withColumn("fileName", F.lit(None).cast("string"))
            self.partials.append(states.select("fileName", *states.columns[:-1]), 0)

    def merge(self, loaded: DataFrame) -> bool:
        """Merge curated quotes that carry a fileName; files merged before
        are skipped. Returns whether there was anything to merge."""
        if not self.partials.has(0):
            raise RuntimeError("initialize the store before merging")
        pending = loaded.join(self.merged_files(), "fileName", "left_anti")
        if pending.isEmpty():
            return False
        return self.partials.append(summaries.leg_state(pending, "fileName"), self.partials.batches())

    def summary(self) -> DataFrame:
        """The leg summary of everything merged so far."""
        return summaries.finish_legs(summaries.merge_leg_states(self.partials.read()).where("count > 0"))
