"""Quote events as a stream: exactly-once curated table and live reports.

The ingest query reads event files as they land, keeps each event's first
delivery and appends curated rows to a table partitioned by flight year and
month. Reports then read that table as a stream of their own:

* running quote counts per search weekday,
* per search day and airline, quotes that arrived within three days after
  the search day ended, emitted once that limit has passed,
* fare outlier alerts against fences learned from historical quotes, of all
  routes together or of each route,
* an alert each time a leg becomes cheaper than ever before,
* the leg summary (and, derived from it, the airline-month report).

Every query checkpoints under the pipeline's root folder, so a restart
neither repeats nor loses events; file sinks commit each batch atomically.
Summaries append the partial measures of each batch, which reading combines,
so neither state nor writes grow with what is stored already.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.operators import summaries
from farelens.operators.curation import curate
from farelens.operators.fare_lows import LOWS_SCHEMA, new_lows
from farelens.operators.profiling import Fences, outside_fences
from farelens.schema import KEPT_COLUMNS, PARTITION_COLUMNS, RAW_SCHEMA
from farelens.sources.leg_store import LEG_STATE_SCHEMA
from farelens.sources.partials import PartialTable
from farelens.sources.paths import path_exists
from farelens.sources.quote_files import CURATED_SCHEMA
from farelens.sources.snapshots import SnapshotTable

EVENT_SCHEMA = T.StructType(
    [T.StructField("eventId", T.LongType()), T.StructField("arrivalTime", T.TimestampNTZType())]
    + [RAW_SCHEMA[c] for c in KEPT_COLUMNS]
)
CURATED_EVENT_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields[:2]) + list(CURATED_SCHEMA.fields))
CURATED_EVENT_COLUMNS = [f.name for f in CURATED_EVENT_SCHEMA.fields]

# Events count in a search day's summary when they arrive before midnight
# that many days after the search day (three days late at most).
ACCEPT_DAYS = 4


def _earliest_per_event(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep, per eventId, the delivery with the earliest arrivalTime among
    the rows of this partition (vectorized with Arrow)."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    order = pc.sort_indices(table, sort_keys=[("eventId", "ascending"), ("arrivalTime", "ascending")])
    table = table.take(order)
    ids = table.column("eventId").combine_chunks()
    first = pc.not_equal(ids.slice(1), ids.slice(0, len(ids) - 1))
    keep = pa.concat_arrays([pa.array([True]), first])
    yield from table.filter(keep).to_batches()


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per eventId: its first delivery, however late a redelivery.

    Rows are hash-partitioned by eventId, so all deliveries of an event in a
    micro-batch meet in one task, where the earliest is kept; the streaming
    deduplication then remembers every eventId across batches.
    """
    local_first = events.repartition("eventId").mapInArrow(_earliest_per_event, events.schema)
    return local_first.dropDuplicates(["eventId"])


class QuoteEventPipeline:
    """Streaming jobs over event files in `source` under one state `root`.

    A batch takes in at most `max_files_per_trigger` files, so that a long
    backlog is worked off in batches of bounded size.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        max_files_per_trigger: int = 256,
    ):
        self.spark = spark
        self.source = source
        self.max_files_per_trigger = max_files_per_trigger
        self.root = root.rstrip("/")
        self.curated_path = f"{self.root}/curated"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @staticmethod
    def _trigger(writer, available_now: bool):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")

    # -- ingest -------------------------------------------------------------
    def events(self) -> DataFrame:
        reader = self.spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.source)

    def start_ingest(self, available_now: bool = True) -> StreamingQuery:
        """Append each event's first delivery, curated, partitioned by year and month."""
        curated = curate(first_deliveries(self.events()), extra=("eventId", "arrivalTime"))
        writer = (
            curated.writeStream.format("parquet")
            .outputMode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .option("path", self.curated_path)
            .option("checkpointLocation", self._checkpoint("curated"))
        )
        return self._trigger(writer, available_now).start()

    def curated_table(self) -> DataFrame:
        """Committed curated events (batch read)."""
        if not path_exists(self.spark, self.curated_path):
            return self.spark.createDataFrame([], CURATED_EVENT_SCHEMA)
        return self.spark.read.schema(CURATED_EVENT_SCHEMA).parquet(self.curated_path).select(*CURATED_EVENT_COLUMNS)

    def curated_stream(self) -> DataFrame:
        """Committed curated events as a stream (the file sink's log)."""
        return self.spark.readStream.schema(CURATED_EVENT_SCHEMA).parquet(self.curated_path)

    # -- reports ------------------------------------------------------------
    def _snapshot_query(self, name: str, frame: DataFrame, available_now: bool) -> StreamingQuery:
        table = SnapshotTable(self.spark, f"{self.root}/{name}")
        writer = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(lambda batch, batch_id: table.write(batch, batch_id))
            .option("checkpointLocation", self._checkpoint(name))
        )
        return self._trigger(writer, available_now).start()

    def snapshot(self, name: str, schema: str) -> DataFrame:
        current = SnapshotTable(self.spark, f"{self.root}/{name}").read(schema)
        return current if current is not None else self.spark.createDataFrame([], schema)

    def start_weekday_counts(self, available_now: bool = True) -> StreamingQuery:
        counts = self.curated_stream().groupBy("searchDayOfWeek").agg(F.count(F.lit(1)).alias("count"))
        return self._snapshot_query("search_weekday_counts", counts, available_now)

    def weekday_counts(self) -> DataFrame:
        return self.snapshot("search_weekday_counts", "searchDayOfWeek int, count bigint")

    def _partial_query(
        self, name: str, table: PartialTable, measures: Callable[[DataFrame], DataFrame], available_now: bool
    ) -> StreamingQuery:
        writer = (
            self.curated_stream()
            .writeStream.foreachBatch(lambda batch, batch_id: table.append(measures(batch), batch_id))
            .option("checkpointLocation", self._checkpoint(name))
        )
        return self._trigger(writer, available_now).start()

    def _leg_partials(self) -> PartialTable:
        return PartialTable(self.spark, f"{self.root}/leg_partials", LEG_STATE_SCHEMA, summaries.merge_leg_states)

    def start_leg_summary(self, available_now: bool = True) -> StreamingQuery:
        return self._partial_query("leg_partials", self._leg_partials(), summaries.leg_state, available_now)

    def leg_summary(self) -> DataFrame:
        return summaries.finish_legs(summaries.merge_leg_states(self._leg_partials().read()))

    def start_outlier_alerts(self, fences: Fences, available_now: bool = True) -> StreamingQuery:
        alerts = (
            self.curated_stream()
            .where(F.col("totalFare").isNotNull() & outside_fences("totalFare", fences))
            .select(
                "eventId",
                "arrivalTime",
                "legId",
                "searchDate",
                "totalFare",
                F.lit(fences.lower).cast("double").alias("lowerFence"),
                F.lit(fences.upper).cast("double").alias("upperFence"),
            )
        )
        return self._alert_query("fare_alerts", alerts, available_now)

    def outlier_alerts(self) -> DataFrame:
        return self._alerts("fare_alerts", f"{ALERT_SCHEMA}, lowerFence double, upperFence double")

    def _alert_query(self, name: str, alerts: DataFrame, available_now: bool) -> StreamingQuery:
        writer = (
            alerts.writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{self.root}/{name}")
            .option("checkpointLocation", self._checkpoint(name))
        )
        return self._trigger(writer, available_now).start()

    def _alerts(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def start_route_alerts(self, fences: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Quotes outside the fences of their route: `fences` has both
        airports, `lowerFence` and `upperFence`. Routes without fences, and
        quotes without an airport or a fare, give no alert."""
        fare = F.col("totalFare").cast("double")
        outside = (fare < F.col("lowerFence")) | (fare > F.col("upperFence"))
        alerts = self.curated_stream().join(fences, ["startingAirport", "destinationAirport"]).where(outside)
        return self._alert_query("route_alerts", alerts.select(*ROUTE_ALERT_COLUMNS), available_now)

    def route_alerts(self) -> DataFrame:
        schema = f"{ALERT_SCHEMA}, startingAirport string, destinationAirport string, lowerFence double, upperFence double"
        return self._alerts("route_alerts", schema).select(*ROUTE_ALERT_COLUMNS)

    def _lows(self) -> PartialTable:
        return PartialTable(self.spark, f"{self.root}/fare_lows", LOWS_SCHEMA, lambda lows: lows)

    def start_drop_alerts(self, available_now: bool = True) -> StreamingQuery:
        """Each event cheaper than all earlier ones of its leg. Files are
        taken to land in the order in which their events arrived."""
        lows = self._lows()
        writer = (
            self.curated_stream()
            .writeStream.foreachBatch(lambda batch, batch_id: lows.append(new_lows(batch, lows.read()), batch_id))
            .option("checkpointLocation", self._checkpoint("fare_lows"))
        )
        return self._trigger(writer, available_now).start()

    def drop_alerts(self) -> DataFrame:
        return self._lows().read().where("previousLowest IS NOT NULL")

    def _day_partials(self) -> PartialTable:
        return PartialTable(self.spark, f"{self.root}/day_partials", DAY_STATE_SCHEMA, merge_days)

    def start_daily_fare_summary(self, available_now: bool = True) -> StreamingQuery:
        """Per search day and airline text, over events that arrived before
        midnight `ACCEPT_DAYS` days after the search day.

        Acceptance is decided per event, never by a watermark, so the result
        does not depend on how the stream is cut into batches.
        """
        return self._partial_query("day_partials", self._day_partials(), day_state, available_now)

    def daily_fare_summary(self, ended: bool = False) -> DataFrame:
        """The days whose lateness limit the latest arrival has passed, or all
        days once the stream has `ended`."""
        days = merge_days(self._day_partials().read())
        if not ended:
            now = days.agg(F.max("lastArrival").cast("string")).first()[0]
            days = days.where(acceptance_end() <= F.lit(now).cast("timestamp_ntz"))
        return days.where("quotes > 0").select(
            "searchDate", "segmentsAirlineName", "quotes", F.when(F.col("fares") > 0, F.col("fareSum") / F.col("fares")).alias("avgFare"), "minFare", "maxFare"
        )


ALERT_SCHEMA = "eventId bigint, arrivalTime timestamp_ntz, legId string, searchDate date, totalFare float"
ROUTE_ALERT_COLUMNS = [
    "eventId", "arrivalTime", "legId", "startingAirport", "destinationAirport", "searchDate", "totalFare", "lowerFence", "upperFence",
]

DAY_STATE_SCHEMA = (
    "searchDate date, segmentsAirlineName string, quotes bigint, fares bigint, fareSum double, "
    "minFare double, maxFare double, lastArrival timestamp_ntz"
)


def acceptance_end() -> Column:
    return F.to_timestamp_ntz(F.date_add("searchDate", ACCEPT_DAYS).cast("string"))


def day_state(curated: DataFrame) -> DataFrame:
    """Mergeable measures per search day and airline text: accepted quotes
    and their fares, and the latest arrival of any quote."""
    accepted = F.col("arrivalTime") < acceptance_end()
    fare = F.when(accepted, F.col("totalFare").cast("double"))
    return curated.groupBy("searchDate", "segmentsAirlineName").agg(
        F.count_if(accepted).alias("quotes"), F.count(fare).alias("fares"), F.sum(fare).alias("fareSum"),
        F.min(fare).alias("minFare"), F.max(fare).alias("maxFare"), F.max("arrivalTime").alias("lastArrival"),
    )


def merge_days(states: DataFrame) -> DataFrame:
    sums, most = ("quotes", "fares", "fareSum"), ("maxFare", "lastArrival")
    return states.groupBy("searchDate", "segmentsAirlineName").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("minFare").alias("minFare"), *[F.max(c).alias(c) for c in most]
    ).select(states.columns)


# The per-batch functions above run in Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
