"""Queries over the quote event stream. Each runs the pipeline's streaming
queries over the events available now (resuming from their checkpoints)
and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import summaries
from farelens.operators.group_quantiles import grouped_fences
from farelens.operators.profiling import Fences, iqr_fences
from farelens.plans.profiles import FARE_FENCES_SQL
from farelens.plans.reports import airline_monthly_summary_sql, leg_summary_sql
from farelens.session import state_path
from farelens.sources.snapshots import SnapshotTable
from farelens.sources.tables import read_table, stream_path, table_path
from farelens.streaming.events import CURATED_EVENT_COLUMNS, QuoteEventPipeline

EVENTS = "quote_events"


def _pipeline(spark: SparkSession, folder: str) -> QuoteEventPipeline:
    root = state_path(spark, "quote_events", table_path(folder, EVENTS))
    pipeline = QuoteEventPipeline(spark, stream_path(folder, EVENTS), root)
    pipeline.start_ingest().awaitTermination()
    return pipeline


def streaming_quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Curated events, one per eventId at its first arrival, as appended by
    the streaming ingest."""
    return _pipeline(spark, folder).curated_table().select(*CURATED_EVENT_COLUMNS)


def streaming_search_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running quote counts per search weekday, each event once."""
    pipeline = _pipeline(spark, folder)
    pipeline.start_weekday_counts().awaitTermination()
    return pipeline.weekday_counts()


def streaming_leg_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The leg summary maintained from the event stream."""
    pipeline = _pipeline(spark, folder)
    pipeline.start_leg_summary().awaitTermination()
    return pipeline.leg_summary()


def streaming_airline_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The airline-month report over the maintained leg summary."""
    return summaries.airline_monthly_summary(streaming_leg_summary(spark, folder))


def streaming_daily_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per search day and airline text: quotes that arrived before midnight
    three days after the search day, with fare mean, min and max. The end of
    the table ends the stream, so days still open are included."""
    pipeline = _pipeline(spark, folder)
    pipeline.start_daily_fare_summary().awaitTermination()
    return pipeline.daily_fare_summary(ended=True)


def _historical_fences(spark: SparkSession, folder: str, root: str) -> Fences:
    """Exact fare fences of the historical quotes, fixed at the first run so
    that a restarted stream keeps judging by the same fences."""
    table = SnapshotTable(spark, f"{root}/fare_fences")
    if table.latest() is None:
        raw = read_table(spark, folder, "itineraries").select("totalFare")
        fences = iqr_fences(raw, "totalFare")
        table.write(spark.createDataFrame([(fences.q1, fences.q3)], "q1 double, q3 double").coalesce(1), 0)
    row = table.read("q1 double, q3 double").first()
    return Fences(row["q1"], row["q3"])


def streaming_fare_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed quotes (first delivery) whose fare lies outside the fences of
    the historical quotes, from the append-only alert table."""
    pipeline = _pipeline(spark, folder)
    fences = _historical_fences(spark, folder, pipeline.root)
    pipeline.start_outlier_alerts(fences).awaitTermination()
    return pipeline.outlier_alerts()


def fare_drift_alerts_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed quotes (first delivery) whose fare lies outside the fences of
    their own route. The fences are learned from the historical quotes at the
    first run and kept, so that a restarted stream judges by the same ones."""
    pipeline = _pipeline(spark, folder)
    table = SnapshotTable(spark, f"{pipeline.root}/route_fences")
    if table.latest() is None:
        routes = ["startingAirport", "destinationAirport"]
        quotes = read_table(spark, folder, "itineraries").select(*routes, "totalFare").dropna()
        table.write(grouped_fences(quotes, routes, "totalFare"), 0)
    pipeline.start_route_alerts(table.read()).awaitTermination()
    return pipeline.route_alerts()


def streaming_fare_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed quote that made its leg cheaper than ever before."""
    pipeline = _pipeline(spark, folder)
    pipeline.start_drop_alerts().awaitTermination()
    return pipeline.drop_alerts()


_FIRST_EVENTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY arrivalTime) AS _r FROM quote_events
) WHERE _r = 1
"""

STREAMING_QUOTE_INGEST_SQL = f"""
SELECT eventId, arrivalTime, legId, searchDate, flightDate, startingAirport, destinationAirport,
       travelDuration, isNonStop, totalFare, seatsRemaining, totalTravelDistance,
       segmentsAirlineName, segmentsEquipmentDescription,
       CAST(dayofweek(flightDate) + 1 AS INTEGER) AS flightDayOfWeek,
       CAST(dayofweek(searchDate) + 1 AS INTEGER) AS searchDayOfWeek,
       CAST(year(flightDate) AS INTEGER) AS year,
       CAST(month(flightDate) AS INTEGER) AS month,
       CASE WHEN isNonStop THEN 1 ELSE 0 END AS isNonStopInt,
       CASE WHEN regexp_full_match(travelDuration, 'PT([0-9]{{1,6}})H([0-9]{{1,6}})M')
            THEN CAST(regexp_extract(travelDuration, 'PT([0-9]{{1,6}})H([0-9]{{1,6}})M', 1) AS INTEGER) * 60
               + CAST(regexp_extract(travelDuration, 'PT([0-9]{{1,6}})H([0-9]{{1,6}})M', 2) AS INTEGER)
            ELSE 0 END AS duration,
       CAST(flightDate - searchDate AS INTEGER) AS diffSearchFlightDate
FROM ({_FIRST_EVENTS_SQL})
"""

STREAMING_SEARCH_WEEKDAY_COUNTS_SQL = f"""
SELECT CAST(dayofweek(searchDate) + 1 AS INTEGER) AS searchDayOfWeek, count(*) AS count
FROM ({_FIRST_EVENTS_SQL}) GROUP BY 1
"""

STREAMING_DAILY_FARE_SUMMARY_SQL = f"""
SELECT searchDate, segmentsAirlineName, count(*) AS quotes,
       avg(CAST(totalFare AS DOUBLE)) AS avgFare, min(CAST(totalFare AS DOUBLE)) AS minFare,
       max(CAST(totalFare AS DOUBLE)) AS maxFare
FROM ({_FIRST_EVENTS_SQL})
WHERE arrivalTime < CAST(searchDate + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY searchDate, segmentsAirlineName
"""

STREAMING_LEG_SUMMARY_SQL = leg_summary_sql(STREAMING_QUOTE_INGEST_SQL)

STREAMING_AIRLINE_MONTHLY_SUMMARY_SQL = airline_monthly_summary_sql(STREAMING_LEG_SUMMARY_SQL)

STREAMING_FARE_OUTLIER_ALERTS_SQL = f"""
SELECT e.eventId, e.arrivalTime, e.legId, e.searchDate, e.totalFare, f.lowerFence, f.upperFence
FROM ({_FIRST_EVENTS_SQL}) e, ({FARE_FENCES_SQL}) f
WHERE e.totalFare IS NOT NULL
  AND (CAST(e.totalFare AS DOUBLE) < f.lowerFence OR CAST(e.totalFare AS DOUBLE) > f.upperFence)
"""

_ROUTE_FENCES_SQL = """
SELECT startingAirport, destinationAirport, q1 - 1.5 * (q3 - q1) AS lowerFence, q3 + 1.5 * (q3 - q1) AS upperFence
FROM (
  SELECT startingAirport, destinationAirport,
         quantile_disc(CAST(totalFare AS DOUBLE), 0.25) AS q1, quantile_disc(CAST(totalFare AS DOUBLE), 0.75) AS q3
  FROM itineraries WHERE totalFare IS NOT NULL GROUP BY ALL
)
"""

FARE_DRIFT_ALERTS_BY_ROUTE_SQL = f"""
SELECT eventId, arrivalTime, legId, startingAirport, destinationAirport, searchDate, totalFare, lowerFence, upperFence
FROM ({_FIRST_EVENTS_SQL}) JOIN ({_ROUTE_FENCES_SQL}) USING (startingAirport, destinationAirport)
WHERE CAST(totalFare AS DOUBLE) < lowerFence OR CAST(totalFare AS DOUBLE) > upperFence
"""

STREAMING_FARE_DROP_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT eventId, arrivalTime, legId, searchDate, totalFare,
         min(totalFare) OVER (PARTITION BY legId ORDER BY arrivalTime
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previousLowest
  FROM ({_FIRST_EVENTS_SQL}) WHERE totalFare IS NOT NULL
) WHERE totalFare < previousLowest
"""
