"""Queries over trips: segments, connections, price histories, round trips,
and all quote sources merged into one table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import trips
from farelens.operators.curation import enrich_quotes
from farelens.plans.feeds import csv_drop_ingest
from farelens.plans.inputs import curated_quotes_sql, itineraries
from farelens.schema import CURATED_COLUMNS, KEPT_COLUMNS
from farelens.session import state_path
from farelens.sources.quote_files import write_curated
from farelens.sources.tables import read_table, table_path

SOURCE_COUNTS = ["historyRows", "fileRows", "eventRows"]


def leg_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The single flight segments of every leg, from the raw per-segment lists."""
    return trips.leg_segments(itineraries(spark, folder))


def hub_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Connections and waiting times at each connecting airport."""
    return trips.hub_connections(itineraries(spark, folder))


def fill_missing_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Curated quotes with missing distances summed up from their segments."""
    return trips.fill_missing_distances(itineraries(spark, folder))


def leg_fare_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg's periods of constant lowest fare."""
    return trips.leg_fare_history(itineraries(spark, folder))


def request_last_seen_fare(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fare seen for each fare request's route and flight day."""
    return trips.last_seen_fares(read_table(spark, folder, "fare_requests"), itineraries(spark, folder))


def round_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest round trip for each pair of airports and travel days."""
    return trips.round_trip_fares(itineraries(spark, folder))


def quote_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Historical, dropped and streamed quotes in one curated table, stored by
    flight year and month: every distinct quote once, with its rows per source."""
    events = read_table(spark, folder, "quote_events").groupBy("eventId").agg(
        F.min_by(F.struct(*KEPT_COLUMNS), "arrivalTime").alias("first")
    )
    sources = [itineraries(spark, folder), csv_drop_ingest(spark, folder), events.select("first.*")]
    rows = [
        quotes.select(*KEPT_COLUMNS, *[F.lit(int(name == own)).alias(name) for name in SOURCE_COUNTS])
        for quotes, own in zip(sources, SOURCE_COUNTS)
    ]
    merged = rows[0].union(rows[1]).union(rows[2]).groupBy(*KEPT_COLUMNS).agg(*[F.sum(n).alias(n) for n in SOURCE_COUNTS])
    table = enrich_quotes(merged, SOURCE_COUNTS).select(*CURATED_COLUMNS, *SOURCE_COUNTS)
    inputs = [table_path(folder, name) for name in ("itineraries", "quote_feed_lines", "quote_events")]
    path = f"{state_path(spark, 'quote_consolidation', *inputs)}/{uuid.uuid4().hex}"
    write_curated(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def _entry_sql(name: str) -> str:
    text = f"{name}[segment]"
    if name in trips.NUMBER_TYPES:
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {trips.NUMBER_TYPES[name]}) END AS {name}"
    return f"NULLIF({text}, '') AS {name}"


_QUOTE_SEGMENTS_SQL = f"""
WITH lists AS (
  SELECT row_number() OVER () AS quote, legId,
         {", ".join(f"string_split({column}, '||') AS {name}" for name, column in trips.SEGMENT_LISTS.items())}
  FROM itineraries
), sized AS (
  SELECT *, [{", ".join(f"len({name})" for name in trips.SEGMENT_LISTS)}] AS sizes FROM lists
), placed AS (
  SELECT *, unnest(range(1, list_max(sizes) + 1)) AS segment FROM sized WHERE list_min(sizes) = list_max(sizes)
)
SELECT quote, legId, segment, {", ".join(map(_entry_sql, trips.SEGMENT_LISTS))} FROM placed
"""

LEG_SEGMENTS_SQL = f"""
SELECT legId, segment, {", ".join(trips.SEGMENT_LISTS)}, count(*) AS quotes
FROM ({_QUOTE_SEGMENTS_SQL}) GROUP BY ALL
"""

HUB_CONNECTIONS_SQL = f"""
WITH segments AS MATERIALIZED ({_QUOTE_SEGMENTS_SQL}),
connections AS (
  SELECT DISTINCT a.legId, a.segment, a.arrivalAirportCode AS airport,
         a.arrivalTimeEpochSeconds AS arrival, b.departureTimeEpochSeconds AS departure
  FROM segments a JOIN segments b ON a.quote = b.quote AND b.segment = a.segment + 1
  WHERE a.arrivalAirportCode IS NOT NULL AND a.arrivalTimeEpochSeconds IS NOT NULL AND b.departureTimeEpochSeconds IS NOT NULL
)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE departure < arrival) AS impossible,
       min(departure - arrival) FILTER (WHERE departure >= arrival) / 60 AS shortestMinutes,
       avg(departure - arrival) FILTER (WHERE departure >= arrival) / 60 AS meanMinutes,
       max(departure - arrival) FILTER (WHERE departure >= arrival) / 60 AS longestMinutes
FROM connections GROUP BY airport
"""

FILL_MISSING_DISTANCES_SQL = f"""
WITH segments AS MATERIALIZED ({_QUOTE_SEGMENTS_SQL}),
usual AS (
  SELECT departureAirportCode, arrivalAirportCode, distance AS usual FROM segments
  WHERE departureAirportCode IS NOT NULL AND arrivalAirportCode IS NOT NULL AND distance IS NOT NULL
  GROUP BY departureAirportCode, arrivalAirportCode, distance
  QUALIFY row_number() OVER (PARTITION BY departureAirportCode, arrivalAirportCode ORDER BY count(*) DESC, distance) = 1
), lengths AS (
  SELECT quote, CAST(sum(coalesce(distance, usual)) AS INTEGER) AS length
  FROM segments LEFT JOIN usual USING (departureAirportCode, arrivalAirportCode)
  GROUP BY quote HAVING count(*) = count(coalesce(distance, usual))
), filled AS MATERIALIZED (
  SELECT i.* REPLACE (coalesce(totalTravelDistance, length) AS totalTravelDistance),
         CASE WHEN totalTravelDistance IS NOT NULL THEN 'quote' WHEN length IS NOT NULL THEN 'segments' END AS distanceSource
  FROM (SELECT row_number() OVER () AS quote, * FROM itineraries) i LEFT JOIN lengths USING (quote)
)
SELECT * FROM ({curated_quotes_sql("filled")}) POSITIONAL JOIN (SELECT distanceSource FROM filled)
"""

LEG_FARE_HISTORY_SQL = """
WITH days AS (
  SELECT legId, searchDate, min(totalFare) AS fare FROM itineraries WHERE totalFare IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT *, lag(fare) OVER w AS previousFare, row_number() OVER w AS place FROM days
  WINDOW w AS (PARTITION BY legId ORDER BY searchDate)
  QUALIFY previousFare IS DISTINCT FROM fare
), periods AS (
  SELECT *, lead(searchDate) OVER (PARTITION BY legId ORDER BY searchDate) AS nextDate FROM starts
)
SELECT p.legId, p.searchDate AS fromDate, max(d.searchDate) AS toDate, count(*) AS days, p.fare, p.previousFare
FROM periods p JOIN days d
  ON d.legId = p.legId AND d.searchDate >= p.searchDate AND (p.nextDate IS NULL OR d.searchDate < p.nextDate)
GROUP BY p.legId, p.searchDate, p.fare, p.previousFare
"""

REQUEST_LAST_SEEN_FARE_SQL = """
WITH matching AS (
  SELECT r.requestId, q.searchDate AS seenDate, q.totalFare
  FROM fare_requests r JOIN itineraries q
    ON q.startingAirport = r.startingAirport AND q.destinationAirport = r.destinationAirport
   AND q.flightDate = r.flightDate AND q.searchDate <= r.searchDate
  WHERE q.totalFare IS NOT NULL
), latest AS (
  SELECT requestId, seenDate, min(totalFare) AS lowestFare FROM matching GROUP BY requestId, seenDate
  QUALIFY row_number() OVER (PARTITION BY requestId ORDER BY seenDate DESC) = 1
)
SELECT r.requestId, seenDate, CAST(r.searchDate - seenDate AS INTEGER) AS ageDays, lowestFare
FROM fare_requests r LEFT JOIN latest l ON l.requestId = r.requestId
"""

ROUND_TRIP_FARES_SQL = """
WITH fares AS (
  SELECT DISTINCT startingAirport, destinationAirport, searchDate, flightDate, round(CAST(totalFare AS DOUBLE) * 100) AS cents
  FROM itineraries WHERE totalFare IS NOT NULL AND searchDate <= flightDate
), pairs AS (
  SELECT o.startingAirport, o.destinationAirport, o.flightDate AS departDate, b.flightDate AS returnDate,
         o.cents + b.cents AS cents, o.searchDate
  FROM fares o JOIN fares b
    ON b.startingAirport = o.destinationAirport AND b.destinationAirport = o.startingAirport
   AND b.searchDate = o.searchDate AND b.flightDate - o.flightDate BETWEEN 1 AND 14
)
SELECT startingAirport, destinationAirport, departDate, returnDate, cents / 100 AS totalFare, searchDate
FROM pairs
QUALIFY row_number() OVER (
  PARTITION BY startingAirport, destinationAirport, departDate, returnDate ORDER BY cents, searchDate) = 1
"""
