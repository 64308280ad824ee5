"""Queries over competition between airlines and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import markets
from farelens.plans.inputs import itineraries


def airline_undercutting(spark: SparkSession, folder: str) -> DataFrame:
    """How often each airline is cheaper than each rival on shared markets."""
    return markets.airline_undercutting(itineraries(spark, folder))


def self_transfer_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest trips on two separate tickets, beside the cheapest single ticket."""
    return markets.self_transfer_fares(itineraries(spark, folder))


def seat_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Seats sold and revenue per airline and flight month, from falling seat counts."""
    return markets.seat_sales_estimate(itineraries(spark, folder))


AIRLINE_UNDERCUTTING_SQL = """
WITH named AS (
  SELECT startingAirport, destinationAirport, flightDate, searchDate, totalFare,
         list_distinct([trim(name) FOR name IN string_split(segmentsAirlineName, '||')]) AS names
  FROM itineraries
  WHERE totalFare IS NOT NULL AND startingAirport IS NOT NULL AND destinationAirport IS NOT NULL
), lowest AS (
  SELECT startingAirport, destinationAirport, flightDate, searchDate, names[1] AS airline, CAST(min(totalFare) AS DOUBLE) AS fare
  FROM named WHERE len(names) = 1 AND names[1] != '' GROUP BY ALL
)
SELECT a.airline, b.airline AS rival, count(*) AS markets, count(*) FILTER (WHERE a.fare < b.fare) AS cheaper,
       avg(a.fare) AS meanFare, avg(b.fare) AS rivalMeanFare
FROM lowest a JOIN lowest b USING (startingAirport, destinationAirport, flightDate, searchDate)
WHERE a.airline != b.airline
GROUP BY ALL
"""

SELF_TRANSFER_FARES_SQL = """
WITH tickets AS (
  SELECT DISTINCT startingAirport AS origin, destinationAirport AS target, flightDate, searchDate,
         round(CAST(totalFare AS DOUBLE) * 100) AS cents,
         TRY_CAST(string_split(segmentsDepartureTimeEpochSeconds, '||')[1] AS BIGINT) AS departs,
         TRY_CAST(string_split(segmentsArrivalTimeEpochSeconds, '||')[-1] AS BIGINT) AS arrives
  FROM itineraries
  WHERE totalFare IS NOT NULL AND startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND searchDate <= flightDate
), best AS (
  SELECT a.origin, b.target, a.flightDate, min((a.cents + b.cents, a.target)) AS found
  FROM tickets a JOIN tickets b ON a.target = b.origin AND a.searchDate = b.searchDate
  WHERE b.departs - a.arrives BETWEEN 7200 AND 86400
    AND a.origin != a.target AND b.origin != b.target AND a.origin != b.target
  GROUP BY ALL
), single AS (
  SELECT origin, target, flightDate, min(cents) AS cents FROM tickets GROUP BY ALL
)
SELECT origin AS startingAirport, target AS destinationAirport, flightDate,
       found[1] / 100 AS transferFare, found[2] AS viaAirport, cents / 100 AS singleFare
FROM best LEFT JOIN single USING (origin, target, flightDate)
"""

SEAT_SALES_ESTIMATE_SQL = """
WITH days AS (
  SELECT legId, flightDate, segmentsAirlineName, searchDate, min(seatsRemaining) AS seats, min(totalFare) AS fare
  FROM itineraries WHERE seatsRemaining IS NOT NULL AND totalFare IS NOT NULL AND searchDate <= flightDate
  GROUP BY ALL
), steps AS (
  SELECT *, greatest(lag(seats) OVER flight - seats, 0) AS sold, CAST(CAST(lag(fare) OVER flight AS VARCHAR) AS DECIMAL(18, 6)) AS soldFare
  FROM days WINDOW flight AS (PARTITION BY legId, flightDate, segmentsAirlineName ORDER BY searchDate)
)
SELECT segmentsAirlineName, CAST(year(flightDate) AS INTEGER) AS year, CAST(month(flightDate) AS INTEGER) AS month,
       count(DISTINCT (legId, flightDate)) AS flights, CAST(sum(sold) AS BIGINT) AS seatsSold,
       CAST(coalesce(sum(sold * soldFare), 0) AS DOUBLE) AS revenue,
       CAST(sum(sold * soldFare) AS DOUBLE) / nullif(sum(sold), 0) AS avgFareSold
FROM steps GROUP BY ALL
"""
