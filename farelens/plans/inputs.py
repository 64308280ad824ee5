"""Input tables of the queries, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators.curation import curate
from farelens.sources.tables import read_table


def itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes (27 columns)."""
    return read_table(spark, folder, "itineraries")


def curated_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated quotes: the 12 kept raw columns plus the 7 derived ones."""
    return curate(itineraries(spark, folder))


def curated_quotes_sql(source: str = "itineraries") -> str:
    """Curated quotes in DuckDB SQL over a raw quote relation. DuckDB counts
    Sunday as weekday 0, hence the +1."""
    return f"""
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport,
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
FROM {source}
"""


CURATED_QUOTES_SQL = curated_quotes_sql()
