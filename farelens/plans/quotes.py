"""Queries over single quote rows: curation, row filters and column functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import functions as fx
from farelens.operators import curation, ranking
from farelens.plans.inputs import CURATED_QUOTES_SQL, curated_quotes, itineraries
from farelens.schema import KEPT_COLUMNS


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 raw columns the analysis uses, every row kept."""
    return curation.drop_unused_columns(itineraries(spark, folder))


def enrich_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated quotes: kept columns plus weekdays, year, month, non-stop flag,
    minutes and booking lead."""
    return curated_quotes(spark, folder)


def fare_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Fare, booking lead days and distance of every quote."""
    return curation.fare_projection(curated_quotes(spark, folder))


def missing_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Curated quotes without a fare."""
    return curation.missing_fares(curated_quotes(spark, folder))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Curated quotes with origin, destination, lead days and distance."""
    return curation.complete_cases(curated_quotes(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any five curated quotes."""
    return ranking.preview(curated_quotes(spark, folder), 5)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw quote rows."""
    return itineraries(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def _dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = itineraries(spark, folder)
    days = raw.select(F.col("searchDate").alias("day")).union(
        raw.select(F.col("flightDate").alias("day"))
    )
    return days.where(F.col("day").isNotNull()).distinct()


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday number (1 = Sunday) of every search and flight date."""
    days = _dates(spark, folder)
    return days.select("day", fx.day_of_week(F.col("day")).alias("dayOfWeek"))


def weekday_name(spark: SparkSession, folder: str) -> DataFrame:
    """Full English weekday name of every search and flight date."""
    days = _dates(spark, folder)
    return days.select("day", fx.weekday_name(F.col("day")).alias("weekdayName"))


def _flight_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = itineraries(spark, folder).select("flightDate")
    return raw.where(F.col("flightDate").isNotNull()).distinct()


def flight_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of every flight date."""
    days = _flight_dates(spark, folder)
    return days.select("flightDate", fx.flight_year(F.col("flightDate")).alias("year"))


def flight_month(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar month of every flight date."""
    days = _flight_dates(spark, folder)
    return days.select("flightDate", fx.flight_month(F.col("flightDate")).alias("month"))


def booking_lead_days(spark: SparkSession, folder: str) -> DataFrame:
    """Signed days from search to flight for each quoted date pair."""
    pairs = itineraries(spark, folder).select("searchDate", "flightDate").distinct()
    return pairs.select(
        "searchDate",
        "flightDate",
        fx.booking_lead_days(F.col("flightDate"), F.col("searchDate")).alias("diffSearchFlightDate"),
    )


def nonstop_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per non-stop flag value, with its 0/1 form (null counts as 0)."""
    counts = itineraries(spark, folder).groupBy("isNonStop").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "isNonStop", fx.nonstop_flag(F.col("isNonStop")).alias("isNonStopInt"), "rows"
    )


def _duration_texts(spark: SparkSession, folder: str) -> DataFrame:
    # Count first, then parse each distinct text once.
    return itineraries(spark, folder).groupBy("travelDuration").agg(
        F.count(F.lit(1)).alias("rows")
    )


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of each distinct duration text under the strict rule."""
    texts = _duration_texts(spark, folder)
    return texts.select(
        "travelDuration", fx.duration_minutes(F.col("travelDuration")).alias("duration"), "rows"
    )


def duration_minutes_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of each distinct duration text under the ISO day-hour-minute rule."""
    texts = _duration_texts(spark, folder)
    return texts.select(
        "travelDuration", fx.duration_minutes_iso(F.col("travelDuration")).alias("minutes"), "rows"
    )


def segment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Slash-separated label of every distinct airline and aircraft text."""
    raw = itineraries(spark, folder)
    texts = raw.select(F.col("segmentsAirlineName").alias("text")).union(
        raw.select(F.col("segmentsEquipmentDescription").alias("text"))
    )
    texts = texts.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", fx.segment_label(F.col("text")).alias("label"))


KEPT_COLUMNS_SQL = f"SELECT {', '.join(KEPT_COLUMNS)} FROM itineraries"

FARE_PROJECTION_SQL = f"""
SELECT totalFare, diffSearchFlightDate, totalTravelDistance FROM ({CURATED_QUOTES_SQL})
"""

MISSING_FARES_SQL = f"SELECT * FROM ({CURATED_QUOTES_SQL}) WHERE totalFare IS NULL"

COMPLETE_CASES_SQL = f"""
SELECT * FROM ({CURATED_QUOTES_SQL})
WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL
  AND diffSearchFlightDate IS NOT NULL AND totalTravelDistance IS NOT NULL
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM itineraries"

_QUOTE_DAYS_SQL = """
SELECT DISTINCT day FROM (
  SELECT searchDate AS day FROM itineraries UNION ALL SELECT flightDate FROM itineraries
) WHERE day IS NOT NULL
"""

DAY_OF_WEEK_SQL = f"SELECT day, CAST(dayofweek(day) + 1 AS INTEGER) AS dayOfWeek FROM ({_QUOTE_DAYS_SQL})"

WEEKDAY_NAME_SQL = f"SELECT day, dayname(day) AS weekdayName FROM ({_QUOTE_DAYS_SQL})"

FLIGHT_YEAR_SQL = """
SELECT DISTINCT flightDate, CAST(year(flightDate) AS INTEGER) AS year
FROM itineraries WHERE flightDate IS NOT NULL
"""

FLIGHT_MONTH_SQL = """
SELECT DISTINCT flightDate, CAST(month(flightDate) AS INTEGER) AS month
FROM itineraries WHERE flightDate IS NOT NULL
"""

BOOKING_LEAD_DAYS_SQL = """
SELECT DISTINCT searchDate, flightDate, CAST(flightDate - searchDate AS INTEGER) AS diffSearchFlightDate
FROM itineraries
"""

NONSTOP_FLAG_SQL = """
SELECT isNonStop, CASE WHEN isNonStop THEN 1 ELSE 0 END AS isNonStopInt, count(*) AS rows
FROM itineraries GROUP BY isNonStop
"""

DURATION_MINUTES_SQL = """
SELECT travelDuration,
       CASE WHEN regexp_full_match(travelDuration, 'PT([0-9]{1,6})H([0-9]{1,6})M')
            THEN CAST(regexp_extract(travelDuration, 'PT([0-9]{1,6})H([0-9]{1,6})M', 1) AS INTEGER) * 60
               + CAST(regexp_extract(travelDuration, 'PT([0-9]{1,6})H([0-9]{1,6})M', 2) AS INTEGER)
            ELSE 0 END AS duration,
       count(*) AS rows
FROM itineraries GROUP BY travelDuration
"""

DURATION_MINUTES_ISO_SQL = r"""
WITH t AS (
  SELECT travelDuration, count(*) AS rows,
         regexp_full_match(travelDuration, 'P(?:([0-9]{1,6})D)?(?:T(?:([0-9]{1,6})H)?(?:([0-9]{1,6})M)?)?') AS ok,
         regexp_extract(travelDuration, 'P(?:([0-9]{1,6})D)?(?:T(?:([0-9]{1,6})H)?(?:([0-9]{1,6})M)?)?', ['d', 'h', 'm']) AS g
  FROM itineraries GROUP BY travelDuration
)
SELECT travelDuration,
       CASE WHEN ok AND (g.d <> '' OR g.h <> '' OR g.m <> '')
            THEN CAST(COALESCE(NULLIF(g.d, ''), '0') AS INTEGER) * 1440
               + CAST(COALESCE(NULLIF(g.h, ''), '0') AS INTEGER) * 60
               + CAST(COALESCE(NULLIF(g.m, ''), '0') AS INTEGER) END AS minutes,
       rows
FROM t
"""

SEGMENT_LABEL_SQL = """
SELECT DISTINCT text, replace(text, '||', '/') AS label FROM (
  SELECT segmentsAirlineName AS text FROM itineraries
  UNION ALL SELECT segmentsEquipmentDescription FROM itineraries
) WHERE text IS NOT NULL
"""
