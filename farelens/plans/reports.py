"""Exploration reports: leg summary, airline-month and equipment reports,
weekday counts and their top-20 rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens import functions as fx
from farelens.functions.dates import weekday_name_of_number
from farelens.operators import curation, ranking, summaries
from farelens.operators.group_quantiles import grouped_exact_quantiles
from farelens.plans.inputs import CURATED_QUOTES_SQL, curated_quotes
from farelens.schema import LEG_KEYS
from farelens.session import checkpoint_root


def leg_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leg, equipment text, airline text, origin, year and month."""
    return summaries.leg_summary(curated_quotes(spark, folder))


def known_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Leg-summary rows whose equipment is known (not null, not just '||')."""
    return curation.known_equipment(leg_summary(spark, folder))


def airline_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows re-aggregated by airline text, flight year and month."""
    return summaries.airline_monthly_summary(leg_summary(spark, folder))


def equipment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows with known equipment re-aggregated by equipment text."""
    return summaries.equipment_summary(leg_summary(spark, folder))


def labelled_airline_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The airline-month report with a slash-separated airline label."""
    report = airline_monthly_summary(spark, folder)
    return report.withColumn("airlineLabel", fx.segment_label(F.col("segmentsAirlineName")))


def search_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per search weekday (1 = Sunday)."""
    return summaries.weekday_counts(curated_quotes(spark, folder), "searchDayOfWeek")


def flight_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per flight weekday (1 = Sunday)."""
    return summaries.weekday_counts(curated_quotes(spark, folder), "flightDayOfWeek")


def ranked_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays ranked by quote count, separately for search and flight day."""
    curated = curated_quotes(spark, folder)
    counts = (
        summaries.weekday_counts(curated, "searchDayOfWeek")
        .select(F.lit("search").alias("kind"), F.col("searchDayOfWeek").alias("dayOfWeek"), "count")
        .union(
            summaries.weekday_counts(curated, "flightDayOfWeek").select(
                F.lit("flight").alias("kind"), F.col("flightDayOfWeek").alias("dayOfWeek"), "count"
            )
        )
    )
    # At most eight rows per kind reach the window.
    order = Window.partitionBy("kind").orderBy(
        F.col("count").desc(), F.col("dayOfWeek").asc_nulls_last()
    )
    return counts.select(
        "kind",
        "dayOfWeek",
        weekday_name_of_number(F.col("dayOfWeek")).alias("weekdayName"),
        "count",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def top_legs_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 leg-summary rows with the most quotes."""
    legs = leg_summary(spark, folder)
    return ranking.top_k(legs, ranking.sort_keys("count", LEG_KEYS), 20)


def top_airline_months_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 airline-month rows with the most quotes."""
    report = airline_monthly_summary(spark, folder)
    keys = ["segmentsAirlineName", "year", "month"]
    return ranking.top_k(report, ranking.sort_keys("count", keys), 20)


def top_equipment_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 equipment rows with the most quotes."""
    report = equipment_summary(spark, folder)
    return ranking.top_k(report, ranking.sort_keys("count", ["segmentsEquipmentDescription"]), 20)


def top_groups_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest groups of each count report (legs, airline months,
    equipment, search and flight weekdays) in one table: report, rank, group
    (its keys as text, segments shown with '/') and count. Three reports build
    on the leg summary, which is computed once and checkpointed."""
    curated = curated_quotes(spark, folder)
    checkpoint_root(spark)
    legs = summaries.leg_summary(curated).checkpoint()
    reports = [
        ("leg_summary", legs, LEG_KEYS),
        ("airline_monthly_summary", summaries.airline_monthly_summary(legs), ["segmentsAirlineName", "year", "month"]),
        ("equipment_summary", summaries.equipment_summary(legs), ["segmentsEquipmentDescription"]),
        ("search_weekday_counts", summaries.weekday_counts(curated, "searchDayOfWeek"), ["searchDayOfWeek"]),
        ("flight_weekday_counts", summaries.weekday_counts(curated, "flightDayOfWeek"), ["flightDayOfWeek"]),
    ]
    out = None
    for name, report, keys in reports:
        top = ranking.top_k(report.select(*keys, "count"), ranking.sort_keys("count", keys), 20)
        label = F.concat_ws(" ", *[F.coalesce(fx.segment_label(F.col(k).cast("string")), F.lit("-")) for k in keys])
        part = top.select(F.lit(name).alias("report"), "rank", label.alias("group"), "count")
        out = part if out is None else out.unionByName(part)
    return out


def _fare_measures() -> list:
    fare = F.col("totalFare").cast("double")
    return [
        F.count(F.lit(1)).alias("quotes"),
        F.avg(fare).alias("avgFare"),
        F.min(fare).alias("minFare"),
        F.max(fare).alias("maxFare"),
    ]


def route_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes and fares per origin, destination, flight year and month, with
    the mean distance: route-level pricing at a glance."""
    curated = curated_quotes(spark, folder)
    return curated.groupBy("startingAirport", "destinationAirport", "year", "month").agg(
        *_fare_measures(), F.avg("totalTravelDistance").alias("avgDistance")
    )


# Booking lead bands: first day of each band, in days before the flight.
LEAD_BAND_STARTS = [0, 7, 14, 21, 28, 60]


def lead_band(lead) -> Column:
    """First day of the booking-lead band (-1 for quotes seen after the flight)."""
    band = F.when(lead < 0, F.lit(-1))
    for start, end in zip(LEAD_BAND_STARTS, LEAD_BAND_STARTS[1:] + [None]):
        cond = lead >= start if end is None else (lead >= start) & (lead < end)
        band = band.when(cond, F.lit(start))
    return band


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fares by booking-lead band per route: how prices move as the flight
    nears (band -1 holds quotes seen after the flight)."""
    curated = curated_quotes(spark, folder)
    return curated.groupBy(
        "startingAirport", "destinationAirport", lead_band(F.col("diffSearchFlightDate")).alias("leadBandStart")
    ).agg(*_fare_measures())


def booking_curve_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fare quartiles (observed fares) per route and booking-lead band,
    found with per-group histogram passes rather than one task per group."""
    curated = curated_quotes(spark, folder).withColumn("leadBandStart", lead_band(F.col("diffSearchFlightDate")))
    keys = ["startingAirport", "destinationAirport", "leadBandStart"]
    return grouped_exact_quantiles(curated, keys, "totalFare", [0.25, 0.5, 0.75], names=["q1", "median", "q3"])


# --- The same results in DuckDB SQL ---------------------------------------

_LEG_KEYS_SQL = ", ".join(LEG_KEYS)


def leg_summary_sql(curated_sql: str) -> str:
    """DuckDB SQL of the leg summary over curated quotes given as SQL."""
    return f"""
WITH curated AS ({curated_sql}),
legs AS (
  SELECT {_LEG_KEYS_SQL},
         sum(CAST(CAST(totalFare AS VARCHAR) AS DECIMAL(30, 6))) AS fareSum,
         count(totalFare) AS fareCount,
         count(*) AS count,
         max(seatsRemaining) AS SeatsRemaining,
         CAST(sum(isNonStopInt) AS BIGINT) AS totalNonStop,
         max(totalTravelDistance) AS totalTravelDistance,
         max(duration) AS duration
  FROM curated GROUP BY {_LEG_KEYS_SQL}
)
SELECT {_LEG_KEYS_SQL},
       CAST(fareSum AS DOUBLE) / NULLIF(fareCount, 0) AS avgTotalFare,
       CAST(fareSum AS DOUBLE) AS sumTotalFare,
       count, SeatsRemaining, totalNonStop, totalTravelDistance, duration
FROM legs
"""


LEG_SUMMARY_SQL = leg_summary_sql(CURATED_QUOTES_SQL)

KNOWN_EQUIPMENT_SQL = f"""
SELECT * FROM ({LEG_SUMMARY_SQL})
WHERE segmentsEquipmentDescription IS NOT NULL AND segmentsEquipmentDescription <> '||'
"""

_REPORT_MEASURES_SQL = """
       avg(avgTotalFare) AS avgTotalFare,
       sum(sumTotalFare) AS sumTotalFare,
       CAST(sum(count) AS BIGINT) AS count,
       avg(SeatsRemaining) AS avgSeatsRemaining,
       avg(totalTravelDistance) AS avgTotalTravelDistance,
       CAST(sum(totalTravelDistance) AS BIGINT) AS TotalTravelDistance,
       avg(duration) AS avgTravelDuration,
       CAST(sum(duration) AS BIGINT) AS totalTravelDuration
"""


def airline_monthly_summary_sql(legs_sql: str) -> str:
    """DuckDB SQL of the airline-month report over leg rows given as SQL."""
    return f"""
SELECT segmentsAirlineName, year, month, {_REPORT_MEASURES_SQL}
FROM ({legs_sql}) GROUP BY segmentsAirlineName, year, month
"""


AIRLINE_MONTHLY_SUMMARY_SQL = airline_monthly_summary_sql(LEG_SUMMARY_SQL)

EQUIPMENT_SUMMARY_SQL = f"""
SELECT segmentsEquipmentDescription, {_REPORT_MEASURES_SQL}
FROM ({KNOWN_EQUIPMENT_SQL}) GROUP BY segmentsEquipmentDescription
"""

LABELLED_AIRLINE_MONTHLY_SUMMARY_SQL = f"""
SELECT *, replace(segmentsAirlineName, '||', '/') AS airlineLabel FROM ({AIRLINE_MONTHLY_SUMMARY_SQL})
"""

SEARCH_WEEKDAY_COUNTS_SQL = f"""
SELECT searchDayOfWeek, count(*) AS count FROM ({CURATED_QUOTES_SQL}) GROUP BY searchDayOfWeek
"""

FLIGHT_WEEKDAY_COUNTS_SQL = f"""
SELECT flightDayOfWeek, count(*) AS count FROM ({CURATED_QUOTES_SQL}) GROUP BY flightDayOfWeek
"""

RANKED_WEEKDAY_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'search' AS kind, searchDayOfWeek AS dayOfWeek, count(*) AS count
  FROM ({CURATED_QUOTES_SQL}) GROUP BY searchDayOfWeek
  UNION ALL
  SELECT 'flight', flightDayOfWeek, count(*) FROM ({CURATED_QUOTES_SQL}) GROUP BY flightDayOfWeek
)
SELECT kind, dayOfWeek,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dayOfWeek] AS weekdayName,
       count,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY count DESC, dayOfWeek ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

_LEG_ORDER_SQL = "count DESC, " + ", ".join(f"{k} ASC NULLS LAST" for k in LEG_KEYS)

TOP_LEGS_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_LEG_ORDER_SQL}) AS INTEGER) AS rank, *
FROM ({LEG_SUMMARY_SQL}) ORDER BY {_LEG_ORDER_SQL} LIMIT 20
"""

_AIRLINE_ORDER_SQL = (
    "count DESC, segmentsAirlineName ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST"
)

TOP_AIRLINE_MONTHS_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_AIRLINE_ORDER_SQL}) AS INTEGER) AS rank, *
FROM ({AIRLINE_MONTHLY_SUMMARY_SQL}) ORDER BY {_AIRLINE_ORDER_SQL} LIMIT 20
"""

_EQUIPMENT_ORDER_SQL = "count DESC, segmentsEquipmentDescription ASC NULLS LAST"

TOP_EQUIPMENT_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_EQUIPMENT_ORDER_SQL}) AS INTEGER) AS rank, *
FROM ({EQUIPMENT_SUMMARY_SQL}) ORDER BY {_EQUIPMENT_ORDER_SQL} LIMIT 20
"""

ROUTE_MONTHLY_SUMMARY_SQL = f"""
SELECT startingAirport, destinationAirport, year, month, count(*) AS quotes,
       avg(CAST(totalFare AS DOUBLE)) AS avgFare, min(CAST(totalFare AS DOUBLE)) AS minFare,
       max(CAST(totalFare AS DOUBLE)) AS maxFare, avg(totalTravelDistance) AS avgDistance
FROM ({CURATED_QUOTES_SQL}) GROUP BY startingAirport, destinationAirport, year, month
"""

BOOKING_CURVE_SQL = f"""
SELECT startingAirport, destinationAirport,
       CAST(CASE WHEN diffSearchFlightDate < 0 THEN -1 WHEN diffSearchFlightDate < 7 THEN 0
            WHEN diffSearchFlightDate < 14 THEN 7 WHEN diffSearchFlightDate < 21 THEN 14
            WHEN diffSearchFlightDate < 28 THEN 21 WHEN diffSearchFlightDate < 60 THEN 28
            WHEN diffSearchFlightDate >= 60 THEN 60 END AS INTEGER) AS leadBandStart,
       count(*) AS quotes, avg(CAST(totalFare AS DOUBLE)) AS avgFare,
       min(CAST(totalFare AS DOUBLE)) AS minFare, max(CAST(totalFare AS DOUBLE)) AS maxFare
FROM ({CURATED_QUOTES_SQL}) GROUP BY 1, 2, 3
"""

BOOKING_CURVE_QUARTILES_SQL = f"""
WITH c AS (
  SELECT startingAirport, destinationAirport,
         CAST(CASE WHEN diffSearchFlightDate < 0 THEN -1 WHEN diffSearchFlightDate < 7 THEN 0
              WHEN diffSearchFlightDate < 14 THEN 7 WHEN diffSearchFlightDate < 21 THEN 14
              WHEN diffSearchFlightDate < 28 THEN 21 WHEN diffSearchFlightDate < 60 THEN 28
              WHEN diffSearchFlightDate >= 60 THEN 60 END AS INTEGER) AS leadBandStart,
         CAST(totalFare AS DOUBLE) AS x
  FROM ({CURATED_QUOTES_SQL}) WHERE totalFare IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY startingAirport, destinationAirport, leadBandStart ORDER BY x) AS k,
         count(*) OVER (PARTITION BY startingAirport, destinationAirport, leadBandStart) AS n
  FROM c
)
SELECT startingAirport, destinationAirport, leadBandStart,
       max(CASE WHEN k = GREATEST(1, CAST(ceil(0.25 * n) AS BIGINT)) THEN x END) AS q1,
       max(CASE WHEN k = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT)) THEN x END) AS median,
       max(CASE WHEN k = GREATEST(1, CAST(ceil(0.75 * n) AS BIGINT)) THEN x END) AS q3
FROM r GROUP BY 1, 2, 3
"""
