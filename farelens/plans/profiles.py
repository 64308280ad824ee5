"""Fare profile queries: missing fares, range, quartiles, fences, outliers,
correlations, and the same profile over another numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import curation, profiling, ranking
from farelens.operators.group_quantiles import grouped_fences
from farelens.operators.parallel import broadcast_if_small
from farelens.operators.quantiles import approx_quantiles
from farelens.plans.inputs import CURATED_QUOTES_SQL, curated_quotes, itineraries
from farelens.sources.tables import read_table

FARE = "totalFare"

# Rank error of the quick, coarse quartile sketch.
QUICK_RANK_ERROR = 0.1


def null_fare_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of quotes without a fare."""
    return itineraries(spark, folder).agg(F.count_if(F.col(FARE).isNull()).alias("nullFares"))


def fare_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest fare."""
    return itineraries(spark, folder).agg(F.min(FARE).alias("minFare"), F.max(FARE).alias("maxFare"))


def _fare_fences(spark: SparkSession, folder: str) -> profiling.Fences:
    return profiling.iqr_fences(itineraries(spark, folder).select(FARE), FARE)


def fare_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact first and third fare quartiles (observed fares)."""
    raw = itineraries(spark, folder)
    return profiling.fences_frame(raw, _fare_fences(spark, folder)).select("q1", "q3")


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, IQR and 1.5 x IQR fences of the fare."""
    return profiling.fences_frame(itineraries(spark, folder), _fare_fences(spark, folder))


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes with a fare strictly outside the exact fences, in the fare
    projection columns."""
    fences = _fare_fences(spark, folder)
    return curation.fare_projection(profiling.outliers(curated_quotes(spark, folder), FARE, fences))


def outlier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of quotes with a fare strictly outside the exact fences."""
    fences = _fare_fences(spark, folder)
    return profiling.outlier_count(itineraries(spark, folder), FARE, fences)


def cheapest_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 fare outliers with the lowest fares."""
    out = fare_outliers(spark, folder)
    order = ranking.sort_keys(None, ["diffSearchFlightDate", "totalTravelDistance"], asc_first=FARE)
    return ranking.top_k(out, order, 20)


def highest_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 quotes with the highest fares."""
    quotes = curation.fare_projection(curated_quotes(spark, folder)).where(F.col(FARE).isNotNull())
    order = ranking.sort_keys(FARE, ["diffSearchFlightDate", "totalTravelDistance"])
    return ranking.top_k(quotes, order, 20)


_PROFILE_NAMES = {"rows": "rows", "nulls": "nullFares", "min": "minFare", "max": "maxFare"}


def fare_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing fares, range, exact quartiles, fences and outlier count."""
    return profiling.profile(itineraries(spark, folder).select(FARE), FARE, _PROFILE_NAMES)


def events_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fare profile applied to the value of shared events."""
    names = {"rows": "rows", "nulls": "nullValues", "min": "minValue", "max": "maxValue"}
    return profiling.profile(read_table(spark, folder, "events").select("value"), "value", names)


def fare_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of fare with booking lead days and with distance."""
    return profiling.correlations(
        curated_quotes(spark, folder),
        FARE,
        ["diffSearchFlightDate", "totalTravelDistance"],
        ["corrLeadDays", "corrDistance"],
    )


def fare_drift_by_search_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per search day: quotes with a fare, how many lie outside the exact
    fences of all quotes, and that share, to watch for price shifts."""
    raw = itineraries(spark, folder)
    fences = _fare_fences(spark, folder)
    priced = raw.where(F.col(FARE).isNotNull())
    daily = priced.groupBy("searchDate").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(profiling.outside_fences(FARE, fences)).alias("outliers")
    )
    return daily.withColumn("outlierShare", F.col("outliers") / F.col("quotes"))


def fare_drift_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and search week (Monday start): quotes with a fare, those
    outside the route's own exact 1.5 x IQR fences, and their share."""
    routes = ["startingAirport", "destinationAirport"]
    priced = itineraries(spark, folder).where(F.col(FARE).isNotNull())
    fences = grouped_fences(priced, routes, FARE)
    q, f = priced.alias("q"), broadcast_if_small(fences, 200_000).alias("f")
    on = F.lit(True)
    for c in routes:
        on = on & q[c].eqNullSafe(f[c])
    fare = F.col(f"q.{FARE}").cast("double")
    outside = (fare < F.col("f.lowerFence")) | (fare > F.col("f.upperFence"))
    joined = q.join(f, on).select(
        *[F.col(f"q.{c}").alias(c) for c in routes],
        F.date_trunc("week", F.col("q.searchDate")).cast("date").alias("searchWeek"),
        outside.alias("outside"),
    )
    weekly = joined.groupBy(*routes, "searchWeek").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(F.col("outside")).alias("outliers")
    )
    return weekly.withColumn("outlierShare", F.col("outliers") / F.col("quotes"))


def fare_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quick quartiles from a sketch at rank error 0.1, with their fences."""
    raw = itineraries(spark, folder).select(FARE)
    fences = profiling.iqr_fences(raw, FARE, relative_error=QUICK_RANK_ERROR)
    return profiling.fences_frame(raw, fences)


def approx_outlier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers against fences from rank-error-0.1 quartiles."""
    raw = itineraries(spark, folder).select(FARE)
    q1, q3 = approx_quantiles(raw, FARE, profiling.QUARTILES, QUICK_RANK_ERROR)
    fences = profiling.Fences(q1, q3)
    return raw.agg(
        F.lit(fences.lower).cast("double").alias("lowerFence"),
        F.lit(fences.upper).cast("double").alias("upperFence"),
        F.count_if(profiling.outside_fences(FARE, fences)).alias("outliers"),
    )


# --- The same results in DuckDB SQL ---------------------------------------


def _quartiles_sql(table: str, column: str) -> str:
    # ceil(p * n)-th smallest value, as a window over the sorted values.
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM {table} WHERE {column} IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS k FROM v),
q AS (
  SELECT (SELECT x FROM r WHERE k = GREATEST(1, CAST(ceil(0.25 * n) AS BIGINT))) AS q1,
         (SELECT x FROM r WHERE k = GREATEST(1, CAST(ceil(0.75 * n) AS BIGINT))) AS q3
  FROM n
)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lowerFence, q3 + 1.5 * (q3 - q1) AS upperFence FROM q
"""


FARE_FENCES_SQL = _quartiles_sql("itineraries", "totalFare")

IQR_FENCES_SQL = FARE_FENCES_SQL

FARE_QUARTILES_SQL = f"SELECT q1, q3 FROM ({FARE_FENCES_SQL})"

NULL_FARE_COUNT_SQL = "SELECT count(*) FILTER (WHERE totalFare IS NULL) AS nullFares FROM itineraries"

FARE_RANGE_SQL = "SELECT min(totalFare) AS minFare, max(totalFare) AS maxFare FROM itineraries"

FARE_OUTLIERS_SQL = f"""
SELECT totalFare, diffSearchFlightDate, totalTravelDistance
FROM ({CURATED_QUOTES_SQL}) c, ({FARE_FENCES_SQL}) f
WHERE CAST(totalFare AS DOUBLE) < f.lowerFence OR CAST(totalFare AS DOUBLE) > f.upperFence
"""

OUTLIER_COUNT_SQL = f"SELECT count(*) AS outliers FROM ({FARE_OUTLIERS_SQL})"

CHEAPEST_OUTLIERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY totalFare, diffSearchFlightDate NULLS LAST, totalTravelDistance NULLS LAST) AS INTEGER) AS rank, *
FROM ({FARE_OUTLIERS_SQL})
ORDER BY rank LIMIT 20
"""

HIGHEST_FARES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY totalFare DESC, diffSearchFlightDate NULLS LAST, totalTravelDistance NULLS LAST) AS INTEGER) AS rank,
       totalFare, diffSearchFlightDate, totalTravelDistance
FROM ({CURATED_QUOTES_SQL}) WHERE totalFare IS NOT NULL
ORDER BY rank LIMIT 20
"""


def _profile_sql(table: str, column: str, nulls: str, lo: str, hi: str) -> str:
    return f"""
WITH f AS ({_quartiles_sql(table, column)})
SELECT count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS {nulls},
       min(CAST({column} AS DOUBLE)) AS {lo}, max(CAST({column} AS DOUBLE)) AS {hi},
       any_value(f.q1) AS q1, any_value(f.q3) AS q3, any_value(f.iqr) AS iqr,
       any_value(f.lowerFence) AS lowerFence, any_value(f.upperFence) AS upperFence,
       count(*) FILTER (WHERE CAST({column} AS DOUBLE) < f.lowerFence OR CAST({column} AS DOUBLE) > f.upperFence) AS outliers
FROM {table}, f
"""


FARE_PROFILE_SQL = _profile_sql("itineraries", "totalFare", "nullFares", "minFare", "maxFare")

EVENTS_VALUE_PROFILE_SQL = _profile_sql("events", "value", "nullValues", "minValue", "maxValue")

FARE_CORRELATIONS_SQL = f"""
SELECT CASE WHEN stddev_samp(CASE WHEN diffSearchFlightDate IS NOT NULL THEN totalFare END) * stddev_samp(CASE WHEN totalFare IS NOT NULL THEN diffSearchFlightDate END) > 0
            THEN corr(totalFare, diffSearchFlightDate) END AS corrLeadDays,
       CASE WHEN stddev_samp(CASE WHEN totalTravelDistance IS NOT NULL THEN totalFare END) * stddev_samp(CASE WHEN totalFare IS NOT NULL THEN totalTravelDistance END) > 0
            THEN corr(totalFare, totalTravelDistance) END AS corrDistance
FROM ({CURATED_QUOTES_SQL})
"""

FARE_DRIFT_BY_SEARCH_DAY_SQL = f"""
SELECT searchDate, count(*) AS quotes,
       count(*) FILTER (WHERE CAST(totalFare AS DOUBLE) < f.lowerFence OR CAST(totalFare AS DOUBLE) > f.upperFence) AS outliers,
       count(*) FILTER (WHERE CAST(totalFare AS DOUBLE) < f.lowerFence OR CAST(totalFare AS DOUBLE) > f.upperFence) / count(*) AS outlierShare
FROM itineraries, ({FARE_FENCES_SQL}) f
WHERE totalFare IS NOT NULL
GROUP BY searchDate
"""

FARE_DRIFT_BY_ROUTE_SQL = """
WITH p AS (SELECT startingAirport, destinationAirport, searchDate, CAST(totalFare AS DOUBLE) AS x FROM itineraries WHERE totalFare IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY startingAirport, destinationAirport ORDER BY x) AS k,
         count(*) OVER (PARTITION BY startingAirport, destinationAirport) AS n
  FROM p
),
q AS (
  SELECT startingAirport, destinationAirport,
         max(CASE WHEN k = GREATEST(1, CAST(ceil(0.25 * n) AS BIGINT)) THEN x END) AS q1,
         max(CASE WHEN k = GREATEST(1, CAST(ceil(0.75 * n) AS BIGINT)) THEN x END) AS q3
  FROM r GROUP BY 1, 2
),
f AS (SELECT startingAirport, destinationAirport, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT p.startingAirport, p.destinationAirport, CAST(date_trunc('week', p.searchDate) AS DATE) AS searchWeek,
       count(*) AS quotes, count(*) FILTER (WHERE p.x < f.lo OR p.x > f.hi) AS outliers,
       count(*) FILTER (WHERE p.x < f.lo OR p.x > f.hi) / count(*) AS outlierShare
FROM p JOIN f ON p.startingAirport IS NOT DISTINCT FROM f.startingAirport
             AND p.destinationAirport IS NOT DISTINCT FROM f.destinationAirport
GROUP BY 1, 2, 3
"""
