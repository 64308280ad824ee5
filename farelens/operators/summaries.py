"""Leg summary and the reports built on it.

The leg summary collapses quotes on six keys. Reports re-aggregate leg rows,
so each leg weighs once: the report fare is a mean of leg means, not total
fare over quote count.

Every grouping here is a hash aggregate with a map-side partial step, so a
hot key (one leg can hold a large share of all quotes) is reduced to one row
per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.curation import known_equipment
from farelens.schema import LEG_KEYS

# Fares are float32; summing their decimal text form is exact and does not
# depend on row order or partitioning, unlike a floating-point sum.
FARE_DECIMAL = "decimal(30,6)"
# Type of a sum of exact fares (Spark widens a decimal sum by 10 digits).
FARE_SUM_DECIMAL = "decimal(38,6)"

# Measures of the mergeable leg table, in output order, with how two partial
# rows of one key combine.
LEG_STATE_MERGE = {
    "fareSum": F.sum,
    "fareCount": F.sum,
    "count": F.sum,
    "SeatsRemaining": F.max,
    "totalNonStop": F.sum,
    "totalTravelDistance": F.max,
    "duration": F.max,
}

LEG_SUMMARY_COLUMNS = LEG_KEYS + [
    "avgTotalFare",
    "sumTotalFare",
    "count",
    "SeatsRemaining",
    "totalNonStop",
    "totalTravelDistance",
    "duration",
]

REPORT_MEASURES = [
    "avgTotalFare",
    "sumTotalFare",
    "count",
    "avgSeatsRemaining",
    "avgTotalTravelDistance",
    "TotalTravelDistance",
    "avgTravelDuration",
    "totalTravelDuration",
]


def exact_fare(fare: Column) -> Column:
    """A float fare as an exact decimal of its shortest text form (302.06f is
    302.06, not 302.0599975...); non-finite fares become null."""
    return fare.cast("string").try_cast(FARE_DECIMAL)


def leg_state(curated: DataFrame, *more_keys: str) -> DataFrame:
    """Mergeable per-leg measures: exact fare sum and fare count instead of
    the mean, so two partial tables combine by sum and max."""
    fare = exact_fare(F.col("totalFare"))
    return curated.groupBy(*more_keys, *LEG_KEYS).agg(
        F.sum(fare).alias("fareSum"),
        F.count(fare).alias("fareCount"),
        F.count(F.lit(1)).alias("count"),
        F.max("seatsRemaining").alias("SeatsRemaining"),
        F.sum("isNonStopInt").cast("bigint").alias("totalNonStop"),
        F.max("totalTravelDistance").alias("totalTravelDistance"),
        F.max("duration").alias("duration"),
    )


def merge_leg_states(states: DataFrame) -> DataFrame:
    """Combine partial leg tables (a union of leg_state outputs) key by key."""
    return states.groupBy(*LEG_KEYS).agg(
        *[fn(name).alias(name) for name, fn in LEG_STATE_MERGE.items()]
    ).select(
        *LEG_KEYS,
        F.col("fareSum").cast(FARE_SUM_DECIMAL).alias("fareSum"),
        F.col("fareCount").cast("bigint").alias("fareCount"),
        F.col("count").cast("bigint").alias("count"),
        "SeatsRemaining",
        F.col("totalNonStop").cast("bigint").alias("totalNonStop"),
        "totalTravelDistance",
        "duration",
    )


def finish_legs(state: DataFrame) -> DataFrame:
    """Leg-summary columns from the mergeable measures."""
    fare_sum = F.col("fareSum").cast("double")
    return state.select(
        *LEG_KEYS,
        F.when(F.col("fareCount") > 0, fare_sum / F.col("fareCount")).alias("avgTotalFare"),
        fare_sum.alias("sumTotalFare"),
        F.col("count").cast("bigint").alias("count"),
        "SeatsRemaining",
        F.col("totalNonStop").cast("bigint").alias("totalNonStop"),
        "totalTravelDistance",
        "duration",
    )


def leg_summary(curated: DataFrame) -> DataFrame:
    """One row per (leg, equipment text, airline text, origin, year, month).

    Texts compare exactly and nulls form their own groups, so a leg whose
    equipment text changes between searches yields several rows.
    """
    return finish_legs(leg_state(curated))


def _report_measures() -> list[Column]:
    return [
        F.avg("avgTotalFare").alias("avgTotalFare"),
        F.sum("sumTotalFare").alias("sumTotalFare"),
        F.sum("count").cast("bigint").alias("count"),
        F.avg("SeatsRemaining").alias("avgSeatsRemaining"),
        F.avg("totalTravelDistance").alias("avgTotalTravelDistance"),
        F.sum("totalTravelDistance").cast("bigint").alias("TotalTravelDistance"),
        F.avg("duration").alias("avgTravelDuration"),
        F.sum("duration").cast("bigint").alias("totalTravelDuration"),
    ]


def regroup_legs(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate leg rows by `keys` with the eight report measures."""
    return legs.groupBy(*keys).agg(*_report_measures())


def airline_monthly_summary(legs: DataFrame) -> DataFrame:
    """Leg rows by airline text, flight year and month (all rows, no filter)."""
    return regroup_legs(legs, ["segmentsAirlineName", "year", "month"])


def equipment_summary(legs: DataFrame) -> DataFrame:
    """Leg rows with known equipment, by equipment text across all months."""
    return regroup_legs(known_equipment(legs), ["segmentsEquipmentDescription"])


def weekday_counts(curated: DataFrame, day_column: str) -> DataFrame:
    """Quotes per weekday number of `day_column` (null is its own row)."""
    return curated.groupBy(day_column).agg(F.count(F.lit(1)).alias("count"))
