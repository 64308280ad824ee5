"""From raw quotes to curated quotes, and the row filters over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import (
    booking_lead_days,
    day_of_week,
    duration_minutes,
    flight_month,
    flight_year,
    is_known_equipment,
    nonstop_flag,
)
from farelens.schema import KEPT_COLUMNS


def drop_unused_columns(raw: DataFrame) -> DataFrame:
    """Keep the 12 raw columns the analysis uses, in their fixed order."""
    return raw.select(*KEPT_COLUMNS)


def derived_columns(df: DataFrame) -> dict[str, Column]:
    """The seven derived quote columns as expressions over the kept columns."""
    return {
        "flightDayOfWeek": day_of_week(df["flightDate"]),
        "searchDayOfWeek": day_of_week(df["searchDate"]),
        "year": flight_year(df["flightDate"]),
        "month": flight_month(df["flightDate"]),
        "isNonStopInt": nonstop_flag(df["isNonStop"]),
        "duration": duration_minutes(df["travelDuration"]),
        "diffSearchFlightDate": booking_lead_days(df["flightDate"], df["searchDate"]),
    }


def enrich_quotes(kept: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Append the derived columns to the kept columns.

    One projection, so Catalyst prunes any derived column a later step does
    not read. `extra` names further input columns to carry in front (such as
    an event id).
    """
    derived = derived_columns(kept)
    return kept.select(
        *extra, *KEPT_COLUMNS, *[expr.alias(name) for name, expr in derived.items()]
    )


def curate(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw quotes (27 columns or at least the 12 kept) to curated quotes."""
    return enrich_quotes(raw.select(*extra, *KEPT_COLUMNS), extra)


def fare_projection(curated: DataFrame) -> DataFrame:
    """Fare, booking lead days and distance; repeated rows stay."""
    return curated.select("totalFare", "diffSearchFlightDate", "totalTravelDistance")


def missing_fares(curated: DataFrame, fare: str = "totalFare") -> DataFrame:
    """Rows whose fare is null (NaN is a value, not a missing fare)."""
    return curated.where(F.col(fare).isNull())


# Columns a quote needs to enter the fare model; the fare is not among them.
COMPLETE_CASE_COLUMNS = (
    "startingAirport",
    "destinationAirport",
    "diffSearchFlightDate",
    "totalTravelDistance",
)


def complete_cases(curated: DataFrame, columns: Sequence[str] = COMPLETE_CASE_COLUMNS) -> DataFrame:
    """Rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return curated.where(cond)


def eligible_rows(curated: DataFrame) -> DataFrame:
    """Complete cases that also carry a fare: the rows a fare model learns from."""
    return complete_cases(curated, (*COMPLETE_CASE_COLUMNS, "totalFare"))


def known_equipment(legs: DataFrame) -> DataFrame:
    """Leg-summary rows whose equipment text is neither null nor exactly '||'."""
    return legs.where(is_known_equipment(F.col("segmentsEquipmentDescription")))

