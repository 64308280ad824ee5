"""Calendar columns derived from search and flight dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(day: Column) -> Column:
    """Weekday number, 1 for Sunday through 7 for Saturday; null stays null."""
    return F.dayofweek(day)


def flight_year(day: Column) -> Column:
    """Calendar year of a date."""
    return F.year(day)


def flight_month(day: Column) -> Column:
    """Calendar month of a date, 1 to 12."""
    return F.month(day)


def booking_lead_days(flight_date: Column, search_date: Column) -> Column:
    """Days from search to flight, negative when the quote was seen after the flight."""
    return F.datediff(flight_date, search_date)


def weekday_name(day: Column) -> Column:
    """Full English weekday name, 'Sunday' to 'Saturday'."""
    return F.date_format(day, "EEEE")


def weekday_name_of_number(day_number: Column) -> Column:
    """Full English name of a weekday number, 1 = Sunday ... 7 = Saturday."""
    # Weekday names in the order of day numbers 1 to 7.
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    lookup = F.lit(None).cast("string")
    for number in range(7, 0, -1):
        lookup = F.when(day_number == number, F.lit(names[number - 1])).otherwise(lookup)
    return lookup
