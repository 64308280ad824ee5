"""Column functions: each takes Columns and returns a Column, JVM-side."""

from farelens.functions.dates import (
    booking_lead_days,
    day_of_week,
    flight_month,
    flight_year,
    weekday_name,
)
from farelens.functions.durations import duration_minutes, duration_minutes_iso
from farelens.functions.flags import nonstop_flag
from farelens.functions.text import is_known_equipment, segment_label

__all__ = [
    "booking_lead_days",
    "day_of_week",
    "duration_minutes",
    "duration_minutes_iso",
    "flight_month",
    "flight_year",
    "is_known_equipment",
    "nonstop_flag",
    "segment_label",
    "weekday_name",
]
