"""Travel duration text (ISO-8601 style, e.g. 'PT2H30M') to minutes.

Both rules run as native regular expressions, so no Python leaves the JVM.
`\\A` and `\\z` anchor the whole text: `$` would also accept a trailing
line feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict form: 'PT', hours, 'H', minutes, 'M', each number 1 to 6 digits.
STRICT_DURATION_PATTERN = r"\APT(\d{1,6})H(\d{1,6})M\z"

# ISO day-hour-minute form: 'P', optional days, optional 'T' with optional
# hours and minutes, each number 1 to 6 digits.
ISO_DURATION_PATTERN = r"\AP(?:(\d{1,6})D)?(?:T(?:(\d{1,6})H)?(?:(\d{1,6})M)?)?\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    # regexp_extract yields '' when the text or the group does not match.
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def duration_minutes(text: Column) -> Column:
    """Minutes of an exact 'PT<h>H<m>M' text; any other text, or null, gives 0."""
    hours = _group(text, STRICT_DURATION_PATTERN, 1)
    minutes = _group(text, STRICT_DURATION_PATTERN, 2)
    return F.coalesce(hours * 60 + minutes, F.lit(0))


def duration_minutes_iso(text: Column) -> Column:
    """Minutes of an ISO 'P[nD][T[nH][nM]]' text; null when it does not parse
    or carries no number at all."""
    days = _group(text, ISO_DURATION_PATTERN, 1)
    hours = _group(text, ISO_DURATION_PATTERN, 2)
    minutes = _group(text, ISO_DURATION_PATTERN, 3)
    has_number = days.isNotNull() | hours.isNotNull() | minutes.isNotNull()
    total = (
        F.coalesce(days, F.lit(0)) * 1440
        + F.coalesce(hours, F.lit(0)) * 60
        + F.coalesce(minutes, F.lit(0))
    )
    return F.when(text.rlike(ISO_DURATION_PATTERN) & has_number, total)
