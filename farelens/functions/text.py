"""Per-segment text columns (values joined by '||')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.schema import SEP


def segment_label(text: Column) -> Column:
    """Readable segment list: every '||' becomes '/', left to right without overlap."""
    return F.replace(text, F.lit(SEP), F.lit("/"))


def is_known_equipment(text: Column) -> Column:
    """True unless the equipment text is null or exactly '||' (two unnamed segments)."""
    return text.isNotNull() & (text != F.lit(SEP))
