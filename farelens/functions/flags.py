"""Boolean ticket flags as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonstop_flag(flag: Column) -> Column:
    """1 when the flag is true, 0 when it is false or null.

    A plain cast would keep the null; the report sums this column, so a
    missing flag counts as 'not non-stop'.
    """
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))
