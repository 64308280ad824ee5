"""New lowest fares per leg, found batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWS_SCHEMA = "eventId bigint, arrivalTime timestamp_ntz, legId string, searchDate date, totalFare float, previousLowest float"


def new_lows(events: DataFrame, known: DataFrame) -> DataFrame:
    """The events that were cheaper than all earlier ones of their leg, and the first of each leg.

    `previousLowest` is the lowest fare of the leg with an earlier arrival,
    null for its first events; events that arrive at the same moment don't
    count for each other. `events` has each event once; `known` holds what
    earlier batches returned, which is all that their events can contribute.

    The lowest fare of each day comes first, then the events of one day are
    compared among each other, so that a leg's events are spread over tasks
    by day even if it holds a large share of all rows.
    """
    columns = ["eventId", "arrivalTime", "legId", "searchDate", "totalFare"]
    fresh = events.where(F.col("totalFare").isNotNull()).select(*columns, F.lit(True).alias("fresh"))
    legs = fresh.select("legId").distinct()
    rows = fresh.union(known.join(legs, "legId", "left_semi").select(*columns, F.lit(False)))
    moment = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', arrivalTime)")
    rows = rows.withColumn("day", F.to_date("arrivalTime")).withColumn("moment", moment)
    earlier_days = Window.partitionBy("legId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("legId", "day").agg(F.min("totalFare").alias("lowest"))
    days = days.select("legId", "day", F.min("lowest").over(earlier_days).alias("before"))
    same_day = Window.partitionBy("legId", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    lowest = F.least("before", F.min("totalFare").over(same_day))
    lows = rows.join(days, ["legId", "day"]).withColumn("previousLowest", lowest)
    found = lows.where(F.col("fresh") & (F.col("previousLowest").isNull() | (F.col("totalFare") < F.col("previousLowest"))))
    return found.select(*columns, "previousLowest")
