"""Forecast of falling fares: will a leg be cheaper within a week?

A case is a leg on a day it was quoted. Its inputs come from that day and
earlier ones only; the days after it decide nothing but the label.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 7
#: Stands for what a leg's first quoted day cannot know.
UNKNOWN = -1.0
INPUTS = (
    "fare", "leadDays", "seats", "distance", "nonStop", "weekday",
    "daysQuoted", "daysSinceLast", "toLast", "toLowest", "toHighest", "toMean",
)


def leg_days(quotes: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Cases from raw quotes: `legId`, `searchDate`, `fare` (the day's lowest),
    the model's inputs, and `willDrop`.

    Days without another quoted day of the leg within `horizon` days are no
    cases, as nobody can tell whether the fare fell. Quotes are reduced to one
    row per leg and day first, so a leg's window holds days, not quotes.
    """
    days = quotes.where(F.col("totalFare").isNotNull()).groupBy("legId", "searchDate").agg(
        F.min("totalFare").alias("fare"),
        F.min(F.datediff("flightDate", "searchDate")).alias("leadDays"),
        F.min("seatsRemaining").alias("seats"),
        F.max("totalTravelDistance").alias("distance"),
        F.max(F.col("isNonStop").cast("int")).alias("nonStop"),
    )
    days = days.withColumn("day", F.unix_date("searchDate"))
    by_day = Window.partitionBy("legId").orderBy("day")
    past, ahead = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(1, horizon)
    fare = F.col("fare").cast("double")
    ratio = lambda other: fare / F.nullif(other.cast("double"), F.lit(0.0))
    known = days.select(
        "*",
        F.min("fare").over(ahead).alias("lowestAhead"),
        F.dayofweek("searchDate").alias("weekday"),
        F.count(F.lit(1)).over(past).alias("daysQuoted"),
        (F.col("day") - F.lag("day").over(by_day)).alias("daysSinceLast"),
        ratio(F.lag("fare").over(by_day)).alias("toLast"),
        ratio(F.min("fare").over(past)).alias("toLowest"),
        ratio(F.max("fare").over(past)).alias("toHighest"),
        ratio(F.avg("fare").over(past)).alias("toMean"),
    )
    cases = known.where(F.col("lowestAhead").isNotNull())
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN)).alias(f"in_{c}") for c in INPUTS]
    return cases.select("legId", "searchDate", "fare", (F.col("lowestAhead") < F.col("fare")).alias("willDrop"), *inputs)


def fit_drop_model(train: DataFrame, seed: int, num_trees: int = 60, depth: int = 7) -> PipelineModel:
    """A forest that gives each case the probability of `willDrop`."""
    assembler = VectorAssembler(inputCols=[f"in_{c}" for c in INPUTS], outputCol="inputs")
    labelled = train.withColumn("label", F.col("willDrop").cast("double"))
    forest = RandomForestClassifier(
        featuresCol="inputs", labelCol="label", probabilityCol="chances", numTrees=num_trees, maxDepth=depth, minInstancesPerNode=10, seed=seed
    ).fit(assembler.transform(labelled))
    return PipelineModel([assembler, forest])


def forecast(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """`legId`, `searchDate`, `fare`, `willDrop` and its forecast `probability`."""
    scored = model.transform(cases)
    return scored.select("legId", "searchDate", "fare", "willDrop", vector_to_array("chances")[1].alias("probability"))
