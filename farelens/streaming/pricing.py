"""Fare requests priced as they arrive, with stored models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.modeling.forest import FareModel
from farelens.sources.paths import path_exists

REQUEST_SCHEMA = (
    "requestId bigint, requestTime timestamp_ntz, legId string, searchDate date, flightDate date, "
    "startingAirport string, destinationAirport string, totalTravelDistance int"
)


def price_requests(requests: DataFrame, models: Mapping[str, FareModel]) -> DataFrame:
    """`requestId` and a price column per model, null where the distance is missing.

    Airports that a model has not seen, null or differently spelled ones
    included, count as unknown. Works on tables and streams alike.
    """
    priced = requests.withColumn("diffSearchFlightDate", F.datediff("flightDate", "searchDate"))
    for column, model in models.items():
        priced = model.predict(priced, column)
    known = F.col("totalTravelDistance").isNotNull()
    return priced.select("requestId", *[F.when(known, F.col(column)).alias(column) for column in models])


def start_pricing(
    spark: SparkSession,
    source: str,
    root: str,
    models: Mapping[str, FareModel],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Price the request files in `source` as they land and append the prices below `root`.

    The checkpoint beside the prices keeps a restarted run from repeating or
    losing a request, also when it comes with a newer model.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        price_requests(reader.parquet(source), models)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/prices")
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def prices(spark: SparkSession, root: str, columns: tuple[str, ...]) -> DataFrame:
    """The prices written so far."""
    schema = ", ".join(["requestId bigint", *[f"{column} double" for column in columns]])
    if not path_exists(spark, f"{root}/prices"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/prices")
