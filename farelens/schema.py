"""Column names and schemas of the quote tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Separator between per-segment values inside one text column.
SEP = "||"

# The fixed 27-column raw quote schema, in file order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("legId", T.StringType()),
        T.StructField("searchDate", T.DateType()),
        T.StructField("flightDate", T.DateType()),
        T.StructField("startingAirport", T.StringType()),
        T.StructField("destinationAirport", T.StringType()),
        T.StructField("fareBasisCode", T.StringType()),
        T.StructField("travelDuration", T.StringType()),
        T.StructField("elapsedDays", T.IntegerType()),
        T.StructField("isBasicEconomy", T.BooleanType()),
        T.StructField("isRefundable", T.BooleanType()),
        T.StructField("isNonStop", T.BooleanType()),
        T.StructField("baseFare", T.FloatType()),
        T.StructField("totalFare", T.FloatType()),
        T.StructField("seatsRemaining", T.IntegerType()),
        T.StructField("totalTravelDistance", T.IntegerType()),
        T.StructField("segmentsDepartureTimeEpochSeconds", T.LongType()),
        T.StructField("segmentsDepartureTimeRaw", T.DateType()),
        T.StructField("segmentsArrivalTimeEpochSeconds", T.LongType()),
        T.StructField("segmentsArrivalTimeRaw", T.DateType()),
        T.StructField("segmentsArrivalAirportCode", T.StringType()),
        T.StructField("segmentsDepartureAirportCode", T.StringType()),
        T.StructField("segmentsAirlineName", T.StringType()),
        T.StructField("segmentsAirlineCode", T.StringType()),
        T.StructField("segmentsEquipmentDescription", T.StringType()),
        T.StructField("segmentsDurationInSeconds", T.LongType()),
        T.StructField("segmentsDistance", T.IntegerType()),
        T.StructField("segmentsCabinCode", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Per-segment columns the fixed schema declares as one number or date.
SEGMENT_SCALAR_COLUMNS = [
    "segmentsDepartureTimeEpochSeconds",
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeEpochSeconds",
    "segmentsArrivalTimeRaw",
    "segmentsDurationInSeconds",
    "segmentsDistance",
]

# The 12 raw columns the analysis keeps, in output order.
KEPT_COLUMNS = [
    "legId",
    "searchDate",
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "travelDuration",
    "isNonStop",
    "totalFare",
    "seatsRemaining",
    "totalTravelDistance",
    "segmentsAirlineName",
    "segmentsEquipmentDescription",
]

DROPPED_COLUMNS = [c for c in RAW_COLUMNS if c not in KEPT_COLUMNS]

# The seven derived columns, in output order.
DERIVED_COLUMNS = [
    "flightDayOfWeek",
    "searchDayOfWeek",
    "year",
    "month",
    "isNonStopInt",
    "duration",
    "diffSearchFlightDate",
]

CURATED_COLUMNS = KEPT_COLUMNS + DERIVED_COLUMNS

# Column order of curated quotes read back from the partitioned store:
# the partition columns move to the end.
PARTITION_COLUMNS = ["year", "month"]
STORED_COLUMNS = [c for c in CURATED_COLUMNS if c not in PARTITION_COLUMNS] + PARTITION_COLUMNS

# Grouping keys of the leg summary.
LEG_KEYS = [
    "legId",
    "segmentsEquipmentDescription",
    "segmentsAirlineName",
    "startingAirport",
    "year",
    "month",
]

# The 12 quote columns carried by quote events and their curated form.
EVENT_COLUMNS = ["eventId", "arrivalTime"] + KEPT_COLUMNS
