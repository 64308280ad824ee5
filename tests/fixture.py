"""A hand-sized quote table with known results: ten invented rows in the 12
kept columns (made up for the tests; every fare is exact in float32)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelens.schema import KEPT_COLUMNS, RAW_SCHEMA


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


ROWS = [
    ("A", "2022-04-16", "2022-04-20", "ATL", "BOS", "PT2H30M", True, 100.0, 9, 950, "Delta", "Airbus A321"),
    ("A", "2022-04-17", "2022-04-20", "ATL", "BOS", "PT2H30M", True, 200.0, 4, 950, "Delta", "Airbus A321"),
    ("A", "2022-04-18", "2022-04-20", "ATL", "BOS", "PT2H30M", True, 300.0, 1, None, "Delta", "Airbus A321"),
    ("B", "2022-04-17", "2022-04-24", "ATL", "LAX", "PT5H", True, 400.0, 3, 1950, "Delta", "Airbus A321"),
    ("C", "2022-04-17", "2022-05-02", "BOS", "LAX", "PT8H15M", False, 250.0, 7, 2700, "United||United", "Boeing 737-800||Airbus A320"),
    ("C", "2022-04-19", "2022-05-02", "BOS", "LAX", "PT8H15M", False, 350.0, 5, 2700, "United||United", "||Airbus A320"),
    ("D", "2022-04-17", "2022-05-04", "LAX", "ATL", "P1DT2H5M", False, 2100.0, 3, None, "United||United", "||"),
    ("E", "2022-04-18", "2022-05-04", "LAX", "BOS", "PT11H0M", False, 450.0, 0, 2900, "Delta||United||Delta", "||||"),
    ("F", "2022-12-30", "2023-01-01", "BOS", "ATL", "PT45M", None, 150.0, 6, 950, "Delta", None),
    ("G", "2022-12-31", "2023-01-01", None, "ATL", None, True, None, 8, 950, "Delta", "Embraer 175"),
]


def kept_quotes(spark: SparkSession) -> DataFrame:
    """The ten rows in the 12 kept columns and their raw types."""
    schema = ", ".join(f"{c} {RAW_SCHEMA[c].dataType.simpleString()}" for c in KEPT_COLUMNS)
    rows = [(r[0], _d(r[1]), _d(r[2]), *r[3:]) for r in ROWS]
    return spark.createDataFrame(rows, schema)


def raw_quotes(spark: SparkSession) -> DataFrame:
    """The ten rows padded to the 27 raw columns with typed nulls."""
    from pyspark.sql import functions as F

    kept = kept_quotes(spark)
    return kept.select(
        *[
            F.col(f.name) if f.name in KEPT_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )
