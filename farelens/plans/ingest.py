"""Ingest and data-quality queries over raw quotes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import duration_minutes, is_known_equipment
from farelens.operators.curation import curate
from farelens.operators.profiling import repeated_rows
from farelens.plans.inputs import CURATED_QUOTES_SQL, itineraries
from farelens.schema import CURATED_COLUMNS, RAW_COLUMNS, STORED_COLUMNS
from farelens.session import state_path
from farelens.sources import quote_files
from farelens.sources.tables import table_path


def ingest_quotes(spark: SparkSession, raw: DataFrame, path: str) -> int:
    """Conform raw quotes, curate them and write them to the new partitioned
    table `path`; returns the number of input rows, counted during the write."""
    counted, observation = quote_files.observe_rows(quote_files.conform_schema(raw))
    quote_files.write_curated(curate(counted), path)
    return int(observation.get["rows"])


def _output(spark: SparkSession, job: str, folder: str) -> str:
    """A new folder for each run, so that it holds exactly what this run writes."""
    return f"{state_path(spark, job, table_path(folder, 'itineraries'))}/{uuid.uuid4().hex}"


def ingest_quotes_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job: raw quotes to curated quotes stored by flight year and
    month, read back in curated column order."""
    path = _output(spark, "ingest_quotes_to_parquet", folder)
    ingest_quotes(spark, itineraries(spark, folder), path)
    return quote_files.read_curated(spark, path).select(*CURATED_COLUMNS)


def parquet_partitioned_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Curated quotes written partitioned and read back, with
    year and month last."""
    path = _output(spark, "parquet_partitioned_roundtrip", folder)
    quote_files.write_curated(curate(itineraries(spark, folder)), path)
    return quote_files.read_curated(spark, path)


def schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes checked and returned in the fixed 27-column schema."""
    return quote_files.conform_schema(itineraries(spark, folder))


def quote_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts over raw quotes: rows, nulls per column, repeated
    rows and rule breaches, one row per check."""
    raw = itineraries(spark, folder)
    checks = [("rows", F.count(F.lit(1)))]
    checks += [(f"null_{c}", F.count_if(F.col(c).isNull())) for c in RAW_COLUMNS]
    checks += [
        ("search_after_flight", F.count_if(F.col("searchDate") > F.col("flightDate"))),
        ("duration_unparsed", F.count_if(duration_minutes(F.col("travelDuration")) == 0)),
        ("equipment_unknown", F.count_if(~is_known_equipment(F.col("segmentsEquipmentDescription")))),
        ("fare_not_positive", F.count_if(F.col("totalFare") <= 0)),
    ]
    counts = raw.agg(*[expr.alias(name) for name, expr in checks])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("rows")) for name, _ in checks])
        ).alias("c")
    ).select("c.check", "c.rows")
    repeated = repeated_rows(raw.select(*RAW_COLUMNS)).select(F.lit("repeated_rows").alias("check"), "rows")
    return stacked.unionByName(repeated)


_NULL_CHECKS_SQL = ",\n".join(
    f"SELECT 'null_{c}' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) AS rows FROM itineraries" for c in RAW_COLUMNS
).replace(",\nSELECT", "\nUNION ALL SELECT")

QUOTE_VALIDATION_REPORT_SQL = f"""
SELECT 'rows' AS "check", count(*) AS rows FROM itineraries
UNION ALL {_NULL_CHECKS_SQL}
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM itineraries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM itineraries))
UNION ALL SELECT 'search_after_flight', count(*) FILTER (WHERE searchDate > flightDate) FROM itineraries
UNION ALL SELECT 'duration_unparsed', count(*) FILTER (WHERE duration = 0) FROM ({CURATED_QUOTES_SQL})
UNION ALL SELECT 'equipment_unknown', count(*) FILTER (WHERE segmentsEquipmentDescription IS NULL OR segmentsEquipmentDescription = '||') FROM itineraries
UNION ALL SELECT 'fare_not_positive', count(*) FILTER (WHERE totalFare <= 0) FROM itineraries
"""


def parquet_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated quotes partitioned by year and month and report what the folder holds: rows per partition."""
    path = _output(spark, "parquet_partitioned_write", folder)
    quote_files.write_curated(curate(itineraries(spark, folder)), path)
    stored = quote_files.read_curated(spark, path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job's curated quotes, discovered from their partition folders."""
    path = _output(spark, "parquet_scan", folder)
    ingest_quotes(spark, itineraries(spark, folder), path)
    return quote_files.read_curated(spark, path)


PARQUET_PARTITIONED_WRITE_SQL = f"""
SELECT year, month, count(*) AS rows FROM ({CURATED_QUOTES_SQL}) GROUP BY year, month
"""

STORED_QUOTES_SQL = f"SELECT {', '.join(STORED_COLUMNS)} FROM ({CURATED_QUOTES_SQL})"

PARQUET_SCAN_SQL = STORED_QUOTES_SQL

PARQUET_PARTITIONED_ROUNDTRIP_SQL = STORED_QUOTES_SQL
