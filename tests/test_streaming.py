"""Stream jobs give the same tables however the stream is cut into batches
and however often it is stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from farelens.operators.group_quantiles import grouped_fences
from farelens.plans.streams import (
    FARE_DRIFT_ALERTS_BY_ROUTE_SQL,
    STREAMING_DAILY_FARE_SUMMARY_SQL,
    STREAMING_FARE_DROP_ALERTS_SQL,
    STREAMING_LEG_SUMMARY_SQL,
    STREAMING_QUOTE_INGEST_SQL,
    STREAMING_SEARCH_WEEKDAY_COUNTS_SQL,
)
from farelens.streaming.events import CURATED_EVENT_COLUMNS, QuoteEventPipeline
from tests.compare import assert_same_rows, duckdb_frame


def _land(events_path: str, landing: str, parts: int, start: int, stop: int) -> None:
    """Copy arrival-ordered slices start..stop-1 of the event table into the
    landing folder, one file per slice."""
    table = pq.read_table(events_path).sort_by("arrivalTime")
    size = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"events-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def pipeline_run(spark, medium_dir):
    events = os.path.join(medium_dir, "quote_events.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-state-")
    pipeline = QuoteEventPipeline(spark, landing, root, max_files_per_trigger=1)
    routes = ["startingAirport", "destinationAirport"]
    quotes = spark.read.parquet(os.path.join(medium_dir, "itineraries.parquet")).select(*routes, "totalFare").dropna()
    grouped_fences(quotes, routes, "totalFare").write.parquet(f"{root}/fences")
    fences = spark.read.parquet(f"{root}/fences")

    def run():
        pipeline.start_ingest().awaitTermination()
        reports = [
            pipeline.start_weekday_counts(), pipeline.start_leg_summary(), pipeline.start_daily_fare_summary(),
            pipeline.start_drop_alerts(), pipeline.start_route_alerts(fences),
        ]
        for report in reports:
            report.awaitTermination()

    # First run sees three slices in three batches, then stops.
    _land(events, landing, 6, 0, 3)
    run()
    # More files land; a restarted run picks up only those.
    _land(events, landing, 6, 3, 6)
    run()
    run()
    return pipeline


def test_curated_events_once_each(pipeline_run, medium_dir):
    got = pipeline_run.curated_table().select(*CURATED_EVENT_COLUMNS)
    assert_same_rows(got, duckdb_frame(medium_dir, STREAMING_QUOTE_INGEST_SQL))


def test_weekday_counts_after_restart(pipeline_run, medium_dir):
    assert_same_rows(pipeline_run.weekday_counts(), duckdb_frame(medium_dir, STREAMING_SEARCH_WEEKDAY_COUNTS_SQL))


def test_leg_summary_after_restart(pipeline_run, medium_dir):
    assert_same_rows(pipeline_run.leg_summary(), duckdb_frame(medium_dir, STREAMING_LEG_SUMMARY_SQL))


def test_daily_summary_after_restart(pipeline_run, medium_dir):
    every_day = duckdb_frame(medium_dir, STREAMING_DAILY_FARE_SUMMARY_SQL)
    assert_same_rows(pipeline_run.daily_fare_summary(ended=True), every_day)


def test_open_days_wait_until_the_stream_ends(spark, pipeline_run, medium_dir, tmp_path):
    import pandas as pd

    events = os.path.join(medium_dir, "quote_events.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(events, str(landing), 6, 0, 1)
    running = QuoteEventPipeline(spark, str(landing), str(tmp_path / "state"))
    running.start_ingest().awaitTermination()
    running.start_daily_fare_summary().awaitTermination()
    now = pd.Timestamp(running.curated_table().agg(F.max("arrivalTime")).first()[0])
    shown, whole = running.daily_fare_summary().toPandas(), running.daily_fare_summary(ended=True).toPandas()
    closed = pd.to_datetime(whole["searchDate"]) + pd.Timedelta(days=4) <= now
    assert 0 < len(shown) == closed.sum() < len(whole)


def test_drop_alerts_after_restart(pipeline_run, medium_dir):
    assert_same_rows(pipeline_run.drop_alerts(), duckdb_frame(medium_dir, STREAMING_FARE_DROP_ALERTS_SQL))


def test_route_alerts_after_restart(pipeline_run, medium_dir):
    assert_same_rows(pipeline_run.route_alerts(), duckdb_frame(medium_dir, FARE_DRIFT_ALERTS_BY_ROUTE_SQL))


def test_earliest_delivery_handles_empty_and_repeated_partitions():
    import datetime as dt

    import pyarrow as pa

    from farelens.streaming.events import _earliest_per_event

    assert list(_earliest_per_event(iter([]))) == []
    schema = pa.schema([("eventId", pa.int64()), ("arrivalTime", pa.timestamp("us")), ("v", pa.string())])
    empty = pa.RecordBatch.from_pylist([], schema=schema)
    t0 = dt.datetime(2023, 3, 6, 1)
    rows = [
        {"eventId": 2, "arrivalTime": t0 + dt.timedelta(hours=5), "v": "late copy"},
        {"eventId": 1, "arrivalTime": t0, "v": "a"},
        {"eventId": 2, "arrivalTime": t0 + dt.timedelta(hours=1), "v": "first"},
    ]
    out = pa.Table.from_batches(list(_earliest_per_event(iter([empty, pa.RecordBatch.from_pylist(rows, schema=schema)]))))
    assert out.to_pylist() == [rows[1], rows[2]]
