"""Trip queries on small invented quotes, and sources merged without loss."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelens.operators import trips
from farelens.plans import trips as queries
from farelens.plans.feeds import csv_drop_ingest
from farelens.schema import KEPT_COLUMNS
from farelens.sources.tables import read_table


def quotes_with_lists(spark, rows):
    """Quotes with arrival airports, arrival and departure seconds; the other lists are null."""
    given = {"arrivalAirportCode": 1, "arrivalTimeEpochSeconds": 2, "departureTimeEpochSeconds": 3}
    frame = spark.createDataFrame(rows, "legId string, a string, b string, c string").toDF("legId", *given)
    columns = [F.col(n) if n in given else F.lit(None).cast("string") for n in trips.SEGMENT_LISTS]
    return frame.select("legId", *[c.alias(trips.SEGMENT_LISTS[n]) for n, c in zip(trips.SEGMENT_LISTS, columns)])


ROWS = [
    ("A", "BOS||LAX", "600||9000", "0||1200"),
    ("A", "BOS||LAX", "600||9000", "0||1200"),
    ("B", "BOS||||LAX", "600||None||900", "0||300||700"),
    ("C", "BOS||LAX", "600", "0||1200"),
    ("D", None, None, None),
]


def test_segments_keep_empty_entries_and_leave_out_uneven_lists(spark):
    found = trips.leg_segments(quotes_with_lists(spark, ROWS)).orderBy("legId", "segment")
    got = [tuple(r) for r in found.select("legId", "segment", "arrivalAirportCode", "arrivalTimeEpochSeconds", "quotes").collect()]
    assert got == [("A", 1, "BOS", 600, 2), ("A", 2, "LAX", 9000, 2), ("B", 1, "BOS", 600, 1), ("B", 2, None, None, 1), ("B", 3, "LAX", 900, 1)]


def test_connections_count_once_and_tell_impossible_ones(spark):
    found = trips.hub_connections(quotes_with_lists(spark, ROWS)).collect()
    assert [tuple(r) for r in found] == [("BOS", 2, 1, 10.0, 10.0, 10.0)]


def test_consolidated_quotes_are_distinct_and_count_every_source_row(spark, odd_dir):
    table = queries.quote_consolidation(spark, odd_dir)
    sums = table.agg(*[F.sum(n) for n in queries.SOURCE_COUNTS]).first()
    assert tuple(sums) == (
        read_table(spark, odd_dir, "itineraries").count(),
        csv_drop_ingest(spark, odd_dir).count(),
        read_table(spark, odd_dir, "quote_events").select("eventId").distinct().count(),
    )
    assert table.count() == table.select(*KEPT_COLUMNS).distinct().count()
