"""Queries over dropped CSV quote files (the quote_feed_lines table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.plans.inputs import curated_quotes
from farelens.session import state_path
from farelens.sources import feed_lines
from farelens.sources.feed_store import FeedStore
from farelens.sources.leg_store import LegSummaryStore
from farelens.sources.tables import read_table, stream_path, table_path
from farelens.streaming.feeds import start_feed_stream

LINES = "quote_feed_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def csv_quote_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient read of every dropped line under the fixed 27-column schema."""
    return feed_lines.scan_lines(_lines(spark, folder))


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped lines that fail validation, with the first failing reason,
    from the quarantine table of the drop-file load (loading any file not
    loaded yet), so they can be inspected and replayed."""
    store = _store(spark, "csv_drop_ingest", folder)
    store.load(_lines(spark, folder))
    return store.quarantine()


def _store(spark: SparkSession, job: str, folder: str) -> FeedStore:
    return FeedStore(spark, state_path(spark, job, table_path(folder, LINES)))


def csv_drop_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every dropped file once: good lines become curated quotes
    (partitioned by year and month), bad lines go to quarantine. Rerunning
    loads only files the ledger does not list yet."""
    store = _store(spark, "csv_drop_ingest", folder)
    store.load(_lines(spark, folder))
    return store.quotes()


def redelivered_file_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop files delivered again under a new name, with their original and the
    number of quotes that this took out of the stored table."""
    store = _store(spark, "redelivered_file_cleanup", folder)
    store.load(_lines(spark, folder))
    again = feed_lines.redelivered_files(_lines(spark, folder))
    store.withdraw(again)
    loaded = store.ledger().select("fileName", F.col("goodRows").alias("removedRows"))
    return again.join(loaded, "fileName")


def incremental_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load dropped files as a stream over runs that may stop and resume;
    returns the per-file ledger."""
    store = _store(spark, "incremental_feed_ingest", folder)
    query = start_feed_stream(spark, stream_path(folder, LINES), store)
    query.awaitTermination()
    return store.ledger()


def leg_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored leg summary of the historical quotes, with every newly
    loaded drop file merged in once."""
    root = state_path(spark, "leg_summary_upsert", table_path(folder, "itineraries"), table_path(folder, LINES))
    store = LegSummaryStore(spark, root)
    store.initialize(curated_quotes(spark, folder))
    feed = FeedStore(spark, f"{root}/feed")
    feed.load(_lines(spark, folder))
    store.merge(feed.quotes())
    return store.summary()
