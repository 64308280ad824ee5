"""Incremental load of dropped feed files as a file stream.

Line files landing in a folder are read as a stream, oldest first; each
micro-batch is handed to a FeedStore, which loads all its files together. The ledger makes a replayed batch a no-op, and the stream's
checkpoint lives beside the store, so a stopped run resumes where it left
off without repeating or losing a line.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.sources.feed_store import LINES_SCHEMA, FeedStore


def start_feed_stream(
    spark: SparkSession,
    landing: str,
    store: FeedStore,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading line files (fileName, lineNumber, line) under `landing`.

    Each landing file must hold whole CSV drop files. With
    `available_now` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)
    writer = (
        lines.writeStream.foreachBatch(lambda batch, _batch_id: store.load(batch))
        .option("checkpointLocation", f"{store.root}/_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
