"""Spread CPU-heavy row work over all cores when the input has few splits.

A Parquet file with one row group is one input split, so per-row parsing
or model fitting on it would run in a single task. When the input has
fewer partitions than the session's default parallelism, rows are spread
round-robin first; a large input already has many more splits and passes
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows (counted
    first); otherwise unchanged, so the join shuffles both sides and
    adaptive execution can split skewed keys."""
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
