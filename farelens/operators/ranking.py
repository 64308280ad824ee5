"""Top-k reports with a total order and an explicit rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys(desc_first: str | None, asc: Sequence[str], asc_first: str | None = None) -> list[Column]:
    """Order: optional descending column, optional ascending column, then the
    rest ascending; nulls last everywhere (strings compare by code point)."""
    keys: list[Column] = []
    if desc_first is not None:
        keys.append(F.col(desc_first).desc_nulls_last())
    if asc_first is not None:
        keys.append(F.col(asc_first).asc_nulls_last())
    keys.extend(F.col(c).asc_nulls_last() for c in asc)
    return keys


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20) -> DataFrame:
    """The first k rows under `order`, numbered 1..k in a leading `rank` column.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by a
    merge of k rows per partition (TakeOrderedAndProject), never a global
    sort. The numbering then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows (fewer if the table is smaller)."""
    return df.limit(n)
