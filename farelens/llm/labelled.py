"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAIN = 1_000_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int, usable: Column | None = None) -> DataFrame:
    """`text` and `label` (0 or 1) of about `limit` labelled documents at most.

    The sample depends on the ids' hash alone. Its ids and labels are
    broadcast, which `limit` bounds; rows without an id or label are left
    out, and an id with both labels counts as 1. `usable` restricts the ids.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(GRAIN)) < share * GRAIN)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
