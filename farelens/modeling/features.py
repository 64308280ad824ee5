"""Airport encodings and the model's feature vector.

Codes are indexed by frequency (ties by code point, as StringIndexer
orders them). A column with k codes gets k - 1 one-hot slots: the least
frequent code, and any code unseen when the encoder was fitted (null or
another spelling included), encode as all zeros. The assembled vector is
origin slots, destination slots, booking lead days, distance, unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AIRPORT_COLUMNS = ("startingAirport", "destinationAirport")
NUMERIC_FEATURES = ("diffSearchFlightDate", "totalTravelDistance")



def airport_index(df: DataFrame, columns: Sequence[str] = AIRPORT_COLUMNS) -> DataFrame:
    """(column, code, rows, idx) for each distinct code of each column:
    idx 0 for the most frequent code, equal counts by code point."""
    counts = None
    for c in columns:
        part = df.groupBy(F.col(c).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(c).alias("column"), "code", "rows")
        counts = part if counts is None else counts.union(part)
    # One window partition per column, over its distinct codes only.
    order = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("code").asc())
    return counts.select("column", "code", "rows", (F.row_number().over(order) - 1).cast("int").alias("idx"))


def one_hot_layout(index: DataFrame) -> DataFrame:
    """(column, code, idx, slot, width): k codes share k - 1 slots and the
    last code has none."""
    width = F.count(F.lit(1)).over(Window.partitionBy("column")) - 1
    return index.select(
        "column",
        "code",
        "idx",
        F.when(F.col("idx") < width, F.col("idx")).cast("int").alias("slot"),
        width.cast("int").alias("width"),
    )


@dataclass
class FeatureEncoder:
    """Fitted airport encoders plus the vector assembler."""

    model: PipelineModel
    labels: list[list[str]]  # codes with a slot, per airport column
    output_col: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def feature_names(self) -> list[str]:
        names = [f"{col}={code}" for col, codes in zip(AIRPORT_COLUMNS, self.labels) for code in codes]
        return names + list(NUMERIC_FEATURES)


def airport_labels(df: DataFrame, columns: Sequence[str] = AIRPORT_COLUMNS, weight: str | None = None) -> list[list[str]]:
    """Codes of each column by frequency (ties by code point), as a list per
    column. A row counts once, or as often as its `weight` column says. One scan
    counts the codes; the encoder holds every one of them, so all reach the
    driver."""
    times = F.col(weight) if weight else F.lit(1)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("code")) for c in columns]))
    counts = (
        df.select(pairs.alias("p"), times.alias("times"))
        .select("p.column", "p.code", "times")
        .where(F.col("code").isNotNull())
        .groupBy("column", "code")
        .agg(F.sum("times").alias("rows"))
    )
    found: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in counts.collect():
        found[r["column"]].append((-r["rows"], r["code"]))
    return [[code for _, code in sorted(found[c])] for c in columns]


def fit_feature_encoder(train: DataFrame, output_col: str = "features", weight: str | None = None) -> FeatureEncoder:
    """Learn the airport codes from `train`, whose rows count as often as
    `weight` says, and build the feature pipeline.

    Each column keeps every code but the least frequent one; the rest,
    unseen codes and null included, map to the 'unknown' index, which the
    encoder leaves as all zeros.
    """
    index_cols = [f"{c}_idx" for c in AIRPORT_COLUMNS]
    slot_cols = [f"{c}_slots" for c in AIRPORT_COLUMNS]
    labels = airport_labels(train, weight=weight)
    kept = [codes[:-1] for codes in labels]
    # A column with a single code carries no information and gets no slots.
    encoded = [i for i, codes in enumerate(kept) if codes]
    stages = []
    slot_inputs = []
    if encoded:
        # One indexer per column: label lists of different lengths must not
        # share one rectangular array.
        for i in encoded:
            stages.append(
                StringIndexerModel.from_labels(
                    kept[i], inputCol=AIRPORT_COLUMNS[i], outputCol=index_cols[i], handleInvalid="keep"
                )
            )
        idx_cols = [index_cols[i] for i in encoded]
        out_cols = [slot_cols[i] for i in encoded]
        encoder = OneHotEncoder(inputCols=idx_cols, outputCols=out_cols, dropLast=True)
        # The encoder reads its sizes from the indexers' column metadata.
        empty = PipelineModel(list(stages)).transform(train.limit(0))
        stages.append(encoder.fit(empty))
        slot_inputs = out_cols
    assembler = VectorAssembler(
        inputCols=slot_inputs + list(NUMERIC_FEATURES), outputCol=output_col, handleInvalid="keep"
    )
    return FeatureEncoder(PipelineModel(stages + [assembler]), kept, output_col)
