"""Random-forest fare model: fit, score, evaluate, explain."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.modeling.features import AIRPORT_COLUMNS, NUMERIC_FEATURES, FeatureEncoder, fit_feature_encoder

LABEL = "totalFare"
NUM_TREES = 100
DEFAULT_SEED = 42
#: Values of a number that a forest tells apart.
BINS = 32
#: Training partitions: so many at least, and one for so many cases.
LEAST_PARTITIONS = 8
PARTITION_CASES = 10_000


@dataclass
class FareModel:
    encoder: FeatureEncoder
    forest: RandomForestRegressionModel

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Append the predicted fare; input columns pass through."""
        scored = self.forest.transform(self.encoder.transform(df))
        return scored.select(*df.columns, F.col(self.forest.getPredictionCol()).alias(output_col))

    def importances(self) -> list[tuple[str, float]]:
        """(feature name, importance) per vector slot; they sum to 1."""
        weights = self.forest.featureImportances.toArray()
        return list(zip(self.encoder.feature_names(), (float(w) for w in weights)))

    def save(self, path: str) -> None:
        """Store encodings and forest as one Spark pipeline in the new folder `path`."""
        PipelineModel([*self.encoder.model.stages, self.forest]).save(path)

    @staticmethod
    def load(path: str) -> FareModel:
        """The model that `save` stored; reads nothing else."""
        *stages, forest = PipelineModel.load(path).stages
        labels = {s.getInputCol(): list(s.labels) for s in stages if isinstance(s, StringIndexerModel)}
        encoder = FeatureEncoder(PipelineModel(stages), [labels.get(c, []) for c in AIRPORT_COLUMNS], forest.getFeaturesCol())
        return FareModel(encoder, forest)


def fare_cases(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per combination of `keys` and model inputs, with `rows`, the
    number of quotes that have it, and `fares`, their sum.

    A tree places quotes with equal inputs alike, so it needs no more than
    this: cases grow with routes, lead days and distances, not with quotes.
    """
    fare = F.col(LABEL).cast("double")
    cases = rows.groupBy(*keys, *AIRPORT_COLUMNS, *NUMERIC_FEATURES).agg(F.count(F.lit(1)).alias("rows"), F.sum(fare).alias("fares"))
    return cases.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def nearest(column: str, values: Sequence[float]) -> Column:
    """The one of the ascending `values` nearest to `column`, the lower one halfway."""
    halfway = F.lit([(lower + upper) / 2 for lower, upper in pairwise(values)] or [math.inf])
    return F.get(F.lit(list(values)), F.size(F.filter(halfway, lambda bound: bound < F.col(column))))


def merge_near_cases(cases: DataFrame) -> DataFrame:
    """Cases whose numbers are the nearest of at most `BINS` quantiles each.

    A forest tells no more than `BINS` values of a number apart and splits
    halfway between them, so each quote stays on the side of a split where its
    own numbers belong.
    """
    shares = F.array(*[F.lit((i + 0.5) / BINS) for i in range(BINS)])
    quantiles = cases.agg(*[F.percentile(c, shares, F.col("rows")) for c in NUMERIC_FEATURES]).first()
    numbers = [nearest(c, sorted(set(q))).alias(c) for c, q in zip(NUMERIC_FEATURES, quantiles)]
    merged = cases.select(*AIRPORT_COLUMNS, *numbers, "rows", "fares").groupBy(*AIRPORT_COLUMNS, *NUMERIC_FEATURES)
    totals = merged.agg(F.sum("rows").alias("rows"), F.sum("fares").alias("fares"))
    return totals.repartition(cases.sparkSession.sparkContext.defaultParallelism)


def fit_fare_model(train: DataFrame, num_trees: int = NUM_TREES, seed: int = DEFAULT_SEED, **forest_params) -> FareModel:
    """Fit encoders and a regression forest on the quotes in `train`."""
    return fit_with_mean_fare(train, num_trees, seed, **forest_params)[0]


def fit_with_mean_fare(
    train: DataFrame, num_trees: int = NUM_TREES, seed: int = DEFAULT_SEED, **forest_params
) -> tuple[FareModel, int, float]:
    """The model fitted on `train`, the number of its quotes and their mean fare.

    All three come from the cases, so the quotes are read once.
    """
    cases = fare_cases(train).persist()
    try:
        model = fit_on_cases(cases, num_trees, seed, **forest_params)
        rows, fares = cases.agg(F.sum("rows"), F.sum("fares")).first()
        return model, rows, fares / rows
    finally:
        cases.unpersist()


def fit_on_cases(cases: DataFrame, num_trees: int = NUM_TREES, seed: int = DEFAULT_SEED, **forest_params) -> FareModel:
    """Fit encoders and a regression forest on `fare_cases`.

    Each case has its mean fare as label and its quotes as weight; every tree
    draws its own cases with replacement. The forest draws per partition, so
    cases are first dealt and ordered by their values into a number of
    partitions that depends on their count alone: the same quotes and seed give
    the same forest on any machine.
    """
    merged = merge_near_cases(cases).persist()
    try:
        encoder = fit_feature_encoder(merged, weight="rows")
        inputs = [*AIRPORT_COLUMNS, *NUMERIC_FEATURES]
        partitions = max(LEAST_PARTITIONS, math.ceil(merged.count() / PARTITION_CASES))
        dealt = merged.repartition(partitions, *inputs).sortWithinPartitions(*inputs)
        features = encoder.transform(dealt).select(encoder.output_col, "rows", (F.col("fares") / F.col("rows")).alias("label"))
        forest = RandomForestRegressor(
            featuresCol=encoder.output_col, labelCol="label", weightCol="rows", maxBins=BINS, numTrees=num_trees, seed=seed, **forest_params
        ).fit(features)
    finally:
        merged.unpersist()
    return FareModel(encoder, forest)


def squared_error(label: Column, prediction: Column) -> Column:
    return F.pow(label.cast("double") - prediction, 2)


def rmse(prediction: Column, label: Column | None = None) -> Column:
    """Aggregate: root mean squared error of `prediction` against the fare."""
    label = F.col(LABEL) if label is None else label
    return F.sqrt(F.avg(squared_error(label, prediction)))
