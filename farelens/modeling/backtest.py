"""Testing the fare model as it is used: on months it has not seen."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.modeling.features import AIRPORT_COLUMNS, NUMERIC_FEATURES
from farelens.modeling.forest import DEFAULT_SEED, LABEL, NUM_TREES, fare_cases, fit_on_cases, rmse

ERRORS_SCHEMA = "searchMonth date, nTrain bigint, nTest bigint, rmse double, baselineRmse double"


def monthly_errors(rows: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES) -> DataFrame:
    """One row per search month but the first: the errors of a forest, and of
    the mean fare, that know only the months before it.

    Airport codes are learned from those earlier months as well. Only months
    and their errors reach the driver. Quotes are reduced to cases once; each
    month's fit takes the cases of the months before it.
    """
    slim = rows.select(F.trunc("searchDate", "month").alias("searchMonth"), *AIRPORT_COLUMNS, *NUMERIC_FEATURES, LABEL)
    months = slim.groupBy("searchMonth").agg(F.count(F.lit(1)), F.sum(F.col(LABEL).cast("double"))).collect()
    cases = fare_cases(slim, "searchMonth").persist()
    errors: list[tuple[datetime.date, int, int, float, float]] = []
    n_train, total = 0, 0.0
    for month, count, fares in sorted(map(tuple, months)):
        if n_train:
            model = fit_on_cases(cases.where(F.col("searchMonth") < F.lit(month)), num_trees, seed)
            scored = model.predict(slim.where(F.col("searchMonth") == F.lit(month)))
            found = scored.agg(rmse(F.col("prediction")), rmse(F.lit(total / n_train))).first()
            errors.append((month, n_train, count, *found))
        n_train, total = n_train + count, total + fares
    cases.unpersist()
    return rows.sparkSession.createDataFrame(errors, ERRORS_SCHEMA)
