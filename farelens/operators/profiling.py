"""Profiles of one numeric column: counts, range, quartiles, IQR fences,
outliers and correlations.

Statistics come back as one-row DataFrames. The quartiles are found first
(a few bounded aggregates, see `quantiles`); the fences then enter the
final plans as literals, so outlier filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.quantiles import approx_quantiles, column_counts, exact_quantiles

QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None
    multiplier: float = 1.5

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None or self.q3 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.iqr is None else self.q1 - self.multiplier * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.iqr is None else self.q3 + self.multiplier * self.iqr


def iqr_fences(
    df: DataFrame, column: str, relative_error: float = 0.0, multiplier: float = 1.5, counts: dict | None = None
) -> Fences:
    """Quartiles and 1.5 x IQR fences. Error 0 gives exact quartiles; a
    positive error uses the approximate sketch at that rank error."""
    if relative_error > 0:
        q1, q3 = approx_quantiles(df, column, QUARTILES, relative_error)
    else:
        q1, q3 = exact_quantiles(df, column, QUARTILES, counts=counts)
    return Fences(q1, q3, multiplier)


def _double(v: float | None) -> Column:
    return F.lit(v).cast("double")


def fences_frame(spark_df: DataFrame, fences: Fences) -> DataFrame:
    """One row: q1, q3, iqr, lowerFence, upperFence."""
    schema = T.StructType(
        [T.StructField(n, T.DoubleType()) for n in ("q1", "q3", "iqr", "lowerFence", "upperFence")]
    )
    row = (fences.q1, fences.q3, fences.iqr, fences.lower, fences.upper)
    return spark_df.sparkSession.createDataFrame([tuple(None if v is None else float(v) for v in row)], schema)


def outside_fences(column: str, fences: Fences) -> Column:
    """True when the value, as a double, lies strictly outside the fences;
    null for a null value, false everywhere when there are no fences.

    A plain comparison with literals, so Parquet row groups whose fare range
    lies inside the fences are skipped.
    """
    if fences.lower is None:
        return F.lit(False)
    x = F.col(column).cast("double")
    return (x < F.lit(fences.lower)) | (x > F.lit(fences.upper))


def outliers(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """Rows whose value lies strictly outside the fences."""
    return df.where(outside_fences(column, fences))


def outlier_count(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """One row: outliers."""
    return df.agg(F.count_if(outside_fences(column, fences)).alias("outliers"))


def profile(df: DataFrame, column: str, names: dict[str, str] | None = None) -> DataFrame:
    """One row: rows, nulls, min, max, exact q1 and q3, iqr, fences, outliers.

    `names` renames the output columns (for instance nulls -> nullFares).
    """
    names = names or {}
    counts = column_counts(df, column)
    fences = iqr_fences(df, column, counts=counts)
    x = F.col(column).cast("double")
    out = df.agg(
        F.count(F.lit(1)).alias(names.get("rows", "rows")),
        F.count_if(x.isNull()).alias(names.get("nulls", "nulls")),
        F.min(x).alias(names.get("min", "min")),
        F.max(x).alias(names.get("max", "max")),
        _double(fences.q1).alias("q1"),
        _double(fences.q3).alias("q3"),
        _double(fences.iqr).alias("iqr"),
        _double(fences.lower).alias("lowerFence"),
        _double(fences.upper).alias("upperFence"),
        F.count_if(outside_fences(column, fences)).alias("outliers"),
    )
    return out


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides are non-null; null with
    fewer than two such rows or when either side has zero variance."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(denom > 0, F.covar_samp(xs, ys) / denom)


def correlations(df: DataFrame, target: str, others: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row: the correlation of `target` with each of `others`."""
    return df.agg(*[pearson(F.col(target), F.col(o)).alias(n) for o, n in zip(others, names)])


def row_digest(df: DataFrame) -> Column:
    """SHA-256 over all values of a row; equal rows, with nulls equal, share it.

    The lengths of all values, `-` for null, come before the values, so that no
    two different rows give the same text.
    """
    # Adding zero turns -0.0 into 0.0, which it equals.
    values = [(F.col(c) + F.lit(0.0) if t in ("float", "double") else F.col(c)).cast("string") for c, t in df.dtypes]
    lengths = [F.coalesce(F.octet_length(v).cast("string"), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *values).cast("binary"), 256))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: `rows`, the number of rows minus that of distinct rows.

    Only digests are shuffled, however wide the rows are.
    """
    copies = df.select(row_digest(df).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows"))
