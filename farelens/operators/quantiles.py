"""Exact and approximate quantiles of one numeric column.

`exact_quantiles` returns, for each probability p, the ceil(p * n)-th
smallest non-null value (no interpolation), where NaN sorts above every
number as Spark orders it. It never gathers the column, or all its distinct
values, in one task or on the driver. Instead it narrows a value interval
around each target rank with histogram passes:

1. One aggregate gives the count, the NaN and infinity counts and the finite
   range.
2. Each pass puts the rows of the current interval into `buckets` ordered
   value buckets (`groupBy(target, bucket)` with a map-side partial
   aggregate, so at most targets x buckets rows come back). The bucket that
   holds the target rank, tightened to its own min and max, becomes the next
   interval. Bucketing is monotone in the value, so ranks are preserved.
   Passes alternate linear and logarithmic buckets, which resolve evenly
   spread and geometrically spread values alike.
3. Once an interval holds at most `buckets` rows, one pass groups its
   distinct values and the rank is read off exactly.

Every pass is a filtered column scan (the interval bounds reach the Parquet
reader as pushed filters) returning a bounded result, and a fare column
typically needs two or three of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 14


@dataclass
class _Target:
    rank: int  # 1-based rank among the finite values
    lo: float
    hi: float
    below: int  # finite values strictly below lo
    inside: int  # finite values within [lo, hi]
    value: float | None = None


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def column_counts(df: DataFrame, column: str) -> dict:
    """Counts and finite range of one column, in a single aggregate."""
    x = F.col(column).cast("double")
    row = df.agg(
        F.count(x).alias("n"),
        F.count_if(F.isnan(x)).alias("nan"),
        F.count_if(x == F.lit(-math.inf)).alias("neg_inf"),
        F.count_if(x == F.lit(math.inf)).alias("pos_inf"),
        F.min(F.when(_finite(x), x)).alias("lo"),
        F.max(F.when(_finite(x), x)).alias("hi"),
    ).first()
    return row.asDict()


def target_ranks(n: int, probs: Sequence[float]) -> list[int]:
    """The ceil(p * n)-th position for each p, kept within 1..n."""
    return [min(max(int(math.ceil(p * n - 1e-12)), 1), n) for p in probs]


def _bucket_expr(x: Column, t: _Target, buckets: int, log_scale: bool) -> Column:
    # Halving avoids overflow of hi - lo for values near the double range.
    width = t.hi / 2 - t.lo / 2
    offset = x / 2 - F.lit(t.lo / 2)
    if log_scale:
        frac = F.log1p(offset / F.lit(width) * F.lit(1e12)) / F.lit(math.log1p(1e12))
    else:
        frac = offset / F.lit(width)
    b = F.floor(frac * F.lit(buckets)).cast("int")
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1))


def _histogram_pass(df: DataFrame, column: str, active: list[tuple[int, _Target]], buckets: int, log_scale: bool):
    x = F.col(column).cast("double")
    cond = None
    entries = []
    for i, t in active:
        inside = (x >= F.lit(t.lo)) & (x <= F.lit(t.hi))
        cond = inside if cond is None else (cond | inside)
        entries.append(F.when(inside, F.struct(F.lit(i).alias("t"), _bucket_expr(x, t, buckets, log_scale).alias("b"))))
    tagged = df.where(cond).select(x.alias("x"), F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    hist = tagged.groupBy(F.col("e.t").alias("t"), F.col("e.b").alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    by_target: dict[int, list] = {}
    for r in hist.collect():
        by_target.setdefault(r["t"], []).append(r)
    return by_target


def _values_pass(df: DataFrame, column: str, active: list[tuple[int, _Target]]):
    x = F.col(column).cast("double")
    cond = None
    entries = []
    for i, t in active:
        inside = (x >= F.lit(t.lo)) & (x <= F.lit(t.hi))
        cond = inside if cond is None else (cond | inside)
        entries.append(F.when(inside, F.lit(i)))
    tagged = df.where(cond).select(x.alias("x"), F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("t"))
    counts = tagged.groupBy("t", "x").agg(F.count(F.lit(1)).alias("c"))
    by_target: dict[int, list] = {}
    for r in counts.collect():
        by_target.setdefault(r["t"], []).append((r["x"], r["c"]))
    return by_target


def _locate(targets: list[_Target], df: DataFrame, column: str, buckets: int) -> None:
    passes = 0
    while True:
        active = [(i, t) for i, t in enumerate(targets) if t.value is None]
        for i, t in active:
            if t.lo == t.hi:
                t.value = t.lo
        active = [(i, t) for i, t in active if t.value is None]
        if not active:
            return
        passes += 1
        small = [(i, t) for i, t in active if t.inside <= buckets]
        if small:
            found = _values_pass(df, column, small)
            for i, t in small:
                seen = t.below
                for value, count in sorted(found.get(i, [])):
                    seen += count
                    if seen >= t.rank:
                        t.value = value
                        break
            continue
        found = _histogram_pass(df, column, active, buckets, log_scale=passes % 2 == 0)
        for i, t in active:
            seen = t.below
            for r in sorted(found.get(i, []), key=lambda r: r["b"]):
                if seen + r["c"] >= t.rank:
                    t.lo, t.hi, t.below, t.inside = r["lo"], r["hi"], seen, r["c"]
                    break
                seen += r["c"]


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], buckets: int = DEFAULT_BUCKETS, counts: dict | None = None
) -> list[float | None]:
    """The ceil(p * n)-th smallest non-null value of `column` for each p
    (None for every p when the column has no value)."""
    counts = counts or column_counts(df, column)
    n = counts["n"]
    if not n:
        return [None for _ in probs]
    neg, pos, nan = counts["neg_inf"], counts["pos_inf"], counts["nan"]
    finite = n - neg - pos - nan
    results: list[float | None] = []
    targets: list[_Target] = []
    slots: list[int] = []
    for k in target_ranks(n, probs):
        if k <= neg:
            results.append(-math.inf)
        elif k <= neg + finite:
            results.append(None)
            slots.append(len(results) - 1)
            targets.append(_Target(k - neg, counts["lo"], counts["hi"], 0, finite))
        elif k <= neg + finite + pos:
            results.append(math.inf)
        else:
            results.append(math.nan)
    _locate(targets, df, column, buckets)
    for slot, t in zip(slots, targets):
        results[slot] = t.value
    return results


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], relative_error: float) -> list[float | None]:
    """Observed values within `relative_error` of each rank (Greenwald-Khanna
    sketch merged across partitions); None when the column has no value."""
    if relative_error <= 0:
        return exact_quantiles(df, column, probs)
    accuracy = max(1, int(round(1.0 / relative_error)))
    x = F.col(column).cast("double")
    row = df.agg(F.percentile_approx(x, list(probs), accuracy).alias("q")).first()
    if row["q"] is None:
        return [None for _ in probs]
    return list(row["q"])
