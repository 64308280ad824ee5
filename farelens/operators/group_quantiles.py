"""Exact quantiles per group, without one task per group.

For every group and probability p the result is the ceil(p * n)-th
smallest non-null value of the group (NaN above every number). The state of
the search is itself a DataFrame with one row per (group, p): a value
interval around the target rank and the count of values below it. Each
pass joins the rows to their group's interval (broadcast only behind a row
count), counts them in `buckets` ordered value buckets per (group, p),
finds the bucket holding the rank with a window over at most `buckets`
rows per (group, p), and tightens the interval to that bucket's own min and
max. A bucket with one distinct value ends the search for its target. The
state is checkpointed between passes, so lineage stays short, and nothing
but a count of open targets reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.parallel import broadcast_if_small
from farelens.session import checkpoint_root

MAX_BROADCAST_TARGETS = 200_000


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _targets(data: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    x = F.col("_x")
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.isnan(x)).alias("nan"),
        F.count_if(x == F.lit(-math.inf)).alias("neg"),
        F.count_if(x == F.lit(math.inf)).alias("pos"),
        F.min(F.when(finite, x)).alias("lo"),
        F.max(F.when(finite, x)).alias("hi"),
    )
    per_p = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]))
    t = stats.select("*", per_p.alias("_p")).select("*", "_p.t", "_p.p").drop("_p")
    k = F.greatest(F.lit(1), F.least(F.col("n"), F.ceil(F.col("p") * F.col("n") - F.lit(1e-12)))).cast("bigint")
    finite_n = F.col("n") - F.col("nan") - F.col("neg") - F.col("pos")
    t = t.select(*keys, "t", k.alias("k"), finite_n.alias("fn"), "neg", "pos", "lo", "hi")
    special = (
        F.when(F.col("k") <= F.col("neg"), F.lit(-math.inf))
        .when(F.col("k") > F.col("neg") + F.col("fn") + F.col("pos"), F.lit(math.nan))
        .when(F.col("k") > F.col("neg") + F.col("fn"), F.lit(math.inf))
    )
    searching = special.isNull()
    return t.select(
        *keys,
        "t",
        (F.col("k") - F.col("neg")).alias("rank"),
        "lo",
        "hi",
        F.lit(0).cast("bigint").alias("below"),
        F.when(searching & (F.col("lo") == F.col("hi")), F.col("lo")).otherwise(special).alias("value"),
        (~searching | (F.col("lo") == F.col("hi"))).alias("done"),
    )


def _pass(data: DataFrame, open_: DataFrame, keys: Sequence[str], buckets: int, log_scale: bool) -> DataFrame:
    targets = broadcast_if_small(open_, MAX_BROADCAST_TARGETS)
    d, a = data.alias("d"), targets.alias("a")
    joined = d.join(a, _same_keys(d, a, keys)).where((F.col("d._x") >= F.col("a.lo")) & (F.col("d._x") <= F.col("a.hi")))
    width = F.col("a.hi") / 2 - F.col("a.lo") / 2
    offset = F.col("d._x") / 2 - F.col("a.lo") / 2
    if log_scale:
        frac = F.log1p(offset / width * F.lit(1e12)) / F.lit(math.log1p(1e12))
    else:
        frac = offset / width
    b = F.least(F.greatest(F.floor(frac * F.lit(buckets)).cast("int"), F.lit(0)), F.lit(buckets - 1))
    tagged = joined.select(*[F.col(f"a.{k}").alias(k) for k in keys], F.col("a.t").alias("t"), b.alias("b"), F.col("d._x").alias("x"))
    hist = tagged.groupBy(*keys, "t", "b").agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("bmin"), F.max("x").alias("bmax"))
    # At most `buckets` rows per (group, p) in each window partition.
    upto = Window.partitionBy(*keys, "t").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(upto))
    h, o = hist.alias("h"), targets.alias("o")
    on = _same_keys(h, o, keys) & (F.col("h.t") == F.col("o.t"))
    with_rank = h.join(o, on).where(
        (F.col("o.below") + F.col("h.cum") - F.col("h.c") < F.col("o.rank")) & (F.col("o.rank") <= F.col("o.below") + F.col("h.cum"))
    )
    lo, hi = F.col("h.bmin"), F.col("h.bmax")
    return with_rank.select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.col("o.t").alias("t"),
        F.col("o.rank").alias("rank"),
        lo.alias("lo"),
        hi.alias("hi"),
        (F.col("o.below") + F.col("h.cum") - F.col("h.c")).alias("below"),
        F.when(lo == hi, lo).alias("value"),
        (lo == hi).alias("done"),
    )


def grouped_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float], buckets: int = 256, names: Sequence[str] | None = None
) -> DataFrame:
    """One row per group: the keys, then the exact quantile for each p
    (named `names`, default q0, q1, ...). Groups without a value are left out."""
    checkpoint_root(df.sparkSession)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    data = df.select(*keys, F.col(column).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    state = _targets(data, keys, probs).checkpoint()
    finished = state.where("done")
    open_ = state.where("not done")
    passes = 0
    while not open_.isEmpty():
        passes += 1
        step = _pass(data, open_, keys, buckets, log_scale=passes % 2 == 0).checkpoint()
        finished = finished.unionByName(step.where("done"))
        open_ = step.where("not done")
    values = finished.groupBy(*keys).pivot("t", list(range(len(probs)))).agg(F.first("value"))
    return values.select(*keys, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def grouped_fences(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """The keys, `lowerFence` and `upperFence`: 1.5 interquartile ranges
    beyond each group's own exact quartiles."""
    quartiles = grouped_exact_quantiles(df, keys, column, [0.25, 0.75], names=["q1", "q3"])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return quartiles.select(*keys, (F.col("q1") - reach).alias("lowerFence"), (F.col("q3") + reach).alias("upperFence"))
