"""Mixing sources to target weights by entropy balancing.

Among all ways to take each document at some rate between 0 and 3 so that
every source gives its target number of words, entropy balancing picks the
one nearest to taking each document once. Its rates are exp(x * size), one x
per source, cut at 3. Newton's method finds x from the number of documents
of each size, which is all that the condition depends on; each of its steps
is one aggregate by source, for all sources together. Rates then become whole
numbers of copies, largest documents first, each size making up for the words that the larger ones took too few
or too many.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.common import WORD_PATTERN, numbered, unpacked, written
from farelens.sources.tables import read_table

MOST_COPIES = 3
WEIGHT_CYCLE = 3
NEWTON_STEPS = 100
#: Relative error of a source's words at which Newton's method stops.
CLOSE = 1e-9
OPEN = float("inf")


#: Sums of this type do not depend on the order of rows, so that reruns agree.
EXACT = "decimal(32,12)"
SOURCE = ["of_source", "no_source"]


def source_key(source: str = "source") -> list[Column]:
    """The columns `SOURCE`, which tell sources apart and are never null."""
    return [F.coalesce(source, F.lit("")).alias(SOURCE[0]), F.col(source).isNull().alias(SOURCE[1])]


def newton_step(cells: DataFrame, tilts: DataFrame) -> DataFrame:
    """`tilts` after one more step towards the sources' targets.

    x stays between `low` and `high`, which are known to give too few and too
    many words. A step that would leave them halves them instead, or goes
    further out where one is still open.
    """
    scaled = F.col("size") / F.col("mean_size")
    free = F.exp(F.least(F.col("x") * scaled, F.lit(2.0)))
    words = F.least(free, F.lit(float(MOST_COPIES))) * F.col("size") * F.col("documents")
    sums = cells.join(tilts.drop("target"), SOURCE).groupBy(*SOURCE, "target", "mean_size", "x", "low", "high", "moving").agg(
        F.sum(words.cast(EXACT)).cast("double").alias("given"),
        F.sum(F.when(free < MOST_COPIES, words * scaled).otherwise(0.0).cast(EXACT)).cast("double").alias("slope"),
    )
    error = F.col("given") - F.col("target")
    bounded = sums.withColumns(
        {
            "moving": F.col("moving") & (F.abs(error) > CLOSE * F.col("target")),
            "low": F.when(error < 0, F.col("x")).otherwise(F.col("low")),
            "high": F.when(error < 0, F.col("high")).otherwise(F.col("x")),
            "step": F.when(F.col("slope") > 0, F.col("x") - error / F.col("slope")),
        }
    )
    outside = (
        F.when(F.col("high") == OPEN, 2 * F.col("x") + 1)
        .when(F.col("low") == -OPEN, 2 * F.col("x") - 1)
        .otherwise((F.col("low") + F.col("high")) / 2)
    )
    following = F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step")).otherwise(outside)
    return bounded.select(
        *SOURCE, "target", "mean_size", F.when(F.col("moving"), following).otherwise(F.col("x")).alias("x"), "low", "high", "moving"
    )


def balanced_rates(cells: DataFrame) -> DataFrame:
    """`cells` (sizes of each source with their `documents`, and the source's
    `source_size` and `target`) with the `rate` at which documents of that
    size are taken, so that each source gives its target words."""
    reachable = (F.col("target") > 0) & (F.col("target") < MOST_COPIES * F.col("source_size"))
    tilts = cells.groupBy(*SOURCE, "source_size", "target").agg(F.sum("documents").alias("documents")).select(
        *SOURCE, "target",
        F.greatest(F.col("source_size") / F.col("documents"), F.lit(1e-9)).alias("mean_size"),
        F.lit(0.0).alias("x"), F.lit(-OPEN).alias("low"), F.lit(OPEN).alias("high"), reachable.alias("moving"),
    )
    tilts = written(tilts, "source-tilts")
    for _ in range(NEWTON_STEPS):
        if tilts.where("moving").isEmpty():
            break
        tilts = written(newton_step(cells, tilts), "source-tilts")
    tilted = F.least(F.exp(F.least(F.col("x") * F.col("size") / F.col("mean_size"), F.lit(2.0))), F.lit(float(MOST_COPIES)))
    rate = F.when(reachable, tilted).when(F.col("target") > 0, float(MOST_COPIES)).otherwise(0.0)
    return cells.join(tilts.drop("target"), SOURCE).select(*cells.columns, rate.alias("rate"))


def whole_copies(sizes: np.ndarray, documents: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Copies that the documents of each size get together, near rate x documents,
    so that the words over all sizes stay near their sum. `sizes` fall."""
    copies, owed = [], 0.0
    for size, count, rate in zip(sizes.tolist(), documents.tolist(), rates.tolist()):
        if size == 0:
            copies.append(count)
            continue
        wanted = count * rate * size + owed
        taken = min(MOST_COPIES * count, max(0, round(wanted / size)))
        owed = wanted - taken * size
        copies.append(taken)
    return np.array(copies, np.int64)


def round_source(cells: pd.DataFrame) -> pd.DataFrame:
    """Adds `copies` to the sizes of one source."""
    cells = cells.sort_values("size", ascending=False)
    copies = whole_copies(*(cells[name].to_numpy() for name in ("size", "documents", "rate")))
    return cells.drop(columns="rate").assign(copies=copies)


def source_targets(sizes: DataFrame) -> DataFrame:
    """`source_size` and `target` of each source from rows of `source` and `words`.

    Sources in code point order, null last, weigh 1, 2, 3 and again. They
    share all words by weight, but none gets more than 3 times its own; what
    is over goes to the others by weight.
    """
    every, rising = Window.partitionBy(), Window.orderBy("ratio", F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("words").cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", place % WEIGHT_CYCLE + 1).withColumn(
        "ratio", MOST_COPIES * F.col("source_size") / F.col("weight")
    )
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * MOST_COPIES
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = (F.sum("source_size").over(every) - full) / open_weight
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("ratio"), F.col("ratio"))).over(every))
        .select(
            "source", "source_size",
            F.least(MOST_COPIES * F.col("source_size"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).cast("double").alias("target"),
        )
    )


def mix_sources(documents: DataFrame, identity: list[str]) -> DataFrame:
    """`documents` with how often each is taken, `copies` (0 to 3), and its
    source's `source_size` and `target`.

    `documents` has the `identity` columns, `source` and `size` in words and
    is read several times. Which of several documents of equal size and
    source get one copy more follows the hash of `identity`, so that reruns
    agree. Documents without words are taken once. A column of `documents` that
    has the name of an added one is returned as `own_<name>`.
    """
    cells = documents.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    targets = source_targets(cells.select("source", (F.col("size") * F.col("documents")).alias("words")))
    posed = cells.select(*source_key(), "size", "documents").join(
        targets.select(*source_key(), "source_size", "target"), SOURCE
    )
    rates = balanced_rates(written(posed, "source-sizes"))
    schema = "of_source string, no_source boolean, size long, documents long, source_size long, target double, copies long"
    solved = written(rates.groupBy(*SOURCE).applyInPandas(round_source, schema), "source-mix")
    rows = documents.select(F.struct("*").alias("record"), F.struct(*identity).alias("identity"), *source_key(), "size")
    placed = numbered(rows, [*SOURCE, "size"], ["identity"], "nth").join(solved, [*SOURCE, "size"])
    upto = lambda place: F.floor(F.col("copies") * place / F.col("documents"))
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "copies": (upto(F.col("nth") + 1) - upto(F.col("nth"))).cast("int")}
    return placed.select(*unpacked("record", documents.columns, list(added)), *[column.alias(name) for name, column in added.items()])


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    sizes = written(
        read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "source", word_count().alias("size")),
        "word-counts",
    )
    return mix_sources(sizes, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
