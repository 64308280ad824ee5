"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """`vertex` and `component` for every vertex of the links (`a`, `b`).

    In each round every vertex joins its smallest neighbour, links are
    redrawn between what is left, and repeated ones fall away; with ids in
    random order (such as hashes) the graph shrinks by a share each round.
    Each round's tables are written, so hot vertices only meet in plain joins
    that adaptive execution can split.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "component-links")
    labels = edges.select(F.col("a").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    while not edges.isEmpty():
        nearest = written(
            edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "component-steps"
        )
        step = lambda df, column: (
            df.join(nearest.select(F.col("a").alias(column), "to"), column, "left")
            .withColumn(column, F.coalesce("to", column))
            .drop("to")
        )
        labels = written(step(labels, "component"), "component-labels")
        edges = written(step(step(edges, "a"), "b").where("a != b").distinct(), "component-links")
    return labels
