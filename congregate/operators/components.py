"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from congregate.session import run_folder


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and root.

    ``links`` has columns a and b.  Every pass hangs each node's larger neighbours, then its smaller
    ones, on the smallest node next to it; this keeps the components and flattens each into a star
    within a number of passes that grows with the logarithm of its size.
    """
    edges = _stored(_pointed(links))
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _pointed(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _stored(_pointed(small.unionByName(low.withColumnRenamed("low", "b"))))
        previous, state = state, _state(edges)
        if state == previous:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _stored(edges: DataFrame) -> DataFrame:
    """The links written to the shared folder, so that a lost executor costs one pass at most."""
    folder = run_folder(edges.sparkSession, "components")
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Tells one set of links from another."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
