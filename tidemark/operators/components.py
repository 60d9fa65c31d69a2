"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def _star(pairs: DataFrame, above: bool) -> DataFrame:
    """Point the neighbours of each node (the greater ones, or the smaller ones and itself) at its least neighbour."""
    both = pairs.unionAll(pairs.select(F.col("least").alias("node"), F.col("node").alias("least"))) if above else pairs
    least = both.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("root"))
    joined = both.join(least, "node")
    if above:
        moved = joined.filter(F.col("least") > F.col("node")).select(F.col("least").alias("node"), "root")
    else:
        moved = joined.select(F.col("least").alias("node"), "root").unionAll(least)
    return moved.filter(F.col("node") != F.col("root")).select("node", F.col("root").alias("least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), every linked node with the least node that it reaches: (node, component).

    Nodes are values of any one type that has an order. Links to itself and repeated links change
    nothing. Each step is stored, so the work of earlier steps is never done again.
    """
    pairs = stored(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        pairs = stored(_star(_star(pairs, True), False), "links")
    roots = pairs.select(F.col("least").alias("node"), F.col("least").alias("component")).distinct()
    return pairs.select("node", F.col("least").alias("component")).unionAll(roots)
