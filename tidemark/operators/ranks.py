"""Ranks and medians over groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are first counted in ranges of this width, then one by one in the range that holds the median.
MEDIAN_RANGE = 1 << 22


def with_global_rank(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the position, from 1, of each row in the given order of all rows.

    Rows are dealt over tasks by ranges of the order and numbered there; the sizes of earlier
    ranges are added. The dealt rows are stored, as their ranges are drawn from a sample. The
    session needs a checkpoint folder.
    """
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.join(before, "_range").withColumn(name, (inside + F.col("_before")).cast("int")).drop("_range", "_before")


def lower_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of a whole number for each key, the lower of two middle ones; nulls don't count."""
    span = F.floor(F.col(value) / MEDIAN_RANGE)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_span", span)
    spans = counts.groupBy(*keys, "_span").agg(F.sum("_n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_span"))
    middle = F.floor((F.sum("_n").over(Window.partitionBy(*keys)) + 1) / 2)
    held = (spans.select(*keys, "_span", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), middle.alias("_middle"))
            .filter("_before < _middle and _middle <= _upto").drop("_upto"))
    reached = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys).orderBy(value))
    return (counts.join(held, [*keys, "_span"]).withColumn("_reached", reached).filter("_reached >= _middle")
            .groupBy(*keys).agg(F.min(value).alias(name)))
