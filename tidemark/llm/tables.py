"""Tables shared by the document jobs: reading, storing between steps, and global order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stored

#: Words as every count of words here sees them: separated by white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, jobs that start read and hand Python at most this many rows at once, for tables of large rows."""
    settings = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = [spark.conf.get(setting) for setting in settings]
    for setting, value in zip(settings, before, strict=True):
        spark.conf.set(setting, str(min(rows, int(value)) if int(value) > 0 else rows))
    try:
        yield
    finally:
        for setting, value in zip(settings, before, strict=True):
            spark.conf.set(setting, value)


def running_total(table: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add column `name`: the total of `amount` over all rows earlier in the given order.

    Rows are dealt out by ranges of the order; each range sums its own rows, and only one
    figure a range is summed across ranges. Meant for narrow tables.
    """
    part, own, before = f"{name}_part", f"{name}_own", f"{name}_before"
    dealt = stored(table.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
                   .withColumn(own, amount.cast("long")), name)
    ranges = dealt.groupBy(part).agg(F.sum(own).alias(before))
    ranges = ranges.select(part, (F.sum(before).over(Window.orderBy(part)) - F.col(before)).alias(before))
    inside = F.sum(own).over(Window.partitionBy(part).orderBy(*order)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(own)
    return (dealt.withColumn(name, inside).join(ranges, part)
            .withColumn(name, F.col(name) + F.col(before)).drop(part, own, before))
