"""Audit how document filters overlap: what each removes in every order, and its fair share.

Filters that are applied one after another hide each other's work: a document that fails two
of them is counted for the earlier one only. Here each document is checked against all filters
at once, and the numbers of documents by failed filters settle every order:

* v(S) is the number of documents that fail any filter of a set S. A step that applies a filter
  after the set S removes v(S with it) - v(S) documents.
* The potential P of a set follows from those of its subsets: P(S) is v(S) plus the potentials
  of S without each of its members, divided by the size of S. P of all filters minus P of all
  but one is the Shapley value of that one, its mean removals over all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

SPACE = r"[\x20\x09-\x0D]+"
#: One letter for each filter, in the order of their bits.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
MARKUP = "[#$%&*|]"
REPEATED = 1 << FILTERS.index("E")

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _bits(failures: list[Column]) -> Column:
    """A number whose k-th bit says whether the k-th of the conditions holds."""
    return sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures)), F.lit(0))


def text_failures(text: Column, words: Column) -> Column:
    """Which of the filters A to D a text with these words fails, as bits."""
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return _bits([n < LEAST_WORDS,
                  100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * n,
                  100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
                  text.rlike(MARKUP)])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The numbers of documents by source, failed filters and label: (part, failed, good, toxic, n).

    Of rows with equal texts, the one with the least doc_id is no repeat. Repeats are counted
    as all rows less one for each text, so even the commonest text is never gathered.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    checked = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
               .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
               .select("doc_id", "part", text_failures(F.col("text"), F.col("words")).alias("failed"),
                       F.unhex(F.sha2("text", 256)).alias("content")))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    known = stored(checked.join(marks, "doc_id", "left").select(
        "doc_id", "content", "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))), "checked")
    first = known.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("row")).select("row.*")
    once = first.groupBy(*kind).agg(F.count("*").alias("n"))
    repeats = known.groupBy(*kind).agg(F.count("*").alias("n")).unionAll(once.withColumn("n", -F.col("n")))
    repeats = repeats.groupBy(*kind).agg(F.sum("n").alias("n")).withColumn("failed", F.col("failed") + REPEATED)
    return once.unionAll(repeats.filter("n > 0"))


def removals(counts: list[int]) -> list[int]:
    """For each set of filters, how many documents fail any of them, given counts by failed filters."""
    return [sum(n for failed, n in enumerate(counts) if failed & chosen) for chosen in range(len(counts))]


def potentials(removed: list[int], scale: int) -> list[int]:
    """The potential of each set of filters, times `scale`; exact if every set's size divides it."""
    found = [0]
    for chosen in range(1, len(removed)):
        members = [1 << k for k in range(chosen.bit_length()) if chosen >> k & 1]
        found.append((scale * removed[chosen] + sum(found[chosen - one] for one in members)) // len(members))
    return found


def steps(counts: list[int], good: list[int], toxic: list[int], filters: str = FILTERS) -> Iterator[tuple]:
    """Every step of every order of the filters, given counts by failed filters.

    Yields order, step, documents kept after it, removed by it, failing it but removed before,
    failing it alone, removed good ones, removed toxic ones, and the filter's removals summed
    over all orders.
    """
    removed, good_removed, toxic_removed = removals(counts), removals(good), removals(toxic)
    orders = factorial(len(filters))
    potential = potentials(removed, orders)
    everything, total = len(counts) - 1, sum(counts)
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            here = removed[after] - removed[before]
            yield ("".join(filters[i] for i in order), step, total - removed[after], here, removed[1 << k] - here,
                   removed[everything] - removed[everything - (1 << k)], good_removed[after] - good_removed[before],
                   toxic_removed[after] - toxic_removed[before], potential[everything] - potential[everything - (1 << k)])
            before = after


def filter_steps(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from each source, at each step of all 120 orders.

    A null text counts as empty and a null source as "". A document without a label is neither
    good nor toxic; of labels that share a doc_id, any may mark it. Of repeated rows, all but
    one count as repeats, and a row without a doc_id is a repeat of those that have one. No
    documents give no rows. Other columns are ignored.
    """
    def by_failure(amount: Column) -> Column:
        return F.array(*(F.sum(F.when(F.col("failed") == k, amount).otherwise(0)) for k in range(1 << len(FILTERS))))

    n = F.col("n")
    parts = failure_counts(docs, labels).groupBy("part").agg(
        by_failure(n).alias("n"), by_failure(F.when(F.col("good"), n).otherwise(0)).alias("good"),
        by_failure(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(zip(*steps(row["n"], row["good"], row["toxic"]), strict=True))
                columns = [pa.array([row["part"]] * len(found[0])), pa.array(found[0]), pa.array(found[1], pa.int32()),
                           *(pa.array(c, pa.int64()) for c in found[2:])]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in STEPS.split(", ")])

    return parts.mapInArrow(apply, STEPS)


def document_filter_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of the five filters over all documents and their labels."""
    return filter_steps(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
