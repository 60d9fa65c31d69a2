"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD, read, running_total, stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Draws that are tried for each source, to keep the one whose words come nearest its target.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Words of a text, separated by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Each source's target, from a table of (source, source_size).

    The weights go to the sources in code-point order (a null source last), again and
    again. Targets share the total size by weight; one that would exceed `most_repeats`
    times its source's size stops there and the others share the rest by weight. Every
    target is then min(limit, level * weight) for one common level, found from sums alone.
    Returns source, source_size, target and rate (target / size; 0 for an empty source).
    """
    order = [F.col("source").asc_nulls_last()]
    ranked = running_total(sizes, order, F.lit(1), "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.cast("double").alias("weight"),
                                  (F.col("source_size") * most_repeats).cast("double").alias("limit")), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, stopped = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        used, free, count = ranked.agg(F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)),
                                       F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
                                       F.count(F.when(full, 1))).first()
        if not free or count == stopped:
            break
        level, stopped = (total - used) / free, count
    target = F.least("limit", F.col("weight") * F.lit(level))
    return ranked.select("source", "source_size", target.alias("target"),
                         F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document appears: floor(rate), and once more with the rest as probability.

    The draw depends on the seed and the document's id alone, so every run agrees.
    """
    draw = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Each source's target and rate, and the seed whose draw comes nearest the target.

    `sizes` has doc_id, source and size. A few long documents can move a source far from its
    target, so the words taken are counted for several seeds at once.
    """
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "rates")
    of = targets.select(F.col("source").alias("of"), "rate", "target")
    seeds = range(seed, seed + SEEDS)
    taken = F.array(*(F.sum(F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.lit(k))) for k in seeds))
    drawn = (sizes.join(of, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(taken.alias("taken"), F.first("target").alias("target"))
             .withColumn("miss", F.transform("taken", lambda words: F.abs(words - F.col("target")))))
    best = drawn.select("of", (F.array_position("miss", F.array_min("miss")) + seed - 1).cast("int").alias("seed"))
    return stored(targets.join(best, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "rates")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Each document's source and number of words, stored, so that texts are read for it once."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
        seed: int = 0) -> DataFrame:
    """The documents of the mix: every row as often as its source's rate asks, columns unchanged.

    Null sources are one source, null texts have no size, and rows that share an id share
    their draw. An empty table gives an empty mix.
    """
    rates = source_rates(document_sizes(docs), weights, most_repeats, seed)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    times = copies(F.col("row.doc_id"), F.col("rate"), F.col("seed"))
    return (rows.join(rates, F.col("row.source").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("row.*"))


def mixed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the words that the mix takes of it, beside its source's size and target."""
    docs = document_sizes(read(spark, base_dir, "documents"))
    rates = source_rates(docs).withColumnRenamed("source", "of")
    return (docs.join(rates, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.col("seed"))).alias("taken"), "source", "rate"))
