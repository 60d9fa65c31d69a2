"""Fingerprint documents by the content words that follow common words.

Common words (the anchors) occur in running text but hardly in menus or tables. Each one
that is followed by a content word starts a signature: itself and the next CHAIN content
words, common words between them skipped. A text's fingerprint is the set of its
signatures. Sets are compared by their Jaccard likeness; sets whose lengths already rule a
likeness out are never compared. All of this runs as built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read

CHAIN = 3
LEAST = 0.75

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were which with "
    "als auch auf aus bei das dem den der des die ein eine er es für ich ist mit nicht sich sie sind und von werden wie zu "
    "au aux ce dans de des du elle en est et il la le les ne ou par pas plus pour que qui se sur un une "
    "al como con del el ella ha las lo los más no para pero por su una y"
).split()


def _common(word: Column) -> Column:
    return word.isin(*sorted(set(ANCHORS)))


def with_signatures(table: DataFrame, text: str, name: str) -> DataFrame:
    """Add column `name`: the sorted distinct signatures (32-bit hashes) of a text column.

    A text without a common word before a content word has a signature at every word. A null
    text, or one without letters and digits, has none.
    """
    words, chain = f"{name}_words", f"{name}_chain"
    split = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    table = table.withColumn(words, F.coalesce(split, F.array().cast("array<string>")))
    content = F.transform(words, lambda w, i: F.when(~_common(w), F.struct(
        w.alias("word"), F.when((i > 0) & _common(F.get(words, i - 1)), F.get(words, i - 1)).alias("anchor"))))
    table = table.withColumn(chain, F.filter(content, lambda c: c.isNotNull()))

    def follow(item: Column, i: Column) -> Column:
        return F.hash(item.anchor, item.word, *(F.get(chain, i + k).word for k in range(1, CHAIN)))

    anchored = F.filter(F.transform(chain, lambda c, i: F.when(c.anchor.isNotNull(), follow(c, i))), lambda s: s.isNotNull())
    table = table.withColumn(name, anchored)
    every = F.when(F.size(chain) > 0, F.transform(chain, follow)).otherwise(F.transform(words, lambda w: F.hash(w)))
    return table.withColumn(name, F.array_sort(F.array_distinct(F.when(F.size(name) > 0, F.col(name)).otherwise(every)))).drop(words, chain)


def as_text(signatures: str) -> Column:
    """A fingerprint as text: its signatures in ascending order."""
    return F.array_join(F.col(signatures).cast("array<string>"), " ")


def likeness(one: str, other: str) -> Column:
    """The Jaccard likeness of two sets of signatures; 1 for two empty ones."""
    common = F.size(F.array_intersect(one, other))
    joint = F.size(one) + F.size(other) - common
    return F.when(joint == 0, 1.0).otherwise(common / joint)


def length_class(size: Column, least: float = LEAST) -> Column:
    """Partitions of set lengths: sets that are at least `least` alike lie in the same or in neighbouring ones."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / F.log(F.lit(1 / least)) + 1e-9).cast("int")


def search(queries: DataFrame, signed: DataFrame, least: float = LEAST) -> DataFrame:
    """For each query set, all sets at least `least` alike: (query_id, doc_id, likeness).

    Both tables hold doc_id and signatures. Only neighbouring partitions of lengths meet,
    and there only sets that share one of the query's first signatures, so many of them that
    a set without any cannot be alike enough. Empty sets match nothing.
    """
    size = F.size("signatures")
    first = F.slice("signatures", 1, (size - F.ceil(size * least) + 1).cast("int"))
    near = F.explode(F.array(*(length_class(size, least) + k for k in (-1, 0, 1))))
    asked = queries.filter(size > 0).select(F.col("doc_id").alias("query_id"), F.col("signatures").alias("wanted"), first.alias("first"))
    probes = (queries.filter(size > 0).select(F.col("doc_id").alias("query_id"), size.alias("n"), first.alias("first"), near.alias("part"))
              .select("query_id", "n", "part", F.explode("first").alias("signature")))
    held = signed.select("doc_id", size.alias("m"), length_class(size, least).alias("part"), F.explode("signatures").alias("signature"))
    met = (probes.join(held, ["part", "signature"]).filter(F.least("n", "m") >= least * F.greatest("n", "m"))
           .select("query_id", "doc_id").distinct())
    compared = met.join(asked.drop("first"), "query_id").join(signed.select("doc_id", "signatures"), "doc_id")
    return compared.select("query_id", "doc_id", likeness("wanted", "signatures").alias("likeness")).filter(F.col("likeness") >= least)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, signatures, fingerprint and length_class of every row, repeated rows included."""
    signed = with_signatures(docs.select("doc_id", "text"), "text", "signatures")
    return signed.select("doc_id", "signatures", as_text("signatures").alias("fingerprint"), length_class(F.size("signatures")).alias("length_class"))


def followed(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal documents (doc_id, text) out by about `buckets` ranges of doc_id: adds range (bucket, after).

    The first document of each range also stands, marked as `after`, behind the last one of the
    range before it; the very first follows the very last. So every document's successor is
    in its own range. Rows without a doc_id come before all others of the first range.
    """
    least, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / buckets for k in range(buckets)], 10 * buckets)).first()
    starts = sorted({least, *cuts}) if cuts else [0]
    width = math.isqrt(len(starts)) + 1

    def listed(ids: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, ids))), ",").cast("array<bigint>")

    def last_reached(ids: Column) -> Column:
        return F.greatest(F.size(F.filter(ids, lambda start: start <= F.col("doc_id"))) - 1, F.lit(0))

    every = listed(starts)
    dealt = docs.withColumn("row", last_reached(listed(starts[::width])) * width)
    dealt = dealt.withColumn("bucket", F.col("row") + last_reached(F.slice(every, F.col("row") + 1, F.lit(width))))
    own = F.struct("bucket", F.lit(False).alias("after"))
    before = F.struct(F.pmod(F.col("bucket") - 1, F.lit(len(starts))).alias("bucket"), F.lit(True).alias("after"))
    ranges = F.when(F.get(every, F.col("bucket")) == F.col("doc_id"), F.array(own, before)).otherwise(F.array(own))
    return dealt.select("doc_id", "text", F.explode(ranges).alias("range"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, beside that of the text with its second half taken from the next document.

    The likeness to both the edited text and the next document shows how the fingerprint
    follows a text's changes. Documents follow one another by doc_id, the first after the last.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = followed(docs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).select("doc_id", "text", "range.*")
    signed = with_signatures(ranged.repartition("bucket"), "text", "signatures")
    order = Window.partitionBy("bucket").orderBy("after", "doc_id")
    paired = (signed.withColumn("next_text", F.lead("text").over(order))
              .withColumn("next_signatures", F.lead("signatures").over(order)).filter(~F.col("after")))
    edited = F.expr("concat(left(text, cast(length(text) - length(text) div 2 as int)), left(next_text, cast(length(text) div 2 as int)))")
    signed = with_signatures(paired.withColumn("edited", edited).drop("next_text"), "edited", "edited_signatures")
    return signed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("signatures").alias("fingerprint"), as_text("edited_signatures").alias("edited_fingerprint"),
        likeness("signatures", "edited_signatures").alias("near_edited"), likeness("signatures", "next_signatures").alias("near_next"),
        length_class(F.size("signatures")).alias("length_class"))
