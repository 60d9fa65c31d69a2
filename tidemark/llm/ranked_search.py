"""Ranked word search over documents, with an index whose documents are grouped by length.

A document's score for a query depends on its length only through a small whole number, its
normaliser m. The index keeps documents of equal m together, in strata, and the postings of
a stratum by term and number of occurrences. So the worth of a term is computed once for each
number of occurrences, and the greatest one bounds what any document of the stratum can score.
A search visits strata from the greatest bound down and leaves out those that can't reach the
documents found so far.

The index is split into segments of bounded size. No list of postings is ever held whole, so
the commonest word costs no more memory than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import batches_of, read, stored
from tidemark.llm.words import ALPHANUMERIC, word_groups

#: What lies between terms: every ASCII character that is no letter or digit.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 50
#: Words and documents of one segment; a single longer document is a segment of its own.
SEGMENT_WORDS = 1 << 17
SEGMENT_DOCUMENTS = 1 << 12
#: Segments that a task reads at once, up to 3 MB each.
SEGMENTS = 4
#: Segments whose postings of the query terms a task holds at once; it visits them in the order of their bounds.
VISITED = 32
#: Documents that a task takes in at once while it builds the index.
DOCUMENTS = 1000
#: Query terms that are searched for together.
QUERY_TERMS = 1 << 18

SEGMENT = "m long, docs array<long>, terms array<long>, times array<int>, spread array<int>, postings array<int>"


class Index(NamedTuple):
    """Segments of the documents that have terms, their number, and the number of all their terms."""

    segments: DataFrame
    documents: int
    terms: int


def _segment(m: int, docs: list[int], words: list[np.ndarray]) -> tuple:
    """One segment: for each term and number of occurrences, the documents (by position) that have it."""
    terms = np.concatenate(words).view(np.int64)
    owner = np.repeat(np.arange(len(docs), dtype=np.int32), list(map(len, words)))
    order = np.argsort(terms, kind="stable")
    terms, owner = terms[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])]))
    times = np.diff(new, append=len(terms)).astype(np.int32)
    terms, owner = terms[new], owner[new]
    order = np.lexsort((times, terms))
    terms, owner, times = terms[order], owner[order], times[order]
    runs = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (times[1:] != times[:-1])]))
    return m, docs, terms[runs], times[runs], np.diff(runs, append=len(terms)).astype(np.int32), owner


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), *(pa.list_(k) for k in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [c.split()[0] for c in SEGMENT.split(", ")])


def build_index(docs: DataFrame) -> Index:
    """Index every document that has a term, as a stored table of segments.

    Terms are runs of letters and digits, with A to Z lower-cased; a null text has none. Rows
    that share a doc_id are documents of their own.
    """
    counted = docs.select("doc_id", "text", F.size(F.array_remove(F.split("text", BETWEEN), "")).cast("long").alias("n")).filter("n > 0")
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"50 + (50L * n * {documents}L) div {max(total, 1)}L")
    by_length = counted.select(m.alias("m"), "doc_id", "text").repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stratum, ids, words, held = None, [], [], 0
        for batch in batches:
            strata, names = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for group in word_groups(batch.column(2), ALPHANUMERIC):
                for k in range(group.first, group.last):
                    own = group.hashes[group.bounds[k - group.first]:group.bounds[k - group.first + 1]]
                    if ids and (strata[k] != stratum or held + len(own) > SEGMENT_WORDS or len(ids) == SEGMENT_DOCUMENTS):
                        yield _batch([_segment(stratum, ids, words)])
                        ids, words, held = [], [], 0
                    stratum = int(strata[k])
                    ids.append(names[k])
                    words.append(own.copy())
                    held += len(own)
        if ids:
            yield _batch([_segment(stratum, ids, words)])

    with batches_of(docs.sparkSession, DOCUMENTS):
        return Index(stored(by_length.mapInArrow(apply, SEGMENT), "lexical-index"), documents, total)


def _query_terms(queries: DataFrame) -> DataFrame:
    """Each item's distinct terms as hashes: (item, item_id, terms)."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(group.hashes[a:b]).view(np.int64) for group in word_groups(batch.column(1), ALPHANUMERIC)
                     for a, b in zip(group.bounds[:-1], group.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    hashed = queries.select("item_id", "text").mapInArrow(apply, f"item_id {kind}, terms array<long>")
    items = hashed.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    return stored(items.filter(F.size("terms") > 0).select(F.monotonically_increasing_id().alias("item"), "item_id", "terms"), "queries")


def _blocks(items: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    """The items' terms in blocks of bounded size; an item of more terms is a block of its own."""
    block, held = {}, 0
    for row in items.select("item", "terms").toLocalIterator():
        if block and held + len(row.terms) > QUERY_TERMS:
            yield block
            block, held = {}, 0
        block[row.item] = np.array(row.terms, np.int64)
        held += len(row.terms)
    if block:
        yield block


class _Found(NamedTuple):
    """A segment's postings of the terms that are looked for."""

    m: int
    docs: np.ndarray
    term: np.ndarray  # for each run of equal term and number of occurrences, the term's place in the vocabulary
    times: np.ndarray
    spread: np.ndarray
    postings: np.ndarray


def _places(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms stand in the sorted vocabulary, and which of them it has."""
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return place, vocabulary[place] == terms


def _looked_up(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[_Found]:
    for k, m in enumerate(batch.column(0).to_pylist()):
        docs, terms, times, spread, postings = (batch.column(c)[k].values.to_numpy() for c in range(1, 6))
        place, hit = _places(vocabulary, terms)
        yield _Found(m, docs.copy(), place[hit], times[hit].astype(np.int64), spread[hit], postings[np.repeat(hit, spread)])


def _holders(segments: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            place, hit = _places(vocabulary, batch.column(0).flatten().to_numpy())
            np.add.at(held, place[hit], batch.column(1).flatten().to_numpy()[hit])
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    total = np.zeros(len(vocabulary), np.int64)
    counts = segments.select("terms", "spread").mapInArrow(apply, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in counts.toLocalIterator():
        total[row.term] = row.n
    return total


def _search_block(index: Index, items: dict[int, np.ndarray], best: int) -> DataFrame:
    """For each item, the best documents of every task: (item, doc_id, score)."""
    vocabulary = np.unique(np.concatenate(list(items.values())))
    holders = _holders(index.segments, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    places = {item: np.searchsorted(vocabulary, terms) for item, terms in items.items()}

    def visit(found: _Found, worth: np.ndarray, tops: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Score the segment's documents for every item that could gain from them."""
        starts = np.flatnonzero(np.diff(found.term, prepend=-1))
        ends = np.append(starts[1:], len(found.term))
        most = np.zeros(len(vocabulary), np.int64)
        most[found.term[starts]] = worth[ends - 1]  # that of the most occurrences
        at = np.concatenate([[0], np.cumsum(found.spread, dtype=np.int64)])
        single = np.repeat(worth, found.spread)
        lists = {t: slice(a, b) for t, a, b in zip(found.term[starts].tolist(), at[starts].tolist(), at[ends].tolist(), strict=True)}
        for item, terms in places.items():
            scores, ids = tops[item]
            least = int(scores[-1]) if len(scores) == best else 1
            if int(most[terms].sum()) < least:
                continue
            total = np.zeros(len(found.docs), np.int64)
            for term in terms[most[terms] > 0].tolist():
                total[found.postings[lists[term]]] += single[lists[term]]
            near = np.flatnonzero(total >= least)
            if len(near):
                scores, ids = np.concatenate([scores, total[near]]), np.concatenate([ids, found.docs[near]])
                order = np.lexsort((ids, -scores))[:best]
                tops[item] = scores[order], ids[order]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in places}
        everything = (found for batch in batches for found in _looked_up(batch, vocabulary))
        while some := list(islice(everything, VISITED)):
            segments = []
            for found in some:
                worth = weight[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 20 * found.m))
                if len(worth):
                    bound = worth[np.flatnonzero(np.diff(found.term, append=-1))].sum()
                    segments.append((int(bound), found, worth))
            for _, found, worth in sorted(segments, key=lambda s: -s[0]):
                visit(found, worth, tops)
        for item, (scores, ids) in tops.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return index.segments.mapInArrow(apply, "item long, doc_id long, score long")


def search(index: Index, queries: DataFrame, best: int = BEST) -> DataFrame:
    """Each query's highest-scoring documents: (item_id, rank, doc_id, score), equal scores by doc_id.

    A document scores the sum over the query's terms that it holds, each once: the rarer the
    term, the more occurrences and the shorter the document, the more. Queries that share an
    item_id are one, with the terms of all. A query without terms, or whose terms no document
    holds, gives no rows, nor does an empty index.
    """
    items = _query_terms(queries)
    found = None
    for block in _blocks(items):
        with batches_of(queries.sparkSession, SEGMENTS):
            part = stored(_search_block(index, block, best), "search-results")
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = queries.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search(build_index(read(spark, base_dir, "documents")), read(spark, base_dir, "benchmark"))
