"""Find passages of benchmark questions and answers in documents with Aho-Corasick automata.

A large benchmark is searched in blocks, one automaton after another, so memory stays flat.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import read
from tidemark.llm.words import ALPHANUMERIC

WINDOW_WORDS = 10
#: Bytes of all windows in one automaton, each up to 50 bytes of memory; a larger benchmark is searched in several.
AUTOMATON_BYTES = 6 << 20
#: Bytes of documents that a task holds while it searches them with one automaton after another.
HELD_BYTES = 32 << 20

#: Lower-cases A to Z and turns every ASCII character outside words into a space.
_PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b] else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class Matcher:
    """An automaton over every window of consecutive words of the given items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = normal_words(text)
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" ".join(words[k:k + window])].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for phrase, ids in owners.items():
            self.automaton.add_word(f" {phrase.decode('latin-1')} ", (phrase.count(b" "), sorted(ids)))
        if owners:
            self.automaton.make_automaton()

    def hits(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """First and last word and item of every window that occurs in the words."""
        if not words or not len(self.automaton):
            return []
        found = list(self.automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
        if not found:
            return []
        ends = np.cumsum([len(w) + 1 for w in words])  # of the space behind each word
        last = np.searchsorted(ends, [end for end, _ in found]).tolist()
        return [(k - more, k, item) for k, (_, (more, ids)) in zip(last, found, strict=True) for item in ids]


def word_runs(hits: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The hit words as maximal runs (first word, word after the last)."""
    runs: list[list[int]] = []
    for first, last, _ in sorted(hits):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + 1)
        else:
            runs.append([first, last + 1])
    return [(a, b) for a, b in runs]


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Where runs of words lie in the original text, in code points, end exclusive."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], ALPHANUMERIC[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(before[starts[a]]), "end": int(before[ends[b - 1]])} for a, b in runs]


def _automata(benchmark: DataFrame, window: int, most: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks whose windows have a bounded size, read one after another.

    A long item is cut into parts that share window - 1 words, so that each window is in one part.
    """
    block, held = [], 0
    rows = benchmark.selectExpr("coalesce(cast(item_id as string), '')", "coalesce(text, '')")
    for item_id, text in rows.toLocalIterator():
        words, first = normal_words(text), 0
        for k in range(max(1, len(words) - window + 1) if words else 0):
            size = sum(map(len, words[k:k + window])) + window + 1
            if held and held + size > most:
                if k > first:
                    block.append((item_id, b" ".join(words[first:k + window - 1]).decode("utf-8")))
                yield block
                block, held, first = [], 0, k
            held += size
        if words:
            block.append((item_id, b" ".join(words[first:]).decode("utf-8")))
    if block:
        yield block


_matchers: dict[tuple[str, int], Matcher] = {}


def _matcher(items: Broadcast, window: int) -> Matcher:
    """The automaton of these items; each Python process keeps only the last one."""
    name, block = items.value
    if (name, window) not in _matchers:
        _matchers.clear()
        _matchers[name, window] = Matcher(block, window)
    return _matchers[name, window]


def _blocks(spark: SparkSession, benchmark: DataFrame, window: int, most: int) -> list[Broadcast]:
    named = []
    for block in _automata(benchmark, window, most):
        name = hashlib.sha256(repr(block).encode("utf-8", "replace")).hexdigest()
        named.append(spark.sparkContext.broadcast((name, block)))
    return named


def _searched(batches: Iterator[pa.RecordBatch], column: int, blocks: list[Broadcast],
              window: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[list[tuple[int, int]], set[str]]]]]:
    """Each batch with the runs of hit words and the items that each of its texts has in all blocks.

    With several blocks, batches are held together so that an automaton is built once for many texts.
    """
    def search(held: list[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[list[tuple[int, int]], set[str]]]]]:
        found = [[([], set())] * len(batch) for batch in held]
        for block in blocks:
            matcher = _matcher(block, window)
            for batch, own in zip(held, found, strict=True):
                for k, text in enumerate(batch.column(column)):
                    hits = matcher.hits(normal_words(text.as_py()))
                    if hits:
                        runs, items = own[k]
                        own[k] = word_runs([*hits, *((a, b - 1, "") for a, b in runs)]), items | {h[2] for h in hits}
            del matcher  # before the next one is built
        yield from zip(held, found, strict=True)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if len(blocks) < 2 or size >= HELD_BYTES:
            yield from search(held)
            held, size = [], 0
    yield from search(held)


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
          automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """What each document shares with the benchmark's items.

    A window is `window` consecutive words of an item; a shorter item is one window. Returns
    for every row of docs: doc_id, n_words, n_hit (words inside any occurrence), items (sorted
    ids) and spans (the hit passages in the original text, in code points). Null or empty
    texts, on either side, have no words and match nothing; repeated rows are kept.
    """
    blocks = _blocks(docs.sparkSession, benchmark, window, automaton_bytes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _searched(batches, 1, blocks, window):
            out = []
            for doc_id, text, (runs, items) in zip(*(c.to_pylist() for c in batch.columns), found, strict=True):
                out.append({"doc_id": doc_id, "n_words": len(normal_words(text)), "n_hit": sum(b - a for a, b in runs),
                            "items": sorted(items), "spans": character_spans(text, runs) if runs else []})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc_id", pa.string() if kind == "string" else pa.int64()), ("n_words", pa.int64()),
                        ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", span)])
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>")


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The documents that share no window of words with the benchmark, columns unchanged."""
    blocks, at = _blocks(docs.sparkSession, benchmark, window, automaton_bytes), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _searched(batches, at, blocks, window):
            yield batch.filter(pa.array([not runs for runs, _ in found], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of the benchmark, and of which items."""
    found = leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "cast(size(items) as long) as n_items",
                            "sha2(array_join(items, ','), 256) as items_sha256", "n_hit > 0 as contaminated",
                            "items", "spans")
