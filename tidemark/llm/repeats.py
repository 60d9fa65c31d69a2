"""Remove passages that occur more than once anywhere in a corpus, byte by byte.

A passage is a run of LENGTH bytes. Each has an anchor: its piece of PIECE bytes with the
least hash. Equal passages have equal anchors in equal places, and neighbouring passages
mostly share theirs, so the corpus is compared by a few anchors instead of all suffixes:

1. Anchors meet by hash. Where the whole neighbourhood of an anchor (all passages that it
   stands for) occurs twice, all of those passages are repeats.
2. Where only the anchor itself recurs, a repeat begins or ends nearby. These
   neighbourhoods are dealt out by ranges of their bytes, cut at the anchor, and both sides
   put in suffix order. Two passages are equal if they agree on both sides far enough, which
   the common lengths of neighbours in the two orders tell for all of them at once.
3. The neighbourhoods of a frequent anchor lie in several ranges. Passages near the anchors
   at a range's ends also meet by hash, one of each kind from every range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.suffix_order import deep_shallow_order, shared_lengths
from tidemark.llm.tables import read, stored
from tidemark.llm.words import RunHasher, text_buffer, text_groups

LENGTH = 200
PIECE = 40
#: Anchors that a task holds before it sends them on, about 100 bytes each.
ANCHORS_HELD = 400_000
#: Neighbourhoods that a task compares with each other, about 1 kB each.
NEIGHBOURHOODS_HELD = 40_000
#: Neighbourhoods whose passages are hashed at a time.
HASHED_TOGETHER = 2_000

_ANCHOR = np.dtype([("piece", "<u8"), ("around", "<u8"), ("doc_id", "<i8"), ("at", "<i8"), ("before", "<u2"), ("after", "<u2"), ("times", "<u2"), ("open", "?")])


def anchors(data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, length: int, piece: int) -> np.ndarray:
    """The anchors of texts that lie side by side in data.

    `at` is an anchor's place in its text; the passages that it stands for start from
    at - before to at - after. `around` is a hash of all their bytes.
    """
    if len(data) < length:
        return np.zeros(0, _ANCHOR)
    hasher, width = RunHasher(data, folded=False), length - piece + 1
    hashes = hasher(slice(0, len(data) - piece + 1), slice(piece, None))
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    seen = 1
    while seen * 2 <= width:
        least, seen = np.minimum(least[:-seen], least[seen:]), seen * 2
    if seen < width:
        least = np.minimum(least[:seen - width], least[width - seen:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.searchsorted(bounds, np.arange(len(place)), "right") - 1
    starts = np.flatnonzero(np.arange(length, len(place) + length) <= bounds[owner + 1])
    if not len(starts):
        return np.zeros(0, _ANCHOR)
    place, owner = place[starts], owner[starts]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
    first, last, at, text = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1], place[new], owner[new]
    found = np.zeros(len(new), _ANCHOR)
    found["piece"], found["around"] = hashes[at], hasher(first, last + length) ^ (at - first).astype(np.uint64)
    found["doc_id"], found["at"], found["times"] = doc_ids[text], at - bounds[text], 1
    found["before"], found["after"] = at - first, at - last
    return found


def _same(found: np.ndarray, *fields: str) -> np.ndarray:
    """Where runs of rows with equal fields begin, and the end."""
    new = np.ones(len(found) + 1, bool)
    new[1:-1] = np.logical_or.reduce([found[f][1:] != found[f][:-1] for f in fields]) if len(found) else False
    return np.flatnonzero(new) if len(found) else np.zeros(1, int)


def _combined(found: np.ndarray) -> np.ndarray:
    """Mark neighbourhoods that recur within a task, so that only one of each must meet others.

    times is then 2 for that one and 0 for the rest, whose passages are known repeats.
    Two different neighbourhoods of an anchor suffice to tell other tasks that it recurs;
    the others are marked open and need not meet in one place.
    """
    found = found[np.lexsort((found["around"], found["piece"]))]
    at = _same(found, "piece", "around")
    several = np.diff(at) > 1
    found["times"] = np.where(np.repeat(several, np.diff(at)), 0, 1)
    found["times"][at[:-1][several]] = 2
    pieces = _same(found[at[:-1]], "piece")
    found["open"][at[:-1]] = np.arange(len(at) - 1) - np.repeat(pieces[:-1], np.diff(pieces)) >= 2
    return found


def _anchor_table(docs: DataFrame, buckets: int, length: int, piece: int) -> DataFrame:
    """All anchors, packed by their hashes, or by those of open neighbourhoods: (bucket, anchors)."""
    def pack(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = _combined(np.concatenate(held))
        key = np.where(found["open"], found["around"], found["piece"])
        to = np.where(found["times"] > 0, key, found["doc_id"].astype(np.uint64)) % np.uint64(buckets)
        order = np.argsort(to, kind="stable")
        at = np.flatnonzero(np.concatenate([[True], np.diff(to[order]) != 0, [True]])).tolist() if len(found) else [0]
        rows = [(int(to[order[a]]), found[order[a:b]].tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "anchors"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last in text_groups(offsets):
                low = offsets[first]
                held.append(anchors(data[low:offsets[last]], offsets[first:last + 1] - low, doc_ids[first:last], length, piece))
                n += len(held[-1])
                if n >= ANCHORS_HELD:
                    yield from pack(held)
                    held, n = [], 0
        if n:
            yield from pack(held)

    return docs.select("doc_id", "text").mapInArrow(apply, "bucket long, anchors binary")


def _meet(anchor_table: DataFrame) -> DataFrame:
    """Anchors that recur: (doc_id, piece, at, before, after, whole, open).

    whole: all passages of the anchor are repeats. open: its neighbourhood is to be compared.
    """
    def apply(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(x, _ANCHOR) for x in table["anchors"].to_pylist()])
        known, found = found[found["times"] == 0], found[found["times"] > 0]
        found = found[np.lexsort((found["around"], found["piece"]))]
        at = _same(found, "piece", "around")
        size = np.diff(at)
        times = np.add.reduceat(found["times"].astype(np.int64), at[:-1]) if len(found) else size
        whole = np.repeat(times > 1, size)
        first = np.zeros(len(found), bool)
        first[at[:-1]] = True
        pieces = _same(found, "piece")
        kinds = np.add.reduceat(first.astype(np.int64), pieces[:-1]) if len(found) else pieces[:-1]
        known_open = np.logical_or.reduceat(found["open"], at[:-1]) if len(found) else found["open"]
        compared = first & (np.repeat(kinds > 1, np.diff(pieces)) | np.repeat(known_open, size))
        kept = whole | compared
        rows = np.concatenate([known, found[kept]])
        flags = [np.concatenate([np.full(len(known), value), flag[kept]]) for value, flag in ((True, whole), (False, compared))]
        return pa.table([pa.array(rows["doc_id"]), pa.array(rows["piece"].copy().view(np.int64)), pa.array(rows["at"]),
                         *(pa.array(rows[c].astype(np.int32)) for c in ("before", "after")), *map(pa.array, flags)],
                        ["doc_id", "piece", "at", "before", "after", "whole", "open"])

    return anchor_table.groupBy("bucket").applyInArrow(
        apply, "doc_id long, piece long, at long, before int, after int, whole boolean, open boolean")


def _neighbourhoods(recurring: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The bytes on both sides of each open anchor: (piece, doc_id, at, before, after, left, right); left is reversed."""
    anchor = F.struct("piece", "at", "before", "after")
    wanted = recurring.filter("open").groupBy("doc_id").agg(F.collect_list(anchor).alias("wanted"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, found = batch.column(1)[row].as_buffer(), batch.column(2)[row].values
                piece, at, before, after = (found.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                data, spots = memoryview(text), list(zip(at.tolist(), before.tolist(), after.tolist(), strict=True))
                left = [bytes(data[a - b:a])[::-1] for a, b, _ in spots]
                right = [bytes(data[a:a - c + length]) for a, _, c in spots]
                doc_ids = np.full(len(at), batch.column(0)[row].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (piece, doc_ids, at, before, after, left, right)],
                                                 ["piece", "doc_id", "at", "before", "after", "left", "right"])

    return docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(
        apply, "piece long, doc_id long, at long, before int, after int, left binary, right binary")


def _suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' order and how much each has in common with the one before it."""
    order = deep_shallow_order(texts)
    return np.array(order, np.int64), shared_lengths(texts, order)


def repeated_starts(levels: list[tuple[np.ndarray, np.ndarray]], before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
    """For each neighbourhood and each distance from a passage's start to the anchor, whether that passage recurs.

    levels: the suffix orders of the left and the right sides.
    """
    flags = np.zeros((len(before), int(before.max()) + 1), bool)
    for distance in range(flags.shape[1]):
        valid = np.flatnonzero((after <= distance) & (distance <= before))
        if len(valid) < 2:
            continue
        group = np.zeros(len(before), np.int64)
        for (order, common), depth in zip(levels, (distance, length - distance), strict=True):
            rank = np.empty(len(before), np.int64)
            rank[order] = np.cumsum(common < depth)
            group = group * (len(before) + 1) + rank
        _, which, times = np.unique(group[valid], return_inverse=True, return_counts=True)
        flags[valid, distance] = times[which] > 1
    return flags


def _passages(left: list[bytes], right: list[bytes], before: np.ndarray, low: np.ndarray, high: np.ndarray,
              length: int) -> tuple[np.ndarray, ...]:
    """The passages whose distance to the anchor is from low to high: neighbourhood, distance and hash of each."""
    data = np.frombuffer(b"".join([part for a, b in zip(left, right, strict=True) for part in (a[::-1], b)]), np.uint8)
    anchor = np.cumsum([0, *(len(a) + len(b) for a, b in zip(left, right, strict=True))])[:-1] + before
    n = np.maximum(high - low + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    distance = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    starts = anchor[row] - distance
    return row, distance, RunHasher(data, folded=False)(starts, starts + length)


def _reach(order: np.ndarray, common: np.ndarray, most: int) -> np.ndarray:
    """The most that each text of a range shares with any other; the range's ends may share all with one outside."""
    reach = np.empty(len(order), np.int64)
    reach[order] = np.maximum(np.concatenate([[most], common[1:]]), np.concatenate([common[1:], [most]]))
    return reach


def in_ranges(neighbourhoods: DataFrame, held: int, *keys: str) -> DataFrame:
    """Deal neighbourhoods out by ranges of the keys, about `held` to a task however many share an anchor."""
    parts = max(neighbourhoods.sparkSession.sparkContext.defaultParallelism, neighbourhoods.count() // held + 1)
    return neighbourhoods.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(parts, *keys, "row").drop("row")


def _with_left_reach(neighbourhoods: DataFrame, length: int, held: int) -> DataFrame:
    """Add `reach`: the most bytes before the anchor that any other neighbourhood of it shares."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            table = pa.Table.from_batches(batches)
            pieces = (table["piece"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8").tobytes()
            left = [pieces[8 * k:8 * k + 8] + text for k, text in enumerate(table["left"].to_pylist())]
            reach = _reach(*_suffix_order(left), length + 8) - 8
            yield from table.append_column("reach", pa.array(reach)).to_batches()

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in neighbourhoods.schema)
    return in_ranges(neighbourhoods, held, "piece", "left").mapInArrow(apply, f"{fields}, reach long")


def _compare(neighbourhoods: DataFrame, length: int, held: int) -> DataFrame:
    """The repeats among passages near open anchors: (doc_id, first, last) of runs of their starts."""
    names = ["doc_id", "first", "last", "piece", "passage", "times"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        at, before, after, doc_ids, piece = (table[c].to_numpy().astype(np.int64) for c in ("at", "before", "after", "doc_id", "piece"))
        left, right = table["left"].to_pylist(), table["right"].to_pylist()
        levels = [_suffix_order(left), _suffix_order(right)]
        flags = repeated_starts(levels, before, after, length)
        edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1] - 1
        nothing = [pa.nulls(len(row), pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids[row]), pa.array(at[row] - high), pa.array(at[row] - low), *nothing], names)

        # Only the first and the last anchor of a range can have neighbourhoods in others.
        # There a passage can recur only if both of its sides are shared with some other.
        order, common = levels[1]
        least, most = np.maximum(after, length - _reach(order, common, length)), np.minimum(before, table["reach"].to_numpy())
        ends = np.flatnonzero(np.isin(piece, piece[order[[0, -1]]]) & (least <= most))
        for k in range(0, len(ends), HASHED_TOGETHER):
            some = ends[k:k + HASHED_TOGETHER]
            row, distance, passage = _passages([left[i] for i in some], [right[i] for i in some], before[some],
                                               least[some], most[some], length)
            known = flags[some[row], distance]
            _, one = np.unique(passage, return_index=True)
            row, start, times = some[row[one]], at[some[row[one]]] - distance[one], 1 + known[one]
            columns = (doc_ids[row], start, start, piece[row], passage[one].view(np.int64), times)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    near = stored(_with_left_reach(stored(neighbourhoods, "neighbourhoods"), length, held), "neighbourhoods")
    found = stored(in_ranges(near, held, "right").mapInArrow(
        apply, ", ".join(f"{name} long" for name in names)), "near-repeats")
    run = F.struct("doc_id", "first", "last")
    across = (found.filter("passage is not null").groupBy("piece", "passage")
              .agg(F.sum("times").alias("times"), F.collect_list(F.when(F.col("times") == 1, run)).alias("runs"))
              .filter("times > 1").select(F.inline("runs")))
    return found.filter("passage is null").select("doc_id", "first", "last").unionAll(across)


def without_repeats(docs: DataFrame, length: int = LENGTH, piece: int = PIECE, held: int = NEIGHBOURHOODS_HELD) -> DataFrame:
    """The runs of bytes to remove from each text: (doc_id, text, runs of (first start, last start)).

    A byte goes if it lies in a run of `length` bytes that also starts anywhere else in the
    corpus, the same text included. All occurrences go, those in repeated rows too. Texts
    that are null or shorter than `length` keep everything, and runs is null for texts
    without repeats. Rows that share a doc_id must share their text; rows without one need not.
    """
    docs = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "doc_id", "text")
    found = _runs_by_key(docs.select(F.col("key").alias("doc_id"), "text"), length, piece, held)
    return docs.join(found.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "runs")


def _runs_by_key(docs: DataFrame, length: int, piece: int, held: int) -> DataFrame:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (32 << 20) + 1)
    recurring = stored(_meet(_anchor_table(docs, buckets, length, piece)), "anchors")
    near = _compare(_neighbourhoods(recurring, docs, length), length, held)
    whole = recurring.filter("whole").select("doc_id", (F.col("at") - F.col("before")).alias("first"), (F.col("at") - F.col("after")).alias("last"))
    return whole.unionAll(near).groupBy(F.col("doc_id").alias("key")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _cut(text: bytes, runs: list[dict[str, int]] | None, length: int) -> tuple[bytes, int]:
    """The text without the bytes of the runs, and how many separate stretches went."""
    kept, done, stretches = [], 0, 0
    for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
        if first > done or not stretches:
            kept.append(text[done:first])
            stretches += 1
        done = max(done, last + length)
    return b"".join([*kept, text[done:]]), stretches


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many bytes repeated passages take, in how many stretches, and a hash of the rest."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode("utf-8")
                kept, stretches = _cut(data, runs, LENGTH)
                out.append((doc_id, len(data), len(data) - len(kept), stretches, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return without_repeats(read(spark, base_dir, "documents")).mapInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
