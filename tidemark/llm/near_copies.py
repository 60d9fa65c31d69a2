"""Link texts that share most of their word runs, with a token-group matrix.

The tokens of a text are its distinct runs of five words. Texts with equal tokens form a
class, and only classes are compared. Two classes can link only if they share one of their
rarest tokens, so the steps are:

1. Count in how many classes each token occurs. Tokens of one class alone are dropped; a
   class that has too many of them to reach the similarity is done.
2. Compare each remaining class with two other classes for each of its rarest tokens. The
   links found connect most similar texts.
3. Partition the classes into groups of similar ones. A class that shares a rare token with a
   group is compared with all classes of it at once, by a matrix of classes and tokens, and
   gets one link to each component that it reaches.

So thousands of copies of one text
cost no more than their number. The result is that of comparing all pairs. Tokens are
known by hashes of 32 bits and more: a pair whose overlap is just one token short links
wrongly with a chance of about one in ten thousand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored
from tidemark.llm.words import shingles, word_groups
from tidemark.operators.components import components

WORDS = 5
PERCENT = 75
#: Tokens counted together in one group, about 50 bytes each while it is sorted.
TOKENS_PER_BUCKET = 1_000_000
#: The size from which a component is a group of its own; smaller ones share groups of about this size.
GROUP_CLASSES = 32
#: Tokens of a group, and of the classes asking it, that meet in one task.
PART_TOKENS = 1 << 20


def token_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's distinct word runs as sorted hashes, and a number for the whole set."""
    for group in word_groups(column):
        for runs in shingles(group, words):
            tokens = np.unique(runs)
            yield int.from_bytes(hashlib.blake2b(tokens.data, digest_size=8).digest(), "little", signed=True), tokens


def classes(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and class (equal for equal sets; null for a text without words) of every row."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(tokens), name if len(tokens) else None) for name, tokens in token_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())],
                ["doc_id", "n_shingles", "class"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_shingles long, class long")


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, their bytes of equal weight side by side, which compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel(), dtype=kind)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)


def _occurrences(docs: DataFrame, words: int, buckets: int) -> DataFrame:
    """Which classes hold which tokens, packed by ranges of tokens: (bucket, tokens, classes)."""
    def pack(names: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(sets)
        owners = np.repeat(np.array(names, np.int64), list(map(len, sets)))
        keys = ((tokens >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        at = _runs(keys >> np.uint64(32)).tolist()
        rows = [(int(keys[a] >> np.uint64(32)), _packed(keys[a:b].astype(np.uint32)), owners[a:b].tobytes())
                for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "tokens", "classes"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, names, sets, held = set(), [], [], 0
        for batch in batches:
            for name, tokens in token_sets(batch.column(0), words):
                if not len(tokens) or name in seen:
                    continue
                seen.add(name)
                names.append(name)
                sets.append(tokens)
                held += len(tokens)
                if held >= TOKENS_PER_BUCKET:
                    yield pack(names, sets)
                    names, sets, held = [], [], 0
        if held:
            yield pack(names, sets)

    return docs.select("text").mapInArrow(apply, "bucket long, tokens binary, classes binary")


def _shared(occurrences: DataFrame, buckets: int) -> DataFrame:
    """The occurrences of tokens that several classes hold, packed by ranges of classes.

    (part, classes, tokens, spread): spread is eight times the binary logarithm of the number of classes with the token.
    """
    def apply(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        tokens = np.concatenate([_unpacked(x, np.uint32) for x in table["tokens"].to_pylist()])
        owners = np.concatenate([np.frombuffer(x, np.int64) for x in table["classes"].to_pylist()])
        order = np.argsort(tokens)
        tokens, owners = tokens[order], owners[order]
        at = _runs(tokens)
        several = np.repeat(np.diff(at) > 1, np.diff(at))
        tokens, owners = tokens[several], owners[several]
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
        tokens, owners = tokens[new], owners[new]
        times = np.diff(_runs(tokens))
        spread = np.repeat(np.minimum(8 * np.log2(times), 255).astype(np.uint8), times)
        wide = spread > 0
        tokens, owners, spread = tokens[wide].astype(np.int64) | (bucket << 32), owners[wide], spread[wide]
        part = owners.view(np.uint64) % np.uint64(buckets)
        order = np.argsort(part, kind="stable")
        at = _runs(part[order]).tolist()
        rows = [(int(part[k[0]]), owners[k].tobytes(), tokens[k].tobytes(), spread[k].tobytes())
                for k in (order[a:b] for a, b in zip(at[:-1], at[1:], strict=True))]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.table([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                        ["part", "classes", "tokens", "spread"])

    return occurrences.groupBy("bucket").applyInArrow(apply, "part long, classes binary, tokens binary, spread binary")


def _candidates(shared: DataFrame, sizes: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Classes that may link to others: (class, n, tokens, rare, rarest).

    tokens holds the shared tokens, shortened to 32 bits; rare those of which one must be
    shared with any partner, once tokens are ordered by how many classes hold them. A partner
    of the same size or more must hold one of the first `rarest` of them. So texts that
    differ in more than that, such as those of one template, do not meet through what they share.
    """
    nothing = F.lit(None)
    own = sizes.select(F.pmod(F.conv(F.hex("class"), 16, 10).cast("decimal(20,0)"), F.lit(buckets)).cast("long").alias("part"),
                       "class", "n", *(nothing.cast("binary").alias(c) for c in ("classes", "tokens", "spread")))
    packed = shared.select("part", nothing.cast("long").alias("class"), nothing.cast("long").alias("n"), "classes", "tokens", "spread")

    def apply(table: pa.Table) -> pa.Table:
        size = {c: n for c, n in zip(table["class"].to_pylist(), table["n"].to_pylist(), strict=True) if c is not None}
        owners, tokens, spread = (np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist() if x is not None] or [np.zeros(0, kind)])
                                  for name, kind in (("classes", np.int64), ("tokens", np.int64), ("spread", np.uint8)))
        order = np.lexsort((tokens, spread, owners))
        owners, tokens = owners[order], tokens[order]
        short = (tokens ^ (tokens >> 32) * 0x9E3779B1).astype(np.int32)
        rows, at = [], _runs(owners).tolist()
        for a, b in zip(at[:-1], at[1:], strict=True):
            n = size[int(owners[a])]
            held = b - a
            need = held - -(-percent * n // 100) + 1
            if need > 0:
                rarest = max(0, held - -(-2 * percent * n // (100 + percent)) + 1)
                rows.append((int(owners[a]), n, short[a:b], tokens[a:a + need], rarest))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = {"class": pa.int64(), "n": pa.int64(), "tokens": pa.list_(pa.int32()), "rare": pa.list_(pa.int64()), "rarest": pa.int64()}
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds))

    return packed.unionAll(own).groupBy("part").applyInArrow(apply, "class long, n long, tokens array<int>, rare array<long>, rarest long")


def _rare(sets: DataFrame, *columns: str) -> DataFrame:
    """A row for each rare token of each class; lead tells whether a partner of the same size or more may be met by it."""
    return sets.select("class", *columns, "rarest", F.posexplode("rare").alias("at", "token")).withColumn("lead", F.col("at") < F.col("rarest")).drop("at", "rarest")


def _similar(common: Column, n: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + other - common)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes that are similar enough."""
    a, b = (sets.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    sized = reduce(lambda t, x: t.join(sets.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.size("tokens").alias(f"s_{x}")), x), "ab", pairs)
    possible = sized.filter(_similar(F.least("s_a", "s_b"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return possible.join(a, "a").join(b, "b").filter(_similar(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _grouped(sets: DataFrame, links: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each class with its component so far and its group: a large component, or small ones of one family together."""
    family = _rare(sets).join(tokens.select("token", "low"), "token").groupBy("class").agg(F.min("low").alias("family"))
    member = (sets.join(components(links).withColumnRenamed("node", "class"), "class", "left").join(family, "class")
              .withColumn("component", F.coalesce("component", "class")))
    whole = member.groupBy("component").agg(F.count("*").alias("size"), F.min("family").alias("family"))
    large = F.col("size") >= GROUP_CLASSES
    small = whole.filter(~large).groupBy("family").agg(F.sum("size").alias("together"))
    part = F.pmod(F.xxhash64("component"), F.ceil(F.col("together") / GROUP_CLASSES))
    group = F.when(large, F.col("component")).otherwise(F.xxhash64("family", part))
    placed = whole.join(small, "family", "left").select("component", "size", group.alias("group"), large.alias("large"))
    members = placed.groupBy("group").agg(F.sum("size").alias("members"))
    return stored(member.drop("family").join(placed.drop("size").join(members, "group"), "component"), "members")


def met(home: DataFrame, asking: DataFrame, key: str, weight: Column, most: int) -> DataFrame:
    """Let the rows of `asking` meet those of `home` with the same key: adds asks, block and slice.

    The rows of a key are dealt over blocks and those that ask over slices, each of about `most`
    in weight; every slice meets every block. Both have the same columns, with a class.
    """
    blocks, slices = (rows.groupBy(key).agg(F.ceil(F.sum(weight) / most).cast("int").alias(name))
                      for rows, name in ((home, "blocks"), (asking, "slices")))
    grid = blocks.join(slices, key)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(1), count))

    def one(count: str) -> Column:
        return F.pmod(F.hash("class"), count) + 1

    staying = home.join(grid, key).select(*home.columns, F.lit(False).alias("asks"), one("blocks").alias("block"), every("slices").alias("slice"))
    visiting = asking.join(grid, key).select(*home.columns, F.lit(True).alias("asks"), every("blocks").alias("block"), one("slices").alias("slice"))
    return staying.unionAll(visiting)


def _links_across_groups(member: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links between components: compare the classes that share a rare token with a group with all of it.

    Of two groups that share a rare token, the classes of the smaller one ask. Both sides are dealt
    out in parts of bounded size, so that a large group is compared in many tasks. A class gets one
    link to each component of a part, since the classes of a component are connected already.
    """
    rare = _rare(member.withColumn("rank", F.struct("members", "group")), "n", "rank", "large").join(tokens.select("token"), "token", "left_semi")
    held = (rare.groupBy("token", F.col("rank").alias("theirs"))
            .agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min(F.when(F.col("lead"), F.col("n"))).alias("low_lead")))
    asks = (F.col("rank") < F.col("theirs")) | (F.col("rank") == F.col("theirs")) & ~F.col("large")
    meets = F.col("lead") & (F.col("high") >= F.col("n")) | (F.col("low_lead") <= F.col("n"))
    near = (100 * F.col("high") >= percent * F.col("n")) & (percent * F.col("low") <= 100 * F.col("n"))
    questions = rare.join(held, "token").filter(asks & meets & near).select("class", F.col("theirs.group").alias("group")).distinct()
    home = member.select("group", "class", "component", "n", F.array_distinct("tokens").alias("tokens"))
    asking = stored(questions.join(home.drop("group"), "class").select(*home.columns), "questions")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, names, component, n = (table[c].to_numpy() for c in ("asks", "class", "component", "n"))
        lists = table["tokens"].combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        here = np.flatnonzero(~asks)
        if not len(here):
            return pa.table({"a": names[:0], "b": names[:0]})
        here = here[np.argsort(component[here], kind="stable")]
        sizes = ends[here + 1] - ends[here]
        starts = np.cumsum(sizes) - sizes
        vocabulary, place = np.unique(np.concatenate([values[ends[k]:ends[k + 1]] for k in here]), return_inverse=True)
        asking, asked = [names[:0]], [names[:0]]
        for k in np.flatnonzero(asks).tolist():
            own = values[ends[k]:ends[k + 1]]
            at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
            shared = np.zeros(len(vocabulary), bool)
            shared[at[vocabulary[at] == own]] = True
            common = np.add.reduceat(shared[place], starts, dtype=np.int64)
            linked = here[(100 * common >= percent * (n[k] + n[here] - common)) & (component[here] != component[k])]
            first = linked[np.flatnonzero(np.diff(component[linked], prepend=component[k]))]
            asking.append(np.full(len(first), names[k]))
            asked.append(names[first])
        return pa.table({"a": np.concatenate(asking), "b": np.concatenate(asked)})

    return met(home, asking, "group", F.size("tokens"), PART_TOKENS).groupBy("group", "block", "slice").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id reachable by links) of every row.

    Two texts link when their common word runs are at least `percent` of their joint ones. A
    text of fewer words is one run; a null text or one without words links to nothing, nor
    do rows without a doc_id get a component. Rows that share a doc_id are one node.
    """
    spark = docs.sparkSession
    named = stored(classes(docs, words), "classes")
    sizes = named.filter("class is not null").groupBy("class").agg(F.min("n_shingles").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TOKENS_PER_BUCKET + 1)
    shared = _shared(_occurrences(docs, words, buckets), buckets)
    sets = stored(_candidates(shared, sizes, percent, buckets), "candidates")
    rare = _rare(sets)
    leader = F.when(F.col("lead"), F.col("class"))
    tokens = rare.groupBy("token").agg(F.min(leader).alias("low"), F.min_by(leader, F.when(F.col("lead"), F.xxhash64("class", "token"))).alias("any"),
                                       F.count("*").alias("times"))
    tokens = stored(tokens.filter("low is not null and times > 1"), "tokens")
    hubs = tokens.select("token", F.explode(F.array("low", "any")).alias("b"))
    pairs = rare.join(hubs, "token").filter("class != b")
    pairs = pairs.select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()
    links = stored(_links(pairs, sets, percent), "near")
    links = links.unionAll(_links_across_groups(_grouped(sets, links, tokens), tokens, percent))
    reached = named.join(components(links).withColumnRenamed("node", "class"), "class", "left")
    reached = stored(reached.withColumn("group", F.coalesce("component", "class")), "reached")
    first = reached.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (reached.join(first, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def distinct(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: one row of each component stays, columns unchanged."""
    found = near_copies(docs, words, percent)
    first = found.filter("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("of"))
    return rows.join(first.withColumnRenamed("doc_id", "kept"), F.col("of").eqNullSafe(F.col("kept")), "left_semi").select("row.*")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many distinct five-word runs it has and the first document of its group of near copies."""
    return near_copies(read(spark, base_dir, "documents"))
