"""Group near copies with trees in which similar texts choose the same paths.

A text is known by its distinct pairs of neighbouring words and by a sketch of it: the least
token under each of 128 random orders, which two texts share as often as they are similar. Texts
with equal tokens form a class, and only classes are compared.

A tree begins with all classes in one node. A node picks one or two of the orders at random and
sends each class to a child for each one, named by the class's least token in that order. Thus
similar classes tend to go the same way and others part. Small nodes are compared exhaustively
by their sketches, and every pair that may be similar enough is confirmed on the full sets of
tokens. A single tree can part two similar classes; independent trees make that unlikely.

Thousands of near copies of one text never part. Their nodes are left at a fixed depth, where
each class is first compared with two of its node. That joins most of them. Afterwards only
classes of different components are compared, a component at a time, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_copies import met, token_sets
from tidemark.llm.tables import read, stored
from tidemark.llm.words import scramble
from tidemark.operators.components import components

WORDS = 2
PERCENT = 80
ORDERS = 128
#: Sketches of texts at the bound agree in 102 places on average, and in fewer than this with a chance below one in a million.
LEAST_AGREEING = 78
#: Two texts at the bound part in one tree with a chance of 0.42 in four levels and 0.52 in six, in all trees with one below 1 in 30,000.
TREES = 16
DEPTH = 6
SMALL_NODE = 16
#: Sketches, and tokens of full sets, that meet as many others in one task.
BLOCK = 2048
BLOCK_TOKENS = 1 << 20

_FACTORS = np.random.default_rng(12).integers(1, 2**63, ORDERS, np.uint64) | np.uint64(1)


def sketch(tokens: np.ndarray) -> bytes:
    """16 bits of the least token under each order."""
    least = np.array([(tokens * factor).min() for factor in _FACTORS])
    return (scramble(least) >> np.uint64(48)).astype(np.uint16).tobytes()


def sketched(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, class (equal for equal sets, null without words) and sketch of every row."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches = [], [], []
            for name, tokens in token_sets(batch.column(1), words):
                sizes.append(len(tokens))
                names.append(name if len(tokens) else None)
                sketches.append(sketch(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                              pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "class", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_shingles long, class long, sketch binary")


def _sketches(column: pa.Array) -> np.ndarray:
    """Non-null sketches, one in each row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, ORDERS)


def _children(nodes: np.ndarray, sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes below, with the row that goes to each: one order for every node, a second for some.

    On average a node picks 100 / percent orders, so that two classes at the bound keep on
    average one child in common.
    """
    rows = np.arange(len(nodes))
    parts = []
    for pick in (0, 1):
        drawn = scramble(nodes + np.uint64(pick + 1))
        order = (drawn % np.uint64(ORDERS)).astype(np.int64)
        goes = rows if not pick else np.flatnonzero((drawn >> np.uint64(32)) % np.uint64(percent) < 100 - percent)
        value = sketches[goes, order[goes]].astype(np.uint64) | (order[goes].astype(np.uint64) << np.uint64(16))
        parts.append((scramble(nodes[goes] ^ scramble(value + np.uint64(1))), goes))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _branched(table: DataFrame, trees: int, percent: int) -> DataFrame:
    """Send classes one level down: (node, class) from (class, sketch, node), or from the roots if trees is given."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            names, sketches = batch.column(0).to_numpy(), _sketches(batch.column(1))
            starts = ([scramble(np.full(len(batch), k + 1, np.uint64)) for k in range(trees)]
                      or [batch.column(2).to_numpy().view(np.uint64)])
            for nodes in starts:
                below, rows = _children(nodes, sketches, percent)
                yield pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), pa.array(names[rows])], ["node", "class"])

    return table.mapInArrow(apply, "node long, class long")


def _alike(n: np.ndarray, other: np.ndarray, agreeing: np.ndarray, percent: int) -> np.ndarray:
    return (agreeing >= LEAST_AGREEING) & (100 * np.minimum(n, other) >= percent * np.maximum(n, other))


def _pairs_of_small_nodes(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes of one small node whose sketches allow a link."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [], []
            for items in batch.column(0):
                names, sizes, sketches = (items.values.field(k) for k in range(3))
                names, sizes, sketches = names.to_numpy(), sizes.to_numpy(), _sketches(sketches)
                a, b = np.triu_indices(len(names), 1)
                near = _alike(sizes[a], sizes[b], (sketches[a] == sketches[b]).sum(1), percent)
                low.append(np.minimum(names[a], names[b])[near])
                high.append(np.maximum(names[a], names[b])[near])
            if low:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low)), pa.array(np.concatenate(high))], ["a", "b"])

    nodes = members.groupBy("node").agg(F.collect_list(F.struct("class", "n", "sketch")).alias("items"))
    return nodes.select("items").mapInArrow(apply, "a long, b long")


def _grown(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Grow all trees: candidate pairs of small nodes, and the members (node, class) of nodes that stayed large."""
    members = stored(_branched(sets.select("class", "sketch"), TREES, percent), "tree-level")
    pairs = []
    for level in range(1, DEPTH + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        kept = members.join(sizes, "node").join(sets, "class")
        small = kept.filter(F.col("size") <= SMALL_NODE)
        pairs.append(stored(_pairs_of_small_nodes(small, percent).distinct(), "tree-pairs"))
        large = kept.filter(F.col("size") > SMALL_NODE)
        if level == DEPTH:
            return _union(pairs), stored(large.select("node", "class"), "large-nodes")
        members = stored(_branched(large.select("class", "sketch", "node"), 0, percent), "tree-level")
    raise AssertionError("unreachable")


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionAll(table)
    return whole


def _agreeing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sketches allow a link."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                agreeing = (_sketches(batch.column(4)) == _sketches(batch.column(5))).sum(1)
                near = _alike(batch.column(2).to_numpy(), batch.column(3).to_numpy(), agreeing, percent)
                yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(near)) for k in (0, 1)], ["a", "b"])

    a, b = (sets.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "s_a", "s_b").mapInArrow(apply, "a long, b long")


def _hubs(large: DataFrame) -> DataFrame:
    """For each class of large nodes, the first and last classes of its nodes, each once: (class, hubs).

    The nodes that hold one group of near copies mostly begin and end with the same few classes.
    """
    ends = large.groupBy("node").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return large.join(ends, "node").groupBy("class").agg(F.array_union(F.collect_set("low"), F.collect_set("high")).alias("hubs"))


def _pairs_with_hubs(large: DataFrame) -> DataFrame:
    """Each class of a large node with the first and the last of it."""
    pairs = _hubs(large).select("class", F.explode("hubs").alias("hub")).filter("class != hub")
    return pairs.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct()


def _questions(large: DataFrame, sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Which components classes could still link to, by the sketches in their large nodes: (class, component).

    The classes outside a node's largest component are compared with all others of the node. One
    question stands for all classes of a component, which are linked already.
    """
    members = stored(large.join(known, "class").join(sets.select("class", "n", "sketch"), "class"), "large-nodes")
    parts = members.groupBy("node", "component").agg(F.count("*").alias("of"))
    nodes = parts.groupBy("node").agg(F.max(F.struct("of", "component"))["component"].alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    row = ["node", "main", "component", "class", "n", "sketch"]
    home = members.join(nodes, "node").select(*row)

    def compare(table: pa.Table) -> pa.Table:
        names, component, sizes, asks, main = (table[c].to_numpy() for c in ("class", "component", "n", "asks", "main"))
        sketches, here = _sketches(table["sketch"]), np.flatnonzero(~asks)
        asking, asked = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in np.flatnonzero(asks).tolist():
            # Of two components that both ask, the greater one does.
            other = here[(component[here] < component[k]) | (component[here] == main[k])]
            near = np.unique(component[other[_alike(sizes[other], sizes[k], (sketches[other] == sketches[k]).sum(1), percent)]])
            asking.append(np.full(len(near), names[k]))
            asked.append(near)
        return pa.table({"class": np.concatenate(asking), "component": np.concatenate(asked)})

    dealt = met(home, home.filter("component != main"), "node", F.lit(1), BLOCK)
    return dealt.groupBy("node", "block", "slice").applyInArrow(compare, "class long, component long").distinct()


def _full(asked: DataFrame, sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The full sets of tokens of some classes: (class, n, tokens); reads only the texts of their first documents."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(token_sets(batch.column(0), words))
            same = [k for k, (name, _) in enumerate(found) if name == batch.column(1)[k].as_py()]
            yield pa.RecordBatch.from_arrays([pa.array([found[k][0] for k in same], pa.int64()), pa.array([len(found[k][1]) for k in same], pa.int64()),
                                              pa.array([found[k][1].tobytes() for k in same], pa.binary())], ["class", "n", "tokens"])

    first = asked.distinct().join(sets.select("class", "doc_id"), "class")
    texts = docs.select("doc_id", "text").join(first, "doc_id").select("text", "class")
    return stored(texts.mapInArrow(tokens, "class long, n long, tokens binary").dropDuplicates(["class"]), "tokens")


def _links_to_components(questions: DataFrame, sets: DataFrame, known: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) from classes to components that they ask, at most one for each block of a component."""
    member = known.join(questions.select("component").distinct(), "component")
    full = _full(member.select("class").unionAll(questions.select("class")), sets, docs, words)

    def compare(table: pa.Table) -> pa.Table:
        asks, names, sizes = (table[c].to_numpy() for c in ("asks", "class", "n"))
        sets_of = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["tokens"]]
        here = np.flatnonzero(~asks)
        if not len(here):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        starts = np.cumsum([0, *sizes[here][:-1]])
        vocabulary, place = np.unique(np.concatenate([sets_of[k] for k in here]), return_inverse=True)
        found = []
        for k in np.flatnonzero(asks).tolist():
            held = np.isin(vocabulary, sets_of[k], assume_unique=True).astype(np.int64)
            common = np.add.reduceat(held[place], starts)
            near = np.flatnonzero(100 * common >= percent * (sizes[k] + sizes[here] - common))
            found += [(names[k], names[here[near[0]]])] if len(near) else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    home, asking = (rows.join(full, "class").select("component", "class", "n", "tokens") for rows in (member, questions))
    dealt = met(home, asking, "component", F.col("n"), BLOCK_TOKENS)
    return dealt.groupBy("component", "block", "slice").applyInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose full sets of tokens are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                near.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(near, pa.bool_())) for k in (0, 1)], ["a", "b"])

    full = _full(pairs.select(F.explode(F.array("a", "b")).alias("class")), sets, docs, words)
    a, b = (full.select(F.col("class").alias(x), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "tokens_a", "tokens_b").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the least doc_id reachable by links) and kept of every row.

    Two texts link when their common word runs are at least `percent` (80 or more) of their joint
    ones. A text of fewer words is one run; a null text or one without words links to nothing. A
    row without a doc_id links to nothing and is kept. Rows that share a doc_id are told apart by
    their texts. An empty table gives no rows, and other columns are ignored.
    """
    named = stored(sketched(docs, words), "sketches")
    usable = named.filter("class is not null and doc_id is not null")
    sets = stored(usable.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"),
                                              F.min("sketch").alias("sketch")), "classes")
    pairs, large = _grown(sets, percent)
    pairs = stored(pairs.unionAll(_agreeing(_pairs_with_hubs(large), sets, percent)).distinct(), "candidates")
    links = stored(_confirmed(pairs, sets, docs, words, percent), "links")
    known = sets.select("class").join(components(links).withColumnRenamed("node", "class"), "class", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "class")), "components")
    questions = stored(_questions(large, sets, known, percent), "questions")
    links = links.unionAll(_links_to_components(questions, sets, known, docs, words, percent))
    # Classes are linked by their first documents, so the least of a component is its answer.
    first = sets.select("class", "doc_id")
    for end in "ab":
        links = links.join(first.select(F.col("class").alias(end), F.col("doc_id").alias(f"first_{end}")), end)
    reached = components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))).withColumnRenamed("node", "doc_id")
    groups = first.join(reached, "doc_id", "left").select("class", F.coalesce("component", "doc_id").alias("component_id"))
    grouped = named.join(groups, "class", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copy_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its group of near copies by pairs of words, and whether it is the one of it to keep."""
    return near_copies(read(spark, base_dir, "documents"))
