"""Near copies found with trees against a comparison of all pairs."""

import re
from itertools import combinations

from tests.llm.texts import ODD, documents, prose
from tidemark.llm import chosen_paths


def pairs_of_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()


def expected(texts):
    sets = [pairs_of_words(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {k: (len(s), r, k == r) for k, (s, r) in enumerate(zip(sets, root, strict=True))}


def found(table):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in table.collect()}


def changed(seed, size, copies):
    """A text and copies with ever more changed words, on both sides of the bound."""
    base = prose(seed, size, 10_000)
    for k in range(copies):
        text = list(base)
        for at in range(k):
            text[(at * 37 + k) % size] = f"new{seed}-{k}-{at}"
        yield " ".join(text)


def test_equals_all_pairs(spark):
    texts = [*ODD, *ODD, "ONE two"]
    for seed in range(20):
        texts += changed(seed, 60 + 40 * seed, 9)
    texts += [" ".join(prose(99, 50, 10_000) + prose(k, 10, 10_000)) for k in range(60)]
    assert found(chosen_paths.near_copies(documents(spark, texts))) == expected(texts)


def test_large_nodes_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "BLOCK", 20)
    monkeypatch.setattr(chosen_paths, "BLOCK_TOKENS", 2000)
    base, texts = prose(5, 150, 10_000), []
    for k in range(250):
        base = [*base[:k % 150], f"step{k}", *base[k % 150 + 1:]]
        texts.append(" ".join(base))
    texts += [" ".join([*prose(6, 100, 10_000), *prose(k, 12, 10_000)]) for k in range(150)]
    assert found(chosen_paths.near_copies(documents(spark, texts))) == expected(texts)


def test_nodes_with_the_same_ends_give_each_class_two_hubs(spark):
    large = spark.createDataFrame([(node, c) for node in range(30) for c in (1, 5, 9)], "node long, class long")
    assert {r["class"]: sorted(r.hubs) for r in chosen_paths._hubs(large).collect()} == {1: [1, 9], 5: [1, 9], 9: [1, 9]}
    assert {tuple(r) for r in chosen_paths._pairs_with_hubs(large).collect()} == {(1, 5), (1, 9), (5, 9)}


def test_empty_table_and_rows_without_id(spark):
    assert chosen_paths.near_copies(documents(spark, [])).collect() == []
    rows = documents(spark, ["a b c", "a b c", None]).selectExpr("cast(null as long) as doc_id", "text")
    assert [(r.component_id, r.kept) for r in chosen_paths.near_copies(rows).collect()] == [(None, True)] * 3
