"""Near copies against a comparison of all pairs."""

import re
from itertools import combinations

from tests.llm.texts import ODD, documents, prose
from tidemark.llm import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {k: (len(s), r) for k, (s, r) in enumerate(zip(sets, root, strict=True))}


def family(seed, size, copies):
    """A text and copies with a growing number of changed words, so that links lie on both sides of the bound."""
    base = prose(seed, size, 10_000)
    for k in range(copies):
        text = list(base)
        for at in range(k):
            text[(at * 37 + k) % size] = f"new{seed}-{k}-{at}"
        yield " ".join(text)


def found(table):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in table.collect()}


def test_equals_all_pairs(spark):
    texts = [*ODD, *ODD, "ONE two"]
    for seed in range(12):
        texts += family(seed, 60 + 40 * seed, 8)
    texts += [" ".join(prose(99, 50, 10_000) + prose(k, 10, 10_000)) for k in range(60)]
    assert found(near_copies.near_copies(documents(spark, texts))) == expected(texts)


def test_texts_of_one_template(spark):
    """Most share just too little to link; a few longer and shorter ones do link."""
    base = prose(7, 100, 10_000)
    texts = [" ".join(base + prose(100 + k, 10 + k % 12, 10_000)) for k in range(90)]
    texts += [" ".join(base[k:]) for k in range(0, 40, 5)]
    assert found(near_copies.near_copies(documents(spark, texts))) == expected(texts)


def test_many_copies_that_change_step_by_step(spark):
    base = prose(5, 120, 10_000)
    texts = []
    for k in range(150):
        base = [*base[:k % 120], f"step{k}", *base[k % 120 + 1:]]
        texts.append(" ".join(base))
    assert found(near_copies.near_copies(documents(spark, texts))) == expected(texts)


def test_one_link_to_each_component(spark):
    """A class that is like every text of a large group needs only one link to it."""
    large = [(1, c, 1, 4, [1, 2, 3, 4], [7], 1, 40, True) for c in range(1, 41)]
    member = spark.createDataFrame([*large, (2, 99, 99, 4, [1, 2, 3, 4], [7], 1, 1, False)], "group long, class long, component long, n long, "
                                   "tokens array<int>, rare array<long>, rarest long, members long, large boolean")
    links = near_copies._links_across_groups(member, spark.createDataFrame([(7,)], "token long"), 75).collect()
    assert [(r.a, r.b in range(1, 41)) for r in links] == [(99, True)]


def test_empty_table_and_rows_without_id(spark):
    none = documents(spark, [])
    assert near_copies.near_copies(none).collect() == []
    rows = documents(spark, ["a b c d e f", "a b c d e f"]).selectExpr("cast(null as long) as doc_id", "text")
    assert [r.component_id for r in near_copies.near_copies(rows).collect()] == [None, None]


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", "other words here", None, ""])
    kept = near_copies.distinct(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
