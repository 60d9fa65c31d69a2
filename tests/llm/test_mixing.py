"""Mixing to target weights."""

import pytest

from tests.llm.texts import ODD, documents, prose, saved
from tidemark.llm import mixing


def targets(sizes):
    """Targets of sources in order, with the excess over three times a size shared again by weight."""
    fixed, total = {}, sum(sizes)
    while True:
        free = {k: (5, 2, 1)[k % 3] for k in range(len(sizes)) if k not in fixed}
        share = {k: w * (total - sum(fixed.values())) / sum(free.values()) for k, w in free.items()}
        over = {k: 3 * sizes[k] for k in free if share[k] > 3 * sizes[k]}
        if not over:
            return [(fixed | share)[k] for k in range(len(sizes))]
        fixed |= over


@pytest.mark.parametrize("sizes", [[10, 2000, 300, 50, 700], [5, 5], [100], [1, 1, 1000], [0, 40, 9]])
def test_targets(spark, sizes):
    rows = [(chr(97 + k), n) for k, n in enumerate(sizes[:-1])] + [(None, sizes[-1])]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long")).collect()
    by = {r.source: r.target for r in found}
    assert [by[s] for s, _ in rows] == pytest.approx(targets(sizes))


def test_words_taken(spark, tmp_path):
    texts = [" ".join(prose(k, 20 + k % 7)) for k in range(900)] + ODD
    sources = [("a", "b", "B", None)[min(3, k % 9 // 2)] for k in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = mixing.mixed_words(spark, saved(spark, tmp_path / "in", documents=docs)).collect()
    assert sorted(r.size for r in rows) == sorted(len((t or "").split()) for t in texts)
    for source in set(sources):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(r.taken <= 3 * r.size and r.source_size == sum(o.size for o in own) for r in own)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.taken // r.size for r in rows if r.taken}
    counted = {r.doc_id: r["count"] for r in mixed.filter("size(split(trim(text), ' ')) > 0 and length(trim(text)) > 2").groupBy("doc_id").count().collect()}
    assert {k: n for k, n in counted.items() if k < 900} == {k: n for k, n in taken.items() if k < 900}


def test_empty_tables(spark):
    assert mixing.mix(documents(spark, [])).collect() == []
    assert mixing.mix(documents(spark, [None, ""])).count() == 0
