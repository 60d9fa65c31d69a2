"""Removal of repeated passages against a count of all of them."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD, documents, prose, saved
from tidemark.llm import repeats
from tidemark.llm.suffix_order import deep_shallow_order, shared_lengths

LENGTH = 200


def expected(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    rows = {}
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - LENGTH + 1):
            if times[d[at:at + LENGTH]] > 1:
                gone[at:at + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(1 for a, b in zip(b"\0" + gone, gone, strict=False) if b and not a)
        rows[k] = (len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return rows


def found(spark, folder, texts):
    base = saved(spark, folder, documents=documents(spark, texts))
    return {r.doc_id: tuple(r)[1:5] for r in repeats.document_repeats(spark, base).collect()}


def test_equals_a_count_of_all_passages(spark, tmp_path):
    draw = random.Random(3)
    passages = [" ".join(prose(k, n, 5000)) for k, n in enumerate((30, 45, 60, 80, 300))]
    texts = [t for t in ODD if len(t or "") < 1000] + ["ab" * 300, "ü" * 450, "z" * 199, "z" * 200]
    for k in range(80):
        parts = [" ".join(prose(1000 + k, draw.randrange(5, 80), 5000))]
        for passage in draw.sample(passages, 2):
            cut = draw.randrange(0, 40)
            parts += [passage[cut:], " ".join(prose(2000 + k, draw.randrange(1, 9), 5000))]
        texts.append(draw.choice(["", " ", "é"]).join(parts))
    assert found(spark, tmp_path / "in", texts) == expected(texts)


@pytest.mark.parametrize("extra", [-1, 0, 1])
def test_passages_around_the_least_length(spark, tmp_path, extra):
    passage = " ".join(prose(1, 90, 5000))[:LENGTH + extra]
    texts = [f"#{passage}%", f"!{passage}?"]
    assert found(spark, tmp_path / "in", texts) == expected(texts)


def test_empty_table(spark, tmp_path):
    assert found(spark, tmp_path / "in", []) == {}


def test_repeated_rows_and_rows_without_id(spark):
    passage = " ".join(prose(1, 100, 5000))
    docs = documents(spark, [passage, " ".join(prose(2, 100, 5000)), f"{passage} once"])
    docs = docs.unionAll(docs.filter("doc_id = 1")).withColumn("doc_id", F.expr("nullif(doc_id, 2)"))
    found = repeats.without_repeats(docs).collect()
    assert len(found) == 4 and all(r.runs for r in found)
    assert [max(x["last"] for x in r.runs) + LENGTH for r in found if r.doc_id is None] == [len(passage)]


def test_passage_shared_by_many_different_texts(spark):
    passage = " ".join(prose(1, 90, 5000))[:300]
    texts = [" ".join([*prose(10 + k, 45, 5000), passage, *prose(900 + k, 45, 5000)]) for k in range(400)]
    rows = repeats.without_repeats(documents(spark, texts), held=50).collect()
    got = {}
    for row in rows:
        kept, stretches = repeats._cut(row.text.encode(), row.runs, LENGTH)
        got[row.doc_id] = (len(row.text), len(row.text) - len(kept), stretches, hashlib.sha256(kept).hexdigest())
    assert got == expected(texts)


def test_neighbourhoods_of_one_anchor_are_dealt_to_several_tasks(spark):
    near = spark.range(2000).select(F.lit(b"same anchor").alias("right"), F.col("id").alias("doc_id"))
    sizes = [r["count"] for r in repeats.in_ranges(near, 100, "right").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 300


def test_suffix_order_is_ascending():
    draw = random.Random(1)
    shared = bytes(draw.choices(b"ab", k=60))
    texts = [shared[:draw.randrange(61)] + bytes(draw.choices(b"ab\0", k=draw.randrange(5))) for _ in range(400)]
    order = deep_shallow_order(texts)
    assert sorted(order) == list(range(400)) and [texts[i] for i in order] == sorted(texts)
    common = shared_lengths(texts, order)
    for k in range(1, 400):
        a, b, n = texts[order[k - 1]], texts[order[k]], common[k]
        assert a[:n] == b[:n] and a[n:n + 1] != b[n:n + 1] or a == b
