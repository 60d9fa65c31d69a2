"""Ranked search against scoring every document by itself."""

import math
import random
import re

from tests.llm.texts import ODD, documents, prose
from tidemark.llm import ranked_search
from tidemark.llm.tables import batches_of


def terms(text):
    small = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def expected(texts, queries, best):
    docs = {k: terms(t) for k, t in enumerate(texts) if terms(t)}
    total, n = sum(map(len, docs.values())), len(docs)
    held = {}
    for words in docs.values():
        for word in set(words):
            held[word] = held.get(word, 0) + 1
    found = []
    for item, text in queries:
        scores = []
        for k, words in docs.items():
            m = 100 - 50 + 50 * len(words) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * words.count(w) // (1000 * words.count(w) + 20 * m))
                        for w in set(terms(text)) if w in words)
            scores.append((-score, k))
        found += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)]
    return sorted(found)


def rows(table):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in table.collect())


def test_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    texts = [*ODD, *(" ".join(prose(k, int(draw.paretovariate(0.8) * 8) % 3000 + 1, 300)) for k in range(400)), "W1, w2; É-w3 " * 9000]
    texts += texts[20:60]
    queries = [(k, " ".join(prose(1000 + k, 12, 320))) for k in range(30)] + [(40, None), (41, "!"), (42, "unheard"), (43, "É 漢字 W7 w7")]
    table = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "1 as item", "2 as terms")
    index = ranked_search.build_index(documents(spark, texts))
    assert rows(ranked_search.search(index, table, 7)) == expected(texts, queries, 7)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 40)
    assert rows(ranked_search.search(index, table, 50)) == expected(texts, queries, 50)


def test_few_segments_are_read_at_once(spark):
    """Segments are large, so neither Spark nor Python may hold thousands of them."""
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(setting)
    with batches_of(spark, 3):
        assert spark.conf.get(setting) == "3"
    assert spark.conf.get(setting) == before


def test_nothing_to_search_or_to_ask(spark):
    table = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(documents(spark, [None, ""])), table).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(spark, ["one"])), table.limit(0)).count() == 0
