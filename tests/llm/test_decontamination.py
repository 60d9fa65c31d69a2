"""Benchmark passages in documents against a search for every window."""

import re

from tests.llm.texts import ODD, documents, prose, saved
from tidemark.llm import decontamination

ITEMS = [("b", " ".join(prose(1, 30))), ("a", " ".join(prose(1, 30)[5:20])), ("short", "What, then?"), ("none", "..."), ("null", None), (None, "only here once")]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def expected(text):
    own = words(text)
    plain, hit, items = [w for *_, w in own], set(), set()
    for item, body in ITEMS:
        asked = [w for *_, w in words(body)]
        for k in range(max(1, len(asked) - 9) if asked else 0):
            window = asked[k:k + 10]
            for at in range(len(plain) - len(window) + 1):
                if plain[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items.add(item or "")
    return len(own), len(hit), sorted(items)


def test_equals_a_search_for_every_window(spark, tmp_path):
    passage = prose(1, 30)
    texts = [*ODD, " ".join(passage[:9]), f"é {'-'.join(passage[3:14]).upper()}!", "so what then", "what thence",
             " ".join([*passage, "x", *passage[10:25]]), "Only, here... ONCE", "what then what then"]
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    base = saved(spark, tmp_path / "in", documents=documents(spark, texts), benchmark=bench)
    rows = sorted(decontamination.benchmark_overlap(spark, base).collect(), key=lambda r: r.doc_id)
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [expected(t) for t in texts]
    for row, text in zip(rows, texts, strict=True):
        assert row.contaminated == (row.n_hit > 0) and row.n_items == len(row["items"])
        assert sum(len(words(text[s.start:s.end])) for s in row.spans) == row.n_hit
    clean = decontamination.without_leaks(documents(spark, texts), bench)
    assert sorted(r.doc_id for r in clean.collect()) == [r.doc_id for r in rows if not r.n_hit]
    blocks = decontamination.leaks(documents(spark, texts), bench, automaton_bytes=10)
    assert {r.doc_id: r.n_hit for r in blocks.collect()} == {r.doc_id: r.n_hit for r in rows}


def test_a_large_benchmark_is_searched_in_small_automata(spark):
    items = [("long", " ".join(prose(5, 3000, 5000))), ("next", " ".join(prose(6, 300, 5000)))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    blocks = list(decontamination._automata(bench, 10, 20_000))
    windows = [[b" ".join(w[k:k + 10]) for _, t in block for w in [decontamination.normal_words(t)] for k in range(len(w) - 9)] for block in blocks]
    assert max(sum(len(w) + 2 for w in block) for block in windows) <= 20_000
    whole = [decontamination.normal_words(t) for _, t in items]
    assert sum(windows, []) == [b" ".join(w[k:k + 10]) for w in whole for k in range(len(w) - 9)]
    texts = [items[0][1], items[1][1], "nothing of it"]
    rows = decontamination.leaks(documents(spark, texts), bench, automaton_bytes=20_000).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in rows} == {0: (3000, ["long"]), 1: (300, ["next"]), 2: (0, [])}


def test_one_automaton_is_kept(spark):
    for block in decontamination._blocks(spark, spark.createDataFrame(ITEMS, "item_id string, text string"), 10, 100):
        decontamination._matcher(block, 10)
    assert len(decontamination._matchers) == 1


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.leaks(documents(spark, []), bench).collect() == []
    assert decontamination.without_leaks(documents(spark, ODD), bench).count() == len(ODD)
