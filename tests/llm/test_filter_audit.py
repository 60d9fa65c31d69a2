"""Steps of filters against applying the filters one by one, in every order."""

import re
from itertools import permutations

from tidemark.llm.filter_audit import filter_steps

LONG = " ".join(f"w{k}" for k in range(200))
ROWS = [(1, LONG, "web"), (2, LONG, "web"), (3, LONG, "books"), (4, None, None), (5, "", ""), (6, "AB " * 250, "web"),
        (7, "a # b", "web"), (8, LONG + " $ X" + "Y" * 40, "books"), (9, "a # b", "books"), (10, " \t\n", "web"),
        (11, "éÉ " * 199, "web"), (12, "ok\x0b" * 200, "books"), (13, LONG + "   |", "web"), (14, LONG * 3000, "web")]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (6, 1, 0), (8, None, 1), (9, 1, None), (9, 1, 1), (99, 1, 1)]
FIELDS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(doc_id: int, text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": any((t or "") == text and i < doc_id for i, t, _ in ROWS)}.items() if fails}


def one_by_one() -> dict:
    good, toxic = ({i for i, *marks in LABELS if marks[k] == 1} for k in (0, 1))
    found = {}
    for part in {s or "" for *_, s in ROWS}:
        docs = {i: failed(i, t or "") for i, t, s in ROWS if (s or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(docs)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in docs[i]}
                earlier = sum(name in docs[i] for i in set(docs) - left)
                left -= gone
                total[name] += len(gone)
                found[part, order, step] = [len(left), len(gone), earlier, sum(f == {name} for f in docs.values()),
                                            len(gone & good), len(gone & toxic)]
        for (of, order, step), row in found.items():
            if of == part:
                row.append(total[order[step - 1]])
    return found


def test_steps_equal_filtering_in_every_order(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_steps(docs.selectExpr("*", "1 AS part", "'x' AS failed", "0 AS good"), labels).collect()
    assert {(r.part, r.filter_order, r.step): [r[f] for f in FIELDS] for r in rows} == one_by_one()
    assert len(rows) == 3 * 120 * 5


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, LONG, "a"), (1, LONG, "b"), (1, LONG, "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    removed = {r.part: r.removed for r in filter_steps(docs, labels).filter("filter_order = 'ABCDE' AND step = 5").collect()}
    assert removed == {"a": 1, "b": 1}
    assert filter_steps(docs.limit(0), labels).count() == 0
