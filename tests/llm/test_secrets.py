"""Secret scans; all credentials here are made up for the tests."""

import hashlib

from tests.llm.texts import ODD, documents, saved
from tidemark.llm import secrets

KEY, HEX = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
CASES = [
    (f"Password = '{HEX}' end", [("assign", 0, 44), ("hex", 12, 44)]),
    ("api_key:abcdef apikey=abcde token: \"q/+=._-1\"", [("assign", 0, 14), ("assign", 28, 44)]),
    (f"é漢🙂 {KEY}! AKIA123", [("access", 4, 24)]),
    (f"x{HEX[:23]} g{HEX[:24]}", [("hex", 26, 50)]),
    ("ſecret=abcdefgh paſſwd=abcdefgh", []),
    ("secret=token=abcdef", [("assign", 0, 19)]),
]


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_every_row_and_place(spark, tmp_path):
    texts = [t for t, _ in CASES] * 2 + ODD
    want = [s for _, s in CASES] * 2 + [[] for _ in ODD]
    base = saved(spark, tmp_path / "in", documents=documents(spark, texts))
    rows = sorted(secrets.document_secrets(spark, base).collect())
    assert [r.spans for r in rows] == [listed(s) for s in want]
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(listed(s).encode()).hexdigest() for s in want]
    for kind in ("assign", "access", "hex"):
        assert [r[f"n_{kind}"] for r in rows] == [sum(k == kind for k, *_ in s) for s in want]


def test_only_unseen_contents_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([("a", f"token={HEX}"), (None, "token=zzzzzz"), ("b", None)], "path string, text string")
    assert secrets.findings_by_path(first, ledger).count() == 3
    again = first.unionAll(spark.createDataFrame([("moved", f"token={HEX}"), ("c", "new")], "path string, text string"))
    found = {r.path: len(r.findings) for r in secrets.findings_by_path(again, ledger).collect()}
    assert found == {"a": 2, None: 1, "b": 0, "moved": 2, "c": 0}
    assert spark.read.parquet(ledger).groupBy("blob", "rules").count().agg({"count": "max"}).first()[0] == 1


def test_empty_history(spark, tmp_path):
    none = spark.createDataFrame([], "path string, text string")
    assert secrets.findings_by_path(none, str(tmp_path / "ledger")).collect() == []
