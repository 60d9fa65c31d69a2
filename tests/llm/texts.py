"""Small document tables for the tests; every text is made up for them."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    """n words drawn from an invented vocabulary."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(words)}" for _ in range(n)]


def documents(spark, texts, sources=None, first=0):
    """A documents table with ascending ids and a column whose name clashes with those that jobs use inside."""
    rows = [(first + k, t, None, sources[k] if sources else "made", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' as class", "1 as row", "2 as part", "3 as rate")


def saved(spark, folder, **tables) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


ODD = [None, "", " \t\n", "one", "One two", "é ü 漢字 🙂", "x" * 50_000, "same same same same same same same"]
