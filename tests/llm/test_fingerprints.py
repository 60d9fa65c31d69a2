"""Fingerprints, edited texts and the search for alike ones."""

import hashlib

from tests.llm.texts import ODD, documents, saved
from tidemark.llm import fingerprints

PROSE = "The river rose over the old bridge and the town was under water for a week. " \
        "In the morning the people of the village went to a hill with the cattle."


def test_edits_and_neighbours(spark, tmp_path):
    texts = [*ODD, PROSE, PROSE, PROSE.replace("river", "stream"), "漢字🙂é " * 7]
    base = saved(spark, tmp_path / "in", documents=documents(spark, texts, first=5))
    rows = sorted(fingerprints.document_fingerprints(spark, base).collect())
    assert [r.doc_id for r in rows] == list(range(5, 5 + len(texts)))
    whole = [t or "" for t in texts]
    for k, row in enumerate(rows):
        half = len(whole[k]) // 2
        edited = whole[k][:len(whole[k]) - half] + whole[(k + 1) % len(whole)][:half]
        assert (row.n_chars, row.edited_sha256) == (len(whole[k]), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if edited == whole[k]:
            assert row.near_edited == 1 and row.fingerprint == row.edited_fingerprint
    copies = [r for r, t in zip(rows, whole, strict=True) if t == PROSE]
    assert copies[0].fingerprint == copies[1].fingerprint and copies[0].near_next == 1
    assert 0.5 < copies[1].near_next < 1


def test_search_finds_what_comparing_all_finds(spark):
    words = PROSE.split()
    texts = [" ".join(words[k:] + words[:k // 2]) for k in range(14)] + ODD
    signed = fingerprints.fingerprints(documents(spark, texts))
    sets = {r.doc_id: set(r.signatures) for r in signed.collect()}
    want = {(a, b) for a in sets for b in sets if sets[a] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])}
    assert {(r.query_id, r.doc_id) for r in fingerprints.search(signed, signed).collect()} == want


def test_empty_table(spark, tmp_path):
    base = saved(spark, tmp_path / "in", documents=documents(spark, []))
    assert fingerprints.document_fingerprints(spark, base).collect() == []
