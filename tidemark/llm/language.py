"""Identify languages with error-correcting output codes over hashed n-grams.

Each language has a codeword of bits. For each bit a binary n-gram classifier tells the
languages that have it from those that don't. A text gets the language whose codeword has
the least loss against all the classifiers' margins; if another comes close, the result is
marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.grams import gram_buckets, held_out, spans
from tidemark.llm.tables import read

#: Texts to learn from in each language, about, and the longest among them; this bounds the sample.
SAMPLE_PER_LANGUAGE = 800
SAMPLE_CHARACTERS = 20_000
#: A result is ambiguous when it gets less than this share of the likelihood.
CERTAIN = 0.6
UNDETERMINED = "und"

BITS, SIZES, EPOCHS, RATE = 15, (2, 3), 8, 1.0
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Model(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, each -1 or 1
    weights: np.ndarray  # buckets x bits


def codewords(n: int) -> np.ndarray:
    """Codewords for n languages: every division of a few, else the best separated of many random codes."""
    if n <= 5:
        return _divisions(n)
    length = int(np.ceil(10 * np.log2(n)))
    codes = [np.random.default_rng(seed).choice((-1, 1), (n, length)) for seed in range(200)]
    return min(codes, key=lambda c: int((c @ c.T - 2 * length * np.eye(n, dtype=int)).max()))


def _divisions(n: int) -> np.ndarray:
    """All ways to divide n languages in two, as columns; a single language has one constant bit."""
    columns = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest] or [(1,) * n]
    return np.array(columns).T


def features(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's byte n-grams, A to Z in lower case, span by span."""
    data = _FOLDED[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    for part in spans(data, max(SIZES) - 1):
        yield np.concatenate([gram_buckets(part, size, BITS) for size in SIZES])


def train(texts: list[str], languages: list[str], seed: int = 0) -> Model:
    """One logistic classifier a bit, all trained together with stochastic gradient descent."""
    known = sorted(set(languages))
    codes = codewords(len(known)) if known else np.zeros((0, 1), int)
    weights = np.zeros((1 << BITS, codes.shape[1]), np.float32)
    rows = []
    for text, language in zip(texts, languages, strict=True):
        buckets, times = np.unique(np.concatenate([*features(text)]), return_counts=True)
        share = np.sqrt(times / max(1, times.sum())).astype(np.float32)
        rows.append((buckets, share, codes[known.index(language)].astype(np.float32)))
    random, steps, done = np.random.default_rng(seed), max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            buckets, share, code = rows[k]
            margins = code * (share @ weights[buckets])
            weights[buckets] += np.float32(RATE * (1 - done / steps)) * np.outer(share, code / (1 + np.exp(margins)))
            done += 1
    return Model(known, codes, weights)


def identify(text: str | None, model: Model) -> tuple[str, float]:
    """The language and its share of the likelihood; `und` and 0 for a text without letters."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    times = sum(np.bincount(found, minlength=1 << BITS) for found in features(text))
    buckets = np.flatnonzero(times)
    share = np.sqrt(times[buckets] / max(1, times.sum())).astype(np.float32)
    loss = np.logaddexp(0, -model.codewords * (share @ model.weights[buckets])).sum(axis=1)
    likely = np.exp(loss.min() - loss)
    return model.languages[int(loss.argmin())], float(likely.max() / likely.sum())


def sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """About `per_language` texts of each language outside the held-out fifth, the same in every run."""
    usable = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.length("text").between(1, SAMPLE_CHARACTERS))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = F.lit(False)
    for lang, n in usable.groupBy("lang").count().collect():
        chosen = chosen | ((F.col("lang") == lang) & (draw < per_language / n))
    rows = sorted(usable.filter(chosen).collect(), key=lambda r: (r.doc_id, r.lang, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row; a null text is undetermined."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text, sent.value) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < CERTAIN)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, from a model learned on those outside the held-out fifth."""
    docs = read(spark, base_dir, "documents")
    found = languages(docs, train(*sample(docs)))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
