"""Score the quality of documents with supervised subword embeddings.

Every word and every byte n-gram of a text has a learned vector, found by hashing. Their
mean goes through a softmax over the two labels. The vectors are trained with stochastic
gradient descent in numpy on a bounded sample of labelled documents; for scoring, each
vector is reduced once to what it adds to the difference of the two outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.grams import gram_buckets, held_out, spans
from tidemark.llm.tables import read
from tidemark.llm.words import run_hashes

#: Labelled documents to learn from, and the longest text among them; this bounds the sample.
SAMPLE_DOCUMENTS = 6000
SAMPLE_CHARACTERS = 20_000
ACCEPTED = 0.3

BITS, SIZES, DIMENSIONS, EPOCHS, RATE = 17, (2, 4), 8, 6, 0.5


def features(data: np.ndarray) -> np.ndarray:
    """Buckets of a text's byte n-grams, words, and repeats.

    Words are runs between spaces and control characters. A word that equals the one before
    it also counts in bucket 0, so that the model learns what repetition says.
    """
    inside = np.concatenate([[False], data > 32, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    words = (run_hashes(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    repeats = np.zeros(int((words[1:] == words[:-1]).sum()), np.int64)
    return np.concatenate([words, repeats, *(gram_buckets(data, size, BITS) for size in SIZES)])


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def train(texts: list[str], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """What each bucket adds to the output for label 1 over that for label 0, and the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    outputs, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        buckets, times = np.unique(features(as_bytes(text)), return_counts=True)
        rows.append((buckets, (times / max(1, times.sum())).astype(np.float32)))
    steps, done = max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            buckets, share = rows[k]
            rate = np.float32(RATE * (1 - done / steps))
            mean = share @ vectors[buckets]
            out = np.exp((z := mean @ outputs + bias) - z.max())
            wrong = out / out.sum()
            wrong[labels[k]] -= 1
            vectors[buckets] -= rate * len(buckets) ** 0.5 * np.outer(share, outputs @ wrong)
            outputs -= rate * np.outer(mean, wrong)
            bias -= rate * np.float32(0.1) * wrong
            done += 1
    return vectors @ (outputs[:, 1] - outputs[:, 0]), float(bias[1] - bias[0])


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """The probability of label 1; a text without features gets that of the bias alone."""
    total, n = 0.0, 0
    for part in spans(as_bytes(text), max(SIZES) - 1):
        found = features(part)
        total, n = total + float(weights[found].sum(dtype=np.float64)), n + len(found)
    return float(1 / (1 + np.exp(-np.clip(total / max(1, n) + bias, -50, 50))))


def sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[int]]:
    """At most `most` labelled texts outside the held-out fifth, the same in every run."""
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    rows = (docs.select("doc_id", "text").filter(F.length("text") <= SAMPLE_CHARACTERS)
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "quality", "text").limit(most).collect())
    return [r.text for r in rows], [r.quality for r in rows]


def scored(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id and score of every row; null and empty texts are scored by the bias."""
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(text, *model.value) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double")


def accepted(docs: DataFrame, labels: DataFrame, least: float = ACCEPTED) -> DataFrame:
    """The documents whose score is at least `least`, columns unchanged."""
    model, at = docs.sparkSession.sparkContext.broadcast(train(*sample(docs, labels))), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [score(text, *model.value) >= least for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether it passes."""
    docs = read(spark, base_dir, "documents")
    found = scored(docs, *train(*sample(docs, read(spark, base_dir, "labels"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
