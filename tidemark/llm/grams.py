"""Hashed byte n-grams of texts, and bounded samples to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of a text that are looked at together, which bounds memory for very long texts.
SPAN_BYTES = 1 << 20


def gram_buckets(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bucket (0 to 2**bits - 1) of each run of `size` bytes, at most 7."""
    n = max(0, len(data) - size + 1)
    code = np.full(n, size, np.uint64)
    for k in range(size):
        code = (code << np.uint64(8)) | data[k:k + n]
    return ((code * _FACTOR) >> np.uint64(64 - bits)).astype(np.int64)


def spans(data: np.ndarray, overlap: int) -> list[np.ndarray]:
    """A text's bytes in spans that share `overlap` bytes, so that every n-gram is in one span."""
    return [data[a:a + SPAN_BYTES + overlap] for a in range(0, max(1, len(data)), SPAN_BYTES)]


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
