"""Words of whole texts as sequences, compared by rolling hashes over numpy arrays.

Words are runs without ASCII white space, unchanged. Hashes of neighbouring words combine by
doubling: two halves make the whole, so a hash of n words takes about log n steps over the array.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import SparkSession

BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def batches_by_size(spark: SparkSession) -> None:
    """Hand rows to Python by size, so that neither long texts nor many short rows make a bad batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hash(codes: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """The polynomial hash, modulo 2**64, of every ``length`` neighbouring codes."""
    if len(codes) < length:
        return codes[:0]
    if length == 1:
        return codes
    half = length // 2
    part = rolling_hash(codes, half, base)
    joined = part[:-half] * np.uint64(pow(base, half, 1 << 64)) + part[half:]
    return joined if length % 2 == 0 else joined[:-1] * np.uint64(base) + codes[length - 1:]


def rolling_least(codes: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` neighbouring codes."""
    if len(codes) < length:
        return codes[:0]
    if length == 1:
        return codes
    half = (length + 1) // 2
    part = rolling_least(codes, half)
    step = length - half
    return np.minimum(part[:-step], part[step:])
