"""Hashed byte n-grams of texts and their corpus-wide counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at once, so that a very long text needs little memory beside itself.
SLICE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(text: bytes, size: int, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers below ``2**bits`` of all ``size``-byte windows of ``text`` (up to 8 bytes), in slices."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - size + 1, SLICE):
        part = data[start : start + SLICE + size - 1].astype(np.uint64)
        count = len(part) - size + 1
        value = part[:count].copy()
        for i in range(1, size):
            value <<= np.uint64(8)
            value |= part[i : i + count]
        value *= _MIX
        value >>= np.uint64(64 - bits)
        yield value.astype(np.int64)


def ngram_counts(docs: DataFrame, group: str, size: int, bits: int, prepare) -> DataFrame:
    """Occurrences of every bucket by value of the column ``group``: ``group``, ``bucket``, ``n``.

    ``prepare`` turns the bytes of column ``text`` into the bytes to count. Each task adds up one array
    per group value, so what is shuffled depends on the number of tasks and not on the text.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                total = totals.setdefault(key, np.zeros(1 << bits, np.int64))
                for grams in hashed_ngrams(prepare(text or b""), size, bits):
                    if len(grams) << 3 > len(total):
                        total += np.bincount(grams, minlength=len(total))
                    else:
                        np.add.at(total, grams, 1)
        for key, total in totals.items():
            bucket = np.flatnonzero(total)
            yield pd.DataFrame({"key": key, "bucket": bucket.astype(np.int32), "n": total[bucket]})

    rows = docs.select(F.col(group).alias("key"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"key {kind}, bucket int, n bigint")
    return counted.groupBy("key", "bucket").agg(F.sum("n").alias("n")).withColumnRenamed("key", group)
