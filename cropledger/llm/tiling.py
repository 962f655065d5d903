"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.storage import stored

#: Words of the shortest tile, and of the seeds that a document and a test item must share.
MIN_TILE = 5
#: Share of a test item's words that tiles in one document must cover.
MIN_COVERAGE = 0.6
#: Bits of the seed filter sent to every task: 8 MB, however large the benchmark is.
FILTER_BITS = 26
BASE = np.uint64(0x9E3779B97F4A7C15)
#: ASCII signs and white space part words.
SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_codes(text: bytes | None) -> np.ndarray:
    """One 64-bit code per word, without ASCII case and signs."""
    words = (text or b"").lower().translate(SPACED).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(codes: np.ndarray, size: int = MIN_TILE) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words: a polynomial in BASE modulo 2**64."""
    total = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * BASE + codes[i : i + len(total)]
    return total


def tiles(item: np.ndarray, doc: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (start in item, start in doc, length), longest first.

    Each round finds the longest matches of words that are in no tile yet, starting where runs have equal
    Karp-Rabin hashes, and marks those that do not overlap, until none has ``min_tile`` words.
    """
    starts = defaultdict(list)
    for i, code in enumerate(run_hashes(item, min_tile).tolist()):
        starts[code].append(i)
    codes = run_hashes(doc, min_tile)
    shared = np.flatnonzero(np.isin(codes, np.fromiter(starts, np.uint64, len(starts))))
    seeds = [(i, j) for j in shared.tolist() for i in starts[int(codes[j])]]
    free_item, free_doc, found = np.ones(len(item), bool), np.ones(len(doc), bool), []

    def matches(i: int, j: int) -> bool:
        return i < len(item) and j < len(doc) and free_item[i] and free_doc[j] and item[i] == doc[j]

    while True:
        lengths: dict[tuple[int, int], int] = {}
        for i, j in reversed(seeds):
            length = 0
            if matches(i, j):
                length = 1 + lengths.get((i + 1, j + 1), 0)
                while matches(i + length, j + length):
                    length += 1
            lengths[i, j] = length
        longest = max(lengths.values(), default=0)
        if longest < min_tile:
            return found
        for (i, j), length in sorted(lengths.items()):
            if length == longest and free_item[i : i + length].all() and free_doc[j : j + length].all():
                free_item[i : i + length] = free_doc[j : j + length] = False
                found.append((i, j, length))


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a seed in the filter."""
    mixed = codes ^ (codes >> np.uint64(32))
    return mixed >> np.uint64(64 - FILTER_BITS), mixed & np.uint64((1 << FILTER_BITS) - 1)


def _seed_filter(items: DataFrame) -> np.ndarray:
    marks = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for row in items.select("seeds").toLocalIterator():
        for slots in _slots(np.array(row["seeds"], np.int64).view(np.uint64)):
            np.bitwise_or.at(marks, slots >> np.uint64(3), np.uint8(1) << (slots & np.uint64(7)).astype(np.uint8))
    return marks


def contaminated(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold test items: ``doc_id``, ``item_id``, ``item_words``, ``n_tiles``, ``coverage``.

    Words are compared without ASCII case and signs. ``coverage`` is the share of the item's words that
    tiles of ``min_tile`` words or more cover, in any order; pairs below ``min_coverage`` are left out. Null and
    empty texts and items of fewer than ``min_tile`` words match nothing. Repeated rows of either table are
    reported as often as they occur. Only documents that pass a filter of all items' seeds leave their
    task; a join on the seeds then finds the items for each.
    """

    @F.pandas_udf("array<bigint>")
    def seeds_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(run_hashes(word_codes(t), min_tile)).view(np.int64), na_action=None)

    items = benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").cast("binary").alias("item_text"))
    items = stored(items.withColumn("seeds", seeds_of("item_text")), "benchmark_seeds")
    marks = docs.sparkSession.sparkContext.broadcast(_seed_filter(items))

    @F.pandas_udf("array<bigint>")
    def seeded(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            codes = run_hashes(word_codes(text), min_tile)
            hit = np.ones(len(codes), bool)
            for slots in _slots(codes):
                hit &= (marks.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            found.append(np.unique(codes[hit]).view(np.int64))
        return pd.Series(found, dtype=object)

    # Called non-deterministic, the function is not run once more for the filter.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    hits = texts.withColumn("seeds", seeded.asNondeterministic()("text")).where(F.size("seeds") > 0)
    hits = stored(hits.withColumn("row", F.monotonically_increasing_id()), "seeded_documents")

    seeds = items.select("item", F.explode("seeds").alias("seed"))
    pairs = hits.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "item").distinct()

    @F.pandas_udf("item_words int, n_tiles int, coverage double")
    def tile(items: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for item, text in zip(items, texts, strict=True):
            item = word_codes(item)
            found = tiles(item, word_codes(text), min_tile)
            rows.append((len(item), len(found), sum(t[2] for t in found) / len(item)))
        return pd.DataFrame(rows, columns=["item_words", "n_tiles", "coverage"])

    both = pairs.join(hits.drop("seeds"), "row").join(items.drop("seeds"), "item")
    tiled = both.select("doc_id", "item_id", tile("item_text", "text").alias("t")).select("doc_id", "item_id", "t.*")
    return tiled.where(F.col("coverage") >= min_coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item. Rows without an id stay."""
    found = stored(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
