"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.components import connected_components
from cropledger.llm.storage import stored

HASH_SEED = 42
BITS = 64
#: Hashes whose bits are counted at once; 255 is the most that one byte can count.
BLOCK = 255
LEAF = 48


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats included.

    Only A-Z are lower-cased; words are parted by ASCII white space. A text with fewer words than a
    shingle is one shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    total = np.zeros(BITS, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    for start in range(0, count, BLOCK):
        block = np.fromiter(hashes, np.uint64, min(BLOCK, count - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * total > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint with the 64 bits) of every document."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col).cast("binary")).alias("fingerprint"))


class VantageTree:
    """Vantage-point tree over distinct 64-bit fingerprints under the Hamming distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        vantage = self.points[members[0]]
        distance = np.bitwise_count(self.points[members] ^ vantage)
        cut = min(int(np.median(distance)), int(distance.max()) - 1)
        near = distance <= cut
        return vantage, cut, self._build(members[near]), self._build(members[~near])

    def within(self, point: np.uint64, radius: int, free: np.ndarray) -> np.ndarray:
        """Members marked ``free`` at most ``radius`` bits from ``point``."""
        found, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, np.ndarray):
                node = node[free[node]]
                found.append(node[np.bitwise_count(self.points[node] ^ point) <= radius])
                continue
            vantage, cut, near, far = node
            distance = int(vantage ^ point).bit_count()
            if distance - radius <= cut:
                todo.append(near)
            if distance + radius > cut:
                todo.append(far)
        return np.concatenate(found)


def spanning_links(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Index pairs that connect the same points as all pairs within ``radius`` would, without cycles."""
    tree, free, links = VantageTree(points), np.ones(len(points), bool), []
    for start in range(len(points)):
        if not free[start]:
            continue
        free[start], todo = False, [start]
        while todo:
            at = todo.pop()
            reached = tree.within(points[at], radius, free)
            free[reached] = False
            links += [(at, int(i)) for i in reached]
            todo += reached.tolist()
    return links


def _shard_links(shard: np.ndarray, points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal ``shard`` values: small runs by shifted comparison, large ones by tree."""
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[starts, len(shard)])
    small = np.repeat(sizes <= LEAF, sizes)
    run = np.repeat(np.arange(len(starts)), sizes)
    for step in range(1, min(LEAF, int(sizes.max()))):
        first = np.flatnonzero(small[:-step] & (run[:-step] == run[step:]))
        first = first[np.bitwise_count(points[first] ^ points[first + step]) <= radius]
        yield points[first], points[first + step]
    for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF], strict=True):
        links = np.array(spanning_links(points[start : start + size], radius), int).reshape(-1, 2) + start
        yield points[links[:, 0]], points[links[:, 1]]


def fingerprint_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_distance`` bits apart.

    The bits are cut into ``max_distance + 2`` blocks. Two fingerprints within the distance then agree
    on two whole blocks at least, so each pair of blocks deals the fingerprints into shards that need
    no overlap, and some shard holds both. A vantage-point tree finds the links inside a shard.
    """
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    masks = [np.uint64(x | y).astype(np.int64).item() for x, y in combinations(blocks, 2)]
    shards = F.explode(
        F.array(*[F.struct(F.lit(i).alias("view"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shard")) for i, m in enumerate(masks)])
    )
    dealt = distinct.select("fingerprint", shards.alias("s")).select("s.view", "s.shard", "fingerprint")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["view"] == rows["view"].iat[-1]) & (rows["shard"] == rows["shard"].iat[-1])
            held = rows[last]
            yield from links(rows[~last])
        if held is not None:
            yield from links(held)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) < 2:
            return
        # Views are told apart by mixing their number into the key of a run.
        key = rows["shard"].to_numpy() ^ (rows["view"].to_numpy(np.int64) * np.int64(0x9E3779B97F4A7C1))
        for a, b in _shard_links(key, rows["fingerprint"].to_numpy().view(np.uint64), max_distance):
            if len(a):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.repartition("view", "shard").sortWithinPartitions("view", "shard").mapInPandas(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the least id in the group. Documents without words form one group. Rows without an id take part
    and get the group's least id, which is null only if no row of the group has one. Repeated rows are
    returned as often as they occur. Only fingerprints are shuffled, and copies count once in the search.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = stored(connected_components(fingerprint_links(distinct, max_distance)), "fingerprint_groups")
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group, with all its columns.

    Rows that repeat a kept row's id and text are dropped too; rows without an id stay.
    """
    ids = stored(near_duplicates(docs, shingle_words, max_distance), "near_duplicates").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("kept"), F.count("*").alias("times")
    )
    special = stored(ids.where("not kept or times > 1"), "dropped_or_repeated")
    repeated = special.where("kept").select("doc_id")
    once = docs.join(special.select("doc_id"), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)
