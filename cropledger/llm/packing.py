"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: Cost of a sequence of length c is c + c * c / QUADRATIC + FIXED: its tokens, attention and overhead.
QUADRATIC, FIXED = 16384, 32
#: Documents packed together, about.
GROUP_SIZE = 50_000


def sequence_cost(capacity: int) -> float:
    return capacity + capacity * capacity / QUADRATIC + FIXED


def pack(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of every piece, and the capacity of every bin. No piece may exceed the largest capacity.

    Pieces go from long to short, each into the open bin that it fills best. If none has room, a new
    bin opens in the size of least cost: the cost of the sequence less the worth of the free space that
    shorter pieces can still fill, at the cheapest rate per token. At the end every bin shrinks to the
    smallest permitted length that holds its contents.
    """
    capacities = sorted(capacities)
    rate = min(sequence_cost(c) / c for c in capacities)
    tokens_up_to = np.cumsum(np.bincount(lengths, minlength=capacities[-1] + 1) * np.arange(capacities[-1] + 1))
    bins_by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    used: list[int] = []
    sizes: list[int] = []
    placed = np.empty(len(lengths), np.int64)
    free = 0

    def offer(number: int, room: int) -> None:
        if room:
            if room not in bins_by_room:
                bins_by_room[room] = []
                insort(rooms, room)
            bins_by_room[room].append(number)

    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        best = bisect_left(rooms, length)
        if best < len(rooms):
            room = rooms[best]
            number = bins_by_room[room].pop()
            if not bins_by_room[room]:
                del bins_by_room[room], rooms[best]
            free -= length
        else:
            def cost(size: int, length: int = length) -> float:
                fill = min(size - length, max(0, int(tokens_up_to[min(size - length, length)]) - free))
                return sequence_cost(size) - rate * fill

            room = min((c for c in capacities if c >= length), key=cost)
            number = len(used)
            used.append(0)
            sizes.append(room)
            free += room - length
        used[number] += length
        placed[piece] = number
        offer(number, room - length)
    return placed, np.array([capacities[bisect_left(capacities, u)] for u in used], np.int64)


def pack_documents(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, group_size: int = GROUP_SIZE, tokens: Column | None = None
) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``text``) into sequences.

    ``tokens`` counts a row's tokens; by default each word is one. A row longer than the largest capacity
    is cut into pieces of that capacity and a rest. Returns one row per piece: ``doc_id``,
    ``first_token``, ``n_tokens``, ``sequence_id``, ``position`` (tokens before it in the sequence) and
    ``capacity``. Null and empty texts have no tokens and give no row. Repeated rows are packed as often
    as they occur. Hashes deal the pieces into groups that are packed apart, so only ids and lengths are
    shuffled and no task grows with the corpus.
    """
    largest = max(capacities)
    total = (F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens).cast("bigint")
    groups = 1 + docs.count() // group_size
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(largest).cast("bigint"))
    pieces = docs.select("doc_id", total.alias("total")).where("total > 0").select("doc_id", "total", F.explode(starts).alias("first_token"))
    dealt = pieces.select(
        F.pmod(F.xxhash64("doc_id", "total", "first_token"), F.lit(groups)).alias("batch"),
        "doc_id",
        "first_token",
        F.least(F.lit(largest), F.col("total") - F.col("first_token")).alias("n_tokens"),
    )

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "first_token"], ascending=[False, True, True], kind="stable")
        number, sizes = pack(rows["n_tokens"].to_numpy(), capacities)
        rows["sequence_id"] = (rows["batch"].to_numpy() << 32) + number
        rows["position"] = rows.groupby("sequence_id")["n_tokens"].cumsum() - rows["n_tokens"]
        rows["capacity"] = sizes[number]
        return rows[["doc_id", "first_token", "n_tokens", "sequence_id", "position", "capacity"]]

    schema = "doc_id bigint, first_token bigint, n_tokens bigint, sequence_id bigint, position bigint, capacity bigint"
    return dealt.groupBy("batch").applyInPandas(pack_group, schema)
