"""Byte-pair encoding of texts into token ids with a public vocabulary, and decoding."""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words up to this long are merged side by side, each in a row of these widths; longer ones through a queue.
WIDTHS = (8, 16, 32, 64)
#: Texts encoded together have about this many bytes, unless one text has more.
GROUP_BYTES = 1 << 20
#: Stretches of text whose ids a Python worker remembers.
REMEMBERED = 1 << 18
NEVER = 1 << 30
#: Bytes are written as characters below this code point.
SIGNS = 512
#: Up to a megabyte of text that ends with a whole stretch.
SLICE = re.compile(rb"\S[\s\S]{0,%d}\S*" % GROUP_BYTES)
#: Parts the packed ids of two stretches; the highest byte of an id is never 255.
MARK = b"\xff" * 4


class PairEncoder:
    """Turns UTF-8 texts into token ids and back.

    ``definition`` is the JSON of a tokenizer file whose words are split by a pattern and never hold white
    space, and whose vocabulary has every single byte. The merges within a word are made here. The tokenizers
    library applies the file's other rules where they are intricate, to text outside ASCII.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.rules = Tokenizer.from_str(definition)
        vocabulary: dict[str, int] = model["vocab"]
        self.base = len(vocabulary) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        found = np.array([[vocabulary[x] for x in (left, right, left + right)] for left, right in merges], np.int64).reshape(-1, 3)
        pairs = found[:, 0] * self.base + found[:, 1]
        self.ranks = np.argsort(pairs)
        self.pairs, self.merged = pairs[self.ranks], found[self.ranks, 2]
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        names = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(f"({'|'.join(names)})" if self.added else r"(?!)()")
        self.names = {i: name for name, i in (vocabulary | self.added).items()}
        # Ids of single characters within a word and at its end.
        self.inner, self.final = np.full((2, SIGNS), self.base - 1)
        for sign in map(chr, range(SIGNS)):
            self.inner[ord(sign)] = vocabulary.get(sign, self.base - 1)
            self.final[ord(sign)] = vocabulary.get(sign + (model.get("end_of_word_suffix") or ""), self.base - 1)
        rule = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(f"{rule}|\\n")
        # Letters and signs that the rules turn into one character each, whatever stands beside them.
        self.folded = {c: new for c in range(ord("!"), 0x180) if len(new := self.rules.normalizer.normalize_str(chr(c))) == 1 and not new.isspace()}
        self.written = {ord(c): self.rules.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in {*self.folded.values()} if c.isprintable()}
        self.plain = re.compile("[" + "".join(re.escape(chr(c)) for c, new in self.folded.items() if ord(new) in self.written) + "]+")
        self.known: dict[bytes, bytes] = {}

    def merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if there is none) and result of merging parts that stand side by side."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER), self.merged[at]

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """Rank and result of every merge."""
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))

    def merge_short(self, words: list[str], width: int) -> list[bytes]:
        """Token ids of words of at most ``width`` characters, packed as 32-bit integers.

        Each word is a row of parts and a row of the ranks of neighbouring parts. The least rank of every row
        is merged until none is left: a boundary goes, and the ranks on both sides of the new part change.
        """
        none = self.base - 1
        signs = np.array(words, f"U{width + 1}").view(np.uint32).reshape(-1, width + 1)
        parts = np.where(np.roll(signs, -1, axis=1) > 0, self.inner[signs], self.final[signs])
        ranks = self.merges(parts[:, :-1], parts[:, 1:])[0]
        columns, rows = np.arange(width + 1), np.arange(len(words))
        while len(rows := rows[ranks[rows].min(axis=1) < NEVER]):
            at = ranks[rows].argmin(axis=1)
            merged = self.merges(parts[rows, at], parts[rows, at + 1])[1]
            kept = np.minimum(columns + (columns > at[:, None]), width)
            parts[rows] = np.take_along_axis(parts[rows], kept, 1)
            parts[rows, at] = merged
            ranks[rows] = np.take_along_axis(ranks[rows], np.minimum(kept[:, :-1], width - 1), 1)
            for side in (np.maximum(at - 1, 0), np.minimum(at, width - 1)):
                ranks[rows, side] = self.merges(parts[rows, side], parts[rows, side + 1])[0]
        left = parts != none
        packed = parts[left].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(left.sum(axis=1))
        return [packed[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def merge_long(self, word: str) -> bytes:
        """The same as ``merge_short`` for a word of any length, in time that hardly exceeds its length."""
        ranks = self.by_pair
        parts: list[int | None] = [*self.inner[list(map(ord, word[:-1]))].tolist(), int(self.final[ord(word[-1])])]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))

        def offer(left: int) -> None:
            if left >= 0 and (right := after[left]) < len(parts):
                pair = parts[left] * self.base + parts[right]
                if pair in ranks:
                    heapq.heappush(queue, (ranks[pair][0], left, right, pair))

        queue: list[tuple[int, int, int, int]] = []
        for left in range(len(parts)):
            offer(left)
        while queue:
            _, left, right, pair = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] * self.base + parts[right] != pair:
                continue
            parts[left], parts[right] = ranks[pair][1], None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return array("i", [p for p in parts if p is not None]).tobytes()

    def packed(self, words: Collection[str]) -> dict[str, bytes]:
        """Ids of words whose bytes are written as characters."""
        ids: dict[str, bytes] = {w: self.merge_long(w) for w in words if len(w) > WIDTHS[-1]}
        for shortest, width in zip((0, *WIDTHS), WIDTHS, strict=False):
            if fitting := [w for w in words if shortest < len(w) <= width]:
                ids |= zip(fitting, self.merge_short(fitting, width), strict=True)
        return ids

    def learn_plain(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of stretches that match ``plain`` and hold no special token, all split by one search."""
        words = self.pattern.findall("\n".join(stretches).translate(self.folded))
        written = {w: w if w.isascii() else w.translate(self.written) for w in {*words} - {"\n"}}
        ids = self.packed({*written.values()})
        known = {w: ids[form] for w, form in written.items()} | {"\n": MARK}
        return b"".join(map(known.__getitem__, words)).split(MARK)

    def learn_other(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of any stretches, by the rules as the tokenizers library applies them."""
        split: list[list[str | int]] = []
        for stretch in stretches:
            split.append([])
            for part in self.added_pattern.split(stretch):
                if part in self.added:
                    split[-1].append(self.added[part])
                elif part:
                    split[-1] += [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        ids: dict[str | int, bytes] = {i: array("i", [i]).tobytes() for i in self.added.values()}
        ids |= self.packed({w for found in split for w in found if isinstance(w, str)})
        return [b"".join(map(ids.__getitem__, found)) for found in split]

    def learn(self, new: list[bytes]) -> None:
        """Work out the ids of stretches of text and remember them."""
        plain, other = [], []
        for stretch in new:
            text = stretch.decode("utf-8", "replace")
            (plain if self.plain.fullmatch(text) and not any(a in text for a in self.added) else other).append((stretch, text))
        for group, learn in ((plain, self.learn_plain), (other, self.learn_other)):
            if group:
                self.known |= zip([s for s, _ in group], learn([t for _, t in group]), strict=True)

    def encode_slices(self, slices: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [part.split() for part in slices]
        flat = list(chain.from_iterable(parts))
        ids = list(map(self.known.get, flat))
        if None in ids:
            self.learn(list({s for s, i in zip(flat, ids, strict=True) if i is None}))
            ids = list(map(self.known.__getitem__, flat))
        return [b"".join(ids[a:b]) for a, b in pairwise([0, *accumulate(map(len, parts))])]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Token ids of every text, packed as 32-bit integers; none for null. Long texts are encoded slice by slice."""
        found = self.encode_slices([t if t and len(t) <= GROUP_BYTES else b"" for t in texts])
        for i, text in enumerate(texts):
            if text and len(text) > GROUP_BYTES:
                found[i] = b"".join(self.encode_slices([part[0]])[0] for part in SLICE.finditer(text))
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """Names of the tokens, joined by spaces. Ids outside the vocabulary are left out."""
        return " ".join(filter(None, map(self.names.get, ids)))


@lru_cache(maxsize=1)
def pair_encoder(definition: str) -> PairEncoder:
    """One encoder per Python worker, so that tasks share what it remembers."""
    return PairEncoder(definition)


def _shared(rows: DataFrame, tokenizer_file: str):
    """The tokenizer file, read by the driver (a few MB) and sent to the executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ids ``ids`` (array of int) of every whole text of ``docs``.

    With ``decoded``, also the text that the ids stand for, to see what a model will be given. A null or empty text has
    no tokens, and neither has one of white space. A text of any length, and a word of any length, is encoded whole.
    Repeated rows are returned as often as they occur.
    """
    shared = _shared(docs, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for start, end in pairwise(bounds):
                part = batch.slice(start, end - start)
                packed = encoder.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = np.frombuffer(b"".join(packed), np.int32)
                columns = [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
                if decoded:
                    columns.append(pa.array([encoder.decode(ids[a:b].tolist()) for a, b in pairwise(ends.tolist())], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>" + ", decoded string" * decoded)


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` that the ids stand for. Null ids give an empty text."""
    shared = _shared(encoded, tokenizer_file)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        encoder = pair_encoder(shared.value)
        return pd.Series([encoder.decode(i.tolist() if i is not None else ()) for i in ids], dtype=object)

    return encoded.select("doc_id", "ids", decode("ids").alias("decoded"))


def summarize_encoding(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts encoded and decoded again, as one line per row: the number of tokens and digests of ids and decoded text."""
    return encode_texts(docs, tokenizer_file, decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
