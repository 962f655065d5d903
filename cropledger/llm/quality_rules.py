"""Quality rules: plain text statistics, then a likelihood ratio of trusted against raw text."""

from __future__ import annotations

import re
from collections import Counter
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.llm.ngrams import hashed_ngrams, ngram_counts

SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
NGRAM = 4
BUCKET_BITS = 16
#: Bits of the filter of trusted ids: 1 MB.
FILTER_BITS = 23
#: Least mean log-likelihood ratio per n-gram, in nats, of a document that is kept.
MIN_SCORE = -0.5
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, score double, kept boolean"
)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside any ``width``-word window that the text holds twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start in compress(range(len(windows)), (times[w] > 1 for w in windows)):
        covered += start + width - max(start, end)
        end = start + width
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, duplicate lines and words in repeated windows."""
    words = text.split()
    characters = len(b"".join(words).decode("utf-8", "replace"))
    return len(words), characters, len(SYMBOLS.findall(text.decode("utf-8", "replace"))), duplicate_lines(text), repeated_words(words)


def folded(text: bytes) -> bytes:
    """The text as the likelihood ratio sees it: white space as single spaces, one at either end."""
    return b" " + b" ".join(text.split()) + b" "


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good.

    Good ids mark slots in a filter of fixed size. Texts whose id falls on no marked slot are dropped as they are
    read, so that only few of the others are shuffled to the join that settles who is good.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << FILTER_BITS))
    good = labels.where("quality = 1").select("doc_id").distinct()
    words = good.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    marks = np.zeros(1 << FILTER_BITS >> 6, np.int64)
    for row in words.collect():
        marks[row["word"]] = row["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        return pd.Series((shared.value[slots.to_numpy() >> 6] >> (slots.to_numpy() & 63) & 1).astype(bool))

    found = docs.where(marked(slot)).join(good.hint("merge"), "doc_id", "left_semi")
    # One task per core: every task that counts n-grams passes on a table of them, however little text it has.
    return found.coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per n-gram bucket, the log of its share in trusted text over its share in all of ``docs``.

    Both multinomials are smoothed with half an occurrence per bucket. Without trusted text (or raw
    text) there is nothing to compare, and every ratio is 0.
    """
    both = docs.select(F.lit(0).alias("side"), "text").unionByName(trusted.select(F.lit(1).alias("side"), "text"))
    counts = np.full((2, 1 << BUCKET_BITS), 0.5)
    for row in ngram_counts(both, "side", NGRAM, BUCKET_BITS, folded).collect():
        counts[row["side"], row["bucket"]] += row["n"]
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return (shares[1] - shares[0]).astype(np.float32) if counts[1].max() > 0.5 else np.zeros(1 << BUCKET_BITS, np.float32)


def quality_verdict(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> Column:
    """A struct for every row of ``docs`` (``text``): its statistics, score and verdict.

    ``base_failed`` holds for fewer than ten words or more than a fifth of them in repeated five-word
    windows. ``score`` is the mean log-likelihood ratio per hashed n-gram between the multinomials of
    ``trusted`` text and of all of ``docs``; ``kept`` asks for no base failure and a score of
    ``min_score`` or more. A null text counts as empty and fails. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))

    @F.pandas_udf(VERDICT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or b""
            stats = text_statistics(text)
            failed = stats[0] < MIN_WORDS or 100 * stats[4] > MAX_REPEAT_PERCENT * stats[0]
            total, count = 0.0, 0
            for grams in hashed_ngrams(folded(text), NGRAM, BUCKET_BITS):
                total += shared.value[grams].sum(dtype=np.float64)
                count += len(grams)
            score = total / max(count, 1)
            rows.append((*stats, failed, score, not failed and score >= min_score))
        return pd.DataFrame(rows, columns=COLUMNS)

    return verdict(F.col("text").cast("binary"))


def judge_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id`` and the fields of ``quality_verdict`` for every row of ``docs``."""
    return docs.select("doc_id", quality_verdict(docs, trusted, min_score).alias("v")).select("doc_id", "v.*")


def drop_low_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdict`` keeps, unchanged."""
    return docs.where(quality_verdict(docs, trusted, min_score)["kept"])
