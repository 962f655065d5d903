"""Spelling variants: words one letter apart, grouped under the most frequent form."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.llm.storage import stored

#: Runs of letters in Latin-1; other characters part words.
RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
#: One of so many occurrences, chosen by hash, loses a letter: a bit of noise that stands for typing errors.
NOISE = 199
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least so many times as frequent as its variant.
RATIO = 5
#: Words counted in a task before it passes them on.
HELD_WORDS = 1 << 19


def words_of(doc_id: int, text: bytes) -> Iterator[tuple[bytes, int]]:
    """Words of a Latin-1 text and how often they occur. A document misspells a word the same way throughout."""
    start = zlib.crc32(b"%d:" % doc_id)
    for run, times in Counter(RUN.findall(text.lower())).items():
        if len(run) >= MIN_LENGTH:
            noise = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
            if noise % NOISE == 0:
                at = noise % len(run)
                run = run[:at] + run[at + 1 :]
            if len(run) >= MIN_LENGTH:
                yield run, times


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all frequent words of at least six letters in whole texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def release() -> pd.DataFrame:
            found = pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})
            held.clear()
            return found

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for word, times in words_of(doc_id, text.encode("latin-1", "replace")):
                    held[word] += times
                if len(held) >= HELD_WORDS:
                    yield release()
        if held:
            yield release()

    rows = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    return rows.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _node(path: Column) -> Column:
    """Number of the trie node that ``path`` leads to: a hash of the path, so that no table of nodes is looked up."""
    return F.xxhash64(path)


def node_pairs(words: DataFrame) -> DataFrame:
    """Entries of the pair dictionary: ``prefix`` and ``suffix`` node, ``skipped`` letter, ``word``, ``n``.

    A word of length L enters under L + 1 pairs whose paths make up the word, and under L pairs whose paths leave out
    one letter. ``first`` marks skips whose letter differs from the one before: within a run of equal letters, any skip
    gives the same shorter word.
    """
    word, length = F.col("word"), F.length("word")

    def entry(i: Column, skipped: int) -> Column:
        letter = F.substring(word, i + 1, F.lit(1))
        return F.struct(
            _node(F.substring(word, F.lit(1), i)).alias("prefix"),
            _node(F.substring(word, i + 1 + skipped, length)).alias("suffix"),
            F.lit(bool(skipped)).alias("skipped"),
            ((i == 0) | (letter != F.substring(word, i, F.lit(1)))).alias("first"),
        )

    splits = F.transform(F.sequence(F.lit(0), length), lambda i: entry(i, 0))
    skips = F.transform(F.sequence(F.lit(0), length - 1), lambda i: entry(i, 1))
    return words.select("word", "n", F.explode(F.concat(splits, skips)).alias("e")).select("e.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (struct of ``n`` and ``word``) of all words with another one letter away.

    Words under one pair of nodes are neighbours: two that skip a letter there differ in it, and one that skips a letter
    gives the one that has none there. A pair holds at most one word per letter of the alphabet, so its list is short.
    """
    entries = F.struct("word", "n", "skipped", "first").alias("entry")
    groups = node_pairs(words).groupBy("prefix", "suffix").agg(F.collect_list(entries).alias("entries")).where("size(entries) > 1 and exists(entries, e -> e.skipped)")

    def near(one: Column) -> Column:
        def linked(other: Column) -> Column:
            replaced = one["skipped"] & other["skipped"]
            shorter = (one["skipped"] & ~other["skipped"] & one["first"]) | (~one["skipped"] & other["skipped"] & other["first"])
            return (one["word"] != other["word"]) & (replaced | shorter) & (F.levenshtein(one["word"], other["word"]) == 1)

        # The most frequent comes first, then the first in the order of code points.
        return F.transform(F.filter("entries", linked), lambda e: F.struct((-e["n"]).alias("less"), e["word"].alias("word")))

    found = groups.select(F.explode(F.transform("entries", lambda e: F.struct(e["word"].alias("word"), near(e).alias("near")))).alias("e")).select("e.*").where("size(near) > 0")
    return found.select("word", F.size("near").alias("near"), F.array_min("near").alias("best")).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    ).select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``form`` from each word ends.

    Each step doubles the length of the chains followed. Forms grow at least five times as frequent at every link, so
    that counts of 64 bits allow chains of 27 links and five steps suffice.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if not found.where("moved").head(1):
            return found.drop("moved")
        found = found.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs`` (``doc_id``, ``text``) with the form it is a variant of.

    Returns ``word``, ``form`` (the most frequent word one letter away, if at least five times as frequent as the word;
    else null), ``root`` (the end of the chain of forms), ``n``, ``n_near`` (how many words are one letter away) and
    ``form_n``. Ties go to the first word in the order of code points. Null and empty texts and rows without an id have no
    words; repeated rows count each time. A table without frequent words gives no rows.
    """
    words = stored(vocabulary(docs), "words")
    near = words.join(near_words(words), "word", "left").withColumn("frequent", F.col("best.n") >= RATIO * F.col("n"))
    linked = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(F.col("frequent"), F.col(c)).alias(a) for c, a in (("best.word", "form"), ("best.n", "form_n"))]), "word_forms")
    ends = roots(linked.where("form is not null"))
    return linked.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
