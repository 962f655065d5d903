"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.labelled import held_out
from cropledger.llm.ngrams import hashed_ngrams, ngram_counts

NGRAM = 4
BUCKET_BITS = 16
SMOOTHING = 0.5
#: ASCII characters other than letters become spaces.
SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"


def letters_only(text: bytes) -> bytes:
    """Lower-cased words without ASCII digits and signs, with single spaces between and around them."""
    words = text.decode("utf-8", "replace").lower().encode().translate(SPACED).split()
    return b" " + b" ".join(words) + b" "


class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) by language (columns), all languages equally likely at first."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + SMOOTHING
        self.weights = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        if not self.languages or not text or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for grams in hashed_ngrams(letters_only(text), NGRAM, BUCKET_BITS):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every row of ``docs`` (``text``, ``lang``) with a language.

    Only the counts reach the driver: one number per language and bucket.
    """
    rows = ngram_counts(docs.where("lang is not null"), "lang", NGRAM, BUCKET_BITS, letters_only).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its text alone.

    A text that is null or has no letter gets ``und`` and score 0. Ties go to the first language in
    alphabetical order. Repeated rows are predicted alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict(F.col("text").cast("binary")).alias("p")).select("doc_id", "p.*")


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Learn from the rows that are not held out and predict all: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    predicted = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
