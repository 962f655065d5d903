"""Quality classifier: regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.labelled import held_out
from cropledger.llm.storage import stored

FEATURES = ("length", "word_length", "word_spread", "capitals", "symbols", "stops", "distinct", "doubled", "line_words")
#: Share of the pooled covariance in each class covariance, and of the mean variance in the result.
POOLED, RIDGE = 0.1, 0.01
#: A class that is rarer than this in the labels still gets this share as its prior.
LEAST_PRIOR = 0.1
#: Bytes whose shares of a text are measured: capitals, symbols, stops.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>!@^~{}[]\\_=+", b".,;:?")
#: Characters added to every text's length, so that a few signs in a short text do not stand out.
DAMPING = 50


def document_statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole text: logs of sizes, square roots of shares. No words: all 0."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    sizes = np.fromiter(map(len, words), float, len(words))
    shares = [(len(text) - len(text.translate(None, some))) / (sizes.sum() + DAMPING) for some in CLASSES]
    distinct = len(set(words)) / len(words) ** 0.9
    doubled = sum(map(bytes.__eq__, words, words[1:])) / (len(words) + DAMPING / 10)
    return [
        np.log1p(len(words)), np.log(sizes.mean()), np.log1p(sizes.std()), *np.sqrt(shares), distinct, np.sqrt(doubled),
        np.log1p(len(words) / (1 + text.count(b"\n"))),
    ]


@dataclass
class ClassDensity:
    """A normal density kept as its mean, the inverse of its Cholesky factor and its log-scale with prior."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(axis=1)


def moments(features: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, mean and scatter of the column ``x`` by ``quality``; tasks send sums, never rows."""
    size = len(FEATURES)

    def add_up(batches):
        sums: dict = {}
        for batch in batches:
            for label, x in batch.groupby("quality")["x"]:
                x = np.column_stack([np.ones(len(x)), np.vstack(x.to_numpy())])
                sums[label] = sums.get(label, 0) + x.T @ x
        yield pd.DataFrame([(k, i, v) for k, s in sums.items() for i, v in enumerate(s.ravel())], columns=["quality", "cell", "value"])

    rows = features.select("quality", "x").mapInPandas(add_up, "quality int, cell int, value double")
    cells = rows.groupBy("quality", "cell").agg(F.sum("value").alias("value")).toPandas()
    found = {}
    for label, part in cells.groupby("quality"):
        table = part.sort_values("cell")["value"].to_numpy().reshape(size + 1, size + 1)
        count, mean = table[0, 0], table[0, 1:] / table[0, 0]
        found[int(label)] = count, mean, table[1:, 1:] - count * np.outer(mean, mean)
    return found


def fit_classes(found: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> dict[int, ClassDensity]:
    """One density per class, its covariance shrunk towards the pooled one and then towards a sphere."""
    total = sum(count for count, _, _ in found.values())
    pooled = sum(scatter for _, _, scatter in found.values()) / max(total, 1) if found else 0
    classes = {}
    for label, (count, mean, scatter) in found.items():
        own = (1 - POOLED) * scatter / count + POOLED * pooled
        own = (1 - RIDGE) * own + (RIDGE * np.trace(own) / len(own) + 1e-6) * np.eye(len(own))
        factor = np.linalg.cholesky(own)
        prior = min(max(count / total, LEAST_PRIOR), 1 - LEAST_PRIOR)
        classes[label] = ClassDensity(mean, np.linalg.inv(factor), float(np.log(prior) - np.log(np.diag(factor)).sum()))
    return classes


def good_probability(classes: dict[int, ClassDensity], rows: np.ndarray) -> np.ndarray:
    """Probability of class 1. With one class or none in the labels, its share there: 0 or 1, or else a half."""
    if set(classes) != {0, 1}:
        return np.full(len(rows), float(next(iter(classes))) if len(classes) == 1 else 0.5)
    gap = classes[0].log_density(rows) - classes[1].log_density(rows)
    return 1 / (1 + np.exp(np.clip(gap, -500, 500)))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` for quality: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted``.

    The classes are learnt from all labelled rows (``labels``: ``doc_id``, ``quality`` 0 or 1) that are
    not held out. A null or empty text is scored like any other, from statistics that are all 0. Texts
    are read once; what follows works on their statistics.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(document_statistics, na_action=None)

    features = stored(docs.select("doc_id", measure(F.col("text").cast("binary")).alias("x")), "document_statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    classes = fit_classes(moments(features.where(~held_out()).join(known, "doc_id")))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(good_probability(classes, np.vstack(rows.to_numpy())) if len(rows) else [], dtype=float)

    scored = features.select("doc_id", held_out().alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
