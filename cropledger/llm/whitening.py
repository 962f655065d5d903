"""Whitening of embeddings: principal components from an incremental eigendecomposition, refined on Spark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.storage import stored

#: Vector entries become whole numbers in units of one over this.
SCALE = 256
#: Components that a whitened vector keeps.
COMPONENTS = 4
#: Spectra joined by one task.
FAN_IN = 16
SPECTRUM = "part bigint, n bigint, sums array<bigint>, values array<double>, vectors array<double>"
#: Parts of the largest variance below which a direction counts as having none.
FLAT = 1e-12


class Spectrum:
    """Eigenvalues and eigenvectors of the scatter of the rows seen so far about their mean."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def update(self, row: np.ndarray) -> None:
        """Add the square of ``row`` (its outer product with itself) to the scatter.

        In the present basis this is a diagonal matrix plus one square. Its eigenvalues are the roots of the
        secular equation 1 + sum(z**2 / (values - root)) = 0, with one root between any two neighbouring values.
        """
        z = row @ self.vectors
        tiny = 1e-15 * max(self.values[-1], z @ z, 1e-300)
        # Deflation: within equal eigenvalues the basis is turned so that one vector takes all of z, and
        # eigenpairs that z does not touch stay as they are.
        for i in np.flatnonzero(np.diff(self.values) <= tiny):
            length = np.hypot(z[i], z[i + 1])
            if length > 0:
                turn = np.array([[z[i + 1], z[i]], [-z[i], z[i + 1]]]) / length
                self.vectors[:, i : i + 2] = self.vectors[:, i : i + 2] @ turn
                z[i], z[i + 1] = 0.0, length
        live = np.flatnonzero(z * z > tiny)
        if not len(live):
            return
        d, z = self.values[live], z[live]
        gaps = np.append(np.diff(d), z @ z)

        # Each root is sought by its distance from the nearer pole, which keeps the small differences exact.
        poles = d - d[:, None]
        middle = 1 + (z * z / (poles - gaps[:, None] / 2)).sum(axis=1)
        upper = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
        poles -= np.where(upper, gaps, 0)[:, None]
        low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, np.where(middle < 0, gaps, gaps / 2))
        for _ in range(60):
            at = (low + high) / 2
            with np.errstate(divide="ignore", invalid="ignore"):
                below = 1 + (z * z / (poles - at[:, None])).sum(axis=1) < 0
            low, high = np.where(below, at, low), np.where(below, high, at)
        apart = poles - ((low + high) / 2)[:, None]
        apart = np.where(apart == 0, -np.finfo(float).tiny, apart)

        # The z for which these roots are exact: with it the new eigenvectors are orthogonal.
        others = d - d[:, None] + np.eye(len(d))
        exact = np.sqrt(np.abs(np.exp(np.log(np.abs(apart)).sum(axis=0) - np.log(np.abs(others)).sum(axis=0))))
        turn = (np.copysign(exact, z) / apart).T
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, live] = self.vectors[:, live] @ turn
        self.values[live] = d - np.diagonal(apart)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def join(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` further vectors with these ``sums``, whose scatter about their mean is that of ``rows``."""
        if self.n and n:
            shift = sums / n - self.sums / self.n
            rows = np.vstack([rows, shift * np.sqrt(self.n * n / (self.n + n))])
        for row in rows:
            self.update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, block: np.ndarray) -> None:
        """Take in the vectors ``block``. A tall block is first reduced to as many rows with the same scatter as a vector has entries."""
        centred = block - block.mean(axis=0)
        self.join(len(block), block.sum(axis=0), np.linalg.qr(centred, mode="r") if len(block) > block.shape[1] else centred)

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "sums": [self.sums], "values": [self.values], "vectors": [self.vectors.ravel()]})


def _spectra(vectors: DataFrame, size: int) -> DataFrame:
    """One spectrum per task."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spectrum, part = Spectrum(size), 0
        for batch in batches:
            if len(batch):
                part = int(batch["part"].iat[0])
                spectrum.add(np.stack(batch["x"]))
        if spectrum.n:
            yield spectrum.row(part)

    return vectors.select(F.spark_partition_id().alias("part"), "x").mapInPandas(summarize, SPECTRUM)


def _joined(spectra: DataFrame) -> DataFrame:
    """Spectra joined in groups, each by one rank-one update per eigenpair."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        total = None
        for row in group.sort_values("part").itertuples():
            size = len(row.sums)
            total = total or Spectrum(size)
            total.join(row.n, row.sums, (row.vectors.reshape(size, size) * np.sqrt(np.maximum(row.values, 0))).T)
        return total.row(group["part"].min() // FAN_IN)

    return spectra.groupBy(F.expr(f"part div {FAN_IN}")).applyInPandas(join, SPECTRUM)


def _mean_products(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors' coordinates in the columns of ``basis``, each vector centred first."""
    size = basis.shape[1]
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                y = (np.stack(batch["x"]) - mean) @ basis
                total += y.T @ y
        yield pd.DataFrame({"at": np.arange(len(upper[0])), "value": total[upper]})

    sums = vectors.select("x").mapInPandas(multiply, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    products = np.zeros((size, size))
    for row in sums:
        i, j = upper[0][row["at"]], upper[1][row["at"]]
        products[i, j] = products[j, i] = row["value"] / n
    return products


@dataclass(frozen=True)
class Whitening:
    """Mean and leading principal components of distinct vectors.

    ``axes`` has a column per component that turns a centred vector into its whitened value; a component without
    variance has nan there. ``error`` is the largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]
    error: float


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the ``embedding`` in whole units, of rows whose vector has entries, all of them finite."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    units = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return rows.where("size(embedding) > 0").where(finite).select("vec_id", units.alias("x"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector ``x`` once; None without vectors.

    Tasks keep the spectrum of their own vectors by rank-one updates, and spectra are joined the same way in
    groups. A last pass over all vectors projects their covariance on the basis found and solves it there
    (Rayleigh-Ritz), which removes the rounding errors of the updates. What reaches one task or the driver has
    the size of the covariance matrix. Vectors of unequal length have no covariance and raise a ValueError.
    """
    fitted = stored(vectors.select("x").distinct(), "distinct_vectors")
    shape = fitted.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if shape["most"] is None:
        return None
    if shape["least"] != shape["most"]:
        raise ValueError(f"vectors have {shape['least']} to {shape['most']} entries")
    spectra = stored(_spectra(fitted, shape["most"]), "spectra")
    while (spectra_left := spectra.limit(2).collect()) and len(spectra_left) > 1:
        spectra = stored(_joined(spectra), "spectra")
    whole = spectra_left[0]

    size, n, sums = shape["most"], whole["n"], np.array(whole["sums"])
    basis = np.array(whole["vectors"]).reshape(size, size)
    values, turn = np.linalg.eigh(_mean_products(fitted, sums / n, basis, n))
    order = np.argsort(-values)[:components]
    values, total = values[order], values.sum()
    flat = values <= FLAT * max(values[0], 0)
    axes = basis @ turn[:, order] / np.sqrt(np.where(flat, 1, values))
    error = np.abs(_mean_products(fitted, sums / n, axes[:, ~flat], n) - np.eye((~flat).sum())).max() if not flat.all() else 0.0
    axes[:, flat] = np.nan
    explained = np.where(flat, 0.0, values / (total if total > 0 else 1))
    return Whitening(n, tuple(sums.tolist()), axes, tuple(explained.tolist()), float(error))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id``, ``x`` and ``whitened`` (array with one value per component; null where there is no variance)."""
    mean = np.array(fit.sums) / fit.n

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ fit.axes) if len(x) else [], dtype=object)

    rows = vectors.select("vec_id", "x", project("x").alias("whitened"))
    return rows.withColumn("whitened", F.transform("whitened", lambda v: F.nanvl(v, F.lit(None).cast("double"))))


def summarize_whitening(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's leading whitened components, one per line.

    Rows whose vector is null, empty, or holds null or non-finite entries are left out; all others are returned,
    repeated ones as often as they occur. ``deviation`` is the squared distance from the mean in units of 1 / ``n``,
    exact, and null if it exceeds a bigint. Vectors with fewer entries than ``components`` have as many components as
    entries. If all vectors are equal, ``whitened`` is null and ``explained`` 0.
    """
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    vectors = whole_vectors(rows)
    fit = fit_whitening(vectors, components)
    if fit is None:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    sums, explained = F.lit(list(fit.sums)), F.lit(list(fit.explained))
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fit.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    found = whiten(vectors, fit).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.error).alias("identity_error"),
    ).select(*columns)
