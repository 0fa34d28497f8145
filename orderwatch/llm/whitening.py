"""Whitening of vectors: components of equal variance that don't correlate.

The principal components come from a QR decomposition of the centred rows, not
from their covariance, which would lose half the digits. Shifted CholeskyQR finds
R in passes over the rows: each one sums the Gram matrix of the rows as far as
they are orthogonal, and its Cholesky factor makes them more so. The first one is
shifted, so it works for dependent dimensions too. The singular values of the
composed R are those of the rows. Only matrices of dimensions times dimensions
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3
SMALLEST = 1e-20  # share of the variance below which a component is rounding noise


def finite(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    whole = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows with finite vectors of the most frequent length (the longer, if tied)."""
    rows = vectors.where(finite(vector))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == length["length"]) if length else rows


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def row_totals(vectors: DataFrame, vector: str, part) -> DataFrame:
    """Row by row, the sum over all batches of the matrix that ``part`` makes of
    each. Every task sums its own batches; Spark adds up the tasks' sums entry by entry."""
    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            found = part(_matrix(batch.column(0)))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], ["row", "sums"])

    sums = vectors.select(F.col(vector).cast("array<double>")).mapInArrow(by_task, "row int, sums array<double>")
    entries = sums.select("row", F.posexplode("sums").alias("place", "entry")).groupBy("row", "place").agg(F.sum("entry").alias("entry"))
    return entries.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "entry")))["entry"].alias("sums"))


def _summed(vectors: DataFrame, vector: str, part) -> dict[int, np.ndarray]:
    return {r["row"]: np.array(r["sums"]) for r in row_totals(vectors, vector, part).toLocalIterator()}


def _centred_gram(vectors: DataFrame, vector: str, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    def gram(rows: np.ndarray) -> np.ndarray:
        across = (rows - mean).T
        for factor in factors:
            across = np.linalg.solve(factor.T, across)
        return across @ across.T

    rows = _summed(vectors, vector, gram)
    return np.array([rows[i] for i in range(len(mean))])


def _upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """R with R'R = gram. As much is added to the diagonal as it takes."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram), np.finfo(float).tiny)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: ``n`` rows with ``sums`` per dimension; ``components``,
    one unit vector a row, by falling variance; ``explained``, each one's share."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def moments(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """The number of rows and the sum of each dimension."""
    found = _summed(vectors, vector, lambda rows: np.append(rows.sum(0), len(rows))[None])
    return (int(found[0][-1]), found[0][:-1]) if found else (0, np.zeros(0))


def fit(vectors: DataFrame, count: int = 8, vector: str = "vector") -> Whitening:
    """The first ``count`` components of ``usable`` rows. Dimensions without
    variance give no component, so there may be fewer, or none."""
    n, sums = moments(vectors, vector)
    size = len(sums)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    factors: list[np.ndarray] = []
    for step in range(PASSES):
        gram = _centred_gram(vectors, vector, sums / n, factors)
        if not step and not gram.any():
            return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0))
        rounding = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2
        factors.append(_upper_factor(gram, 0 if step else min(rounding, 1e-3) * np.trace(gram)))
    whole = np.eye(size)
    for factor in factors:
        whole = factor @ whole
    _, singular, components = np.linalg.svd(whole)
    variances = singular**2 / n
    explained = variances / variances.sum()
    kept = explained[:count] > SMALLEST
    return Whitening(n, sums, components[:count][kept], variances[:count][kept], explained[:count][kept])


def whiten(vectors: DataFrame, found: Whitening, vector: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``: the centred vector along each component,
    over the component's standard deviation."""
    mean, across = found.sums / max(found.n, 1), (found.components / np.sqrt(found.variances)[:, None]).T

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(column.to_numpy()) - mean) @ across) if len(column) else [])

    return vectors.withColumn("whitened", project(F.col(vector).cast("array<double>")))


def identity_error(vectors: DataFrame, vector: str = "whitened") -> float:
    """The largest absolute entry of the vectors' covariance minus the identity."""
    n, sums = moments(vectors, vector)
    return float(np.abs(_centred_gram(vectors, vector, sums / n, []) / n - np.eye(len(sums))).max()) if n else 0.0
