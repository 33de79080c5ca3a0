"""Whitening of embeddings with a shifted Cholesky QR factorisation.

The vectors, as whole numbers, are centred and orthogonalised in passes over all
rows.  Each pass sums the products of the rows' entries, factors the sums on the
driver and solves the rows by the factor.  The factors together are the R of a QR
factorisation of the rows, so R's singular values and vectors are theirs.  Only
tables as large as the square of a vector's length reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table, saved

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
PASSES = 3
ROWS_AT_ONCE = 4096
# Sums of entries below this fit a long, whatever the number of rows.
LARGEST = 2.0 ** 30
USABLE = f"coalesce(size(vector) > 0 AND forall(vector, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < {LARGEST}D), false)"


@dataclass
class Whitening:
    """What a fit found: rows, sums by dimension, components by falling variance, and each one's share of all variance."""

    rows: int
    sums: list[int]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.rows, self.sums)


def _centred(x: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    """``x - sums / rows``; the whole part is taken off in whole numbers, which loses nothing."""
    whole = np.array([s // rows for s in sums], np.int64)
    return (x - whole) - np.array([s % rows / rows for s in sums])


def _blocks(batch: pa.RecordBatch, dims: int):
    """The batch's vectors as whole numbers, some thousand rows at once, each with the place of its first row."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    for at in range(0, len(values), ROWS_AT_ONCE):
        yield at, np.floor(SCALE * values[at:at + ROWS_AT_ONCE]).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, dims: int, shape: int, kind: str, of_block) -> list:
    """Sums over all rows of what ``of_block`` gives for a block, ``shape`` numbers; added up per task, then by place."""
    def partial(batches):
        total = 0
        for batch in batches:
            for _, x in _blocks(batch, dims):
                total = total + of_block(x)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(shape), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value"))
    out = [0] * shape
    for at, value in sums.collect():
        out[at] = value
    return out


def _factor(gram: np.ndarray, shift: bool) -> np.ndarray:
    """The upper triangular R with R'R = gram, whose diagonal is raised a little if asked or needed."""
    least = np.finfo(float).eps * len(gram) ** 2 * np.trace(gram)
    try:
        return np.linalg.cholesky(gram + shift * least * np.eye(len(gram))).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + 100 * least * np.eye(len(gram))).T


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all rows of ``vectors(vector)``, which have one length.

    None without rows, or where all are equal.  Directions in which the rows do not
    vary are no components.
    """
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    dims = first[0]
    *sums, n = _summed(vectors, dims, dims + 1, "long", lambda x: np.append(x.sum(0), len(x)))
    factors = []
    for done in range(PASSES):
        def products(x, factors=tuple(factors)):
            q = _solved(_centred(x, n, sums), factors)
            return q.T @ q

        gram = np.array(_summed(vectors, dims, dims * dims, "double", products)).reshape(dims, dims)
        if not gram.any():
            return None
        factors.append(_factor((gram + gram.T) / 2, shift=done == 0))
    r = np.linalg.multi_dot(factors[::-1])
    _, singular, axes = np.linalg.svd(r)
    variances = singular ** 2 / n
    # Rounding gives directions without variance a little; what passes here shows no unit variance below.
    components = min(components, int((singular > 1e-12 * singular[0]).sum()))
    axes = (axes * np.sign(axes[np.arange(dims), np.abs(axes).argmax(1)])[:, None])[:components]
    deviations = np.sqrt(variances[:components])

    def moments(x):
        white = _centred(x, n, sums) @ axes.T / deviations
        return np.append(white.T @ white, white.sum(0))

    k = len(axes)
    found = np.array(_summed(vectors, dims, k * k + k, "double", moments)) / n
    covariance = found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:])
    k = int((np.diag(covariance) > 0.5).sum())
    error = float(np.abs(covariance[:k, :k] - np.eye(k)).max())
    return Whitening(n, sums, axes[:k], deviations[:k], variances[:k] / variances.sum(), error)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for ``vectors(vec_id, embedding)``.

    One row per vector and component, numbered from 1.  Left out are vectors that are null
    or empty, hold null, non-finite or huge entries, or differ in length from most others.
    ``deviation`` is the exact squared distance from the mean, times the square of the
    number of vectors; null where it is too large for a long.
    """
    rows = vectors.selectExpr("vec_id", "CAST(embedding AS array<double>) AS vector").where(USABLE)
    lengths = rows.groupBy(F.size("vector").alias("dims")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    rows = saved(rows.where(F.size("vector") == (most[0] if most else 0)))
    found = fit(rows, components)
    id_type = dict(rows.dtypes)["vec_id"]
    schema = f"vec_id {id_type}, deviation long, whitened array<double>"

    def project(batches):
        for batch in batches:
            ids = batch.column("vec_id")
            for at, x in _blocks(batch, len(found.sums)):
                centred = found.centred(x)
                # Whole numbers wrap around, so the sum is exact whenever it fits.
                exact = ((found.rows * x - np.array(found.sums)) ** 2).sum(1)
                wide = (centred ** 2).sum(1) * float(found.rows) ** 2 >= 2.0 ** 63 * (1 - 1e-9)
                white = centred @ found.components.T / found.deviations
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(x)), pa.array(exact, mask=wide), pa.array(list(white), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"])

    if found is None:
        white = vectors.sparkSession.createDataFrame([], schema)
        shares, n, error = F.array().cast("array<double>"), F.lit(0), F.lit(0.0)
    else:
        white = rows.mapInArrow(project, schema)
        shares, n, error = F.array(*map(F.lit, found.explained.tolist())), F.lit(found.rows), F.lit(found.identity_error)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), error.alias("identity_error"))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
