"""Whitened embeddings: uncorrelated components of variance one, those that explain most first.

Entries are taken in fixed point, so sums are exact in whatever order Spark
adds them.  One pass gives the mean, the next the covariance around it.  That
matrix is as small as a vector is long; its leading eigenvectors are found on
the driver: Householder reflections make it tridiagonal, counts of sign changes
bracket each eigenvalue, and inverse iteration finds the vectors, made
orthogonal again where eigenvalues lie close together.

Vectors that are null, empty, or hold null or non-finite entries are left out.
Vectors of different lengths are whitened apart.  Repeated rows count each, ids
may be null, and a table without usable vectors gives no rows.  A component
without variance has null values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.totals import combine
from strata.sources.tables import read_table

COMPONENTS = 32
#: Fixed point: an entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Scaled entries beyond this size count as this size.
LARGEST = 2.0**40
#: Eigenvalues nearer than this share of the matrix's size form a cluster.
CLUSTER = 1e-3
_PRECISION = np.finfo(float).eps


def fixed_point(vector: Column | str) -> Column:
    """The vector's entries as whole numbers; null if any is null or not finite, or if there is none."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    usable = F.forall(values, lambda x: F.abs(x) < float("inf")) & (F.size(values) > 0)
    bounded = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x * SCALE))
    return F.when(usable, F.transform(values, lambda x: F.floor(bounded(x)) + OFFSET))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of T, and the orthogonal Q, with matrix = Q T Q'."""
    rest, turned = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if not mirror.any():
            continue
        mirror /= np.linalg.norm(mirror)
        rest[k + 1 :] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :])
        for part in (rest, turned):
            part[:, k + 1 :] -= 2 * np.outer(part[:, k + 1 :] @ mirror, mirror)
    return rest.diagonal().copy(), rest.diagonal(1).copy(), turned


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative pivots of T - limit (Sturm)."""
    least = _PRECISION * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    pivots, below = np.ones(len(limits)), np.zeros(len(limits), int)
    for entry, beside in zip(diagonal, np.append(0.0, off)):
        pivots = entry - limits - beside * beside / pivots
        pivots[np.abs(pivots) < least] = -least
        below += pivots < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each by halving the interval that holds it."""
    around = np.append(np.abs(off), 0.0) + np.append(0.0, np.abs(off))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    smaller = len(diagonal) - 1 - np.arange(count)  # how many are smaller than each
    for _ in range(64):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, off, middle) > smaller
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of T, one column for each of the falling ``values``."""
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = np.abs(matrix).max() or 1.0
    random = np.random.default_rng(0)
    found = np.empty((len(matrix), 0))
    for i, value in enumerate(values):
        cluster = found[:, values[:i] - value < CLUSTER * size]
        # Slightly off the eigenvalue, or there would be no solution.
        shifted = matrix - (value + 4 * _PRECISION * size) * np.eye(len(matrix))
        vector = random.normal(size=len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    return found


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a covariance, falling, and their unit vectors as columns."""
    diagonal, off, turned = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(covariance)))
    return values, turned @ eigenvectors(diagonal, off, values)


@dataclass
class Whitening:
    """What whitens vectors of one length."""

    n: int
    sums: np.ndarray  # of each dimension, exact
    projection: np.ndarray  # dimensions by components
    explained: np.ndarray  # each component's share of the variance
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, squared; masked where no long holds it."""
        apart = self.n * x - self.sums
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return np.ma.masked_array((apart * apart).sum(axis=1), ~fits)


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each length: which rows have it, and their matrix."""
    lengths = pc.list_value_length(vectors)
    for length in lengths.unique():
        own = pc.equal(lengths, length)
        flat = vectors.filter(own).flatten().to_numpy(zero_copy_only=False)
        yield length.as_py(), own, flat.reshape(-1, length.as_py())


def _sums(vectors: DataFrame, of) -> dict[int, np.ndarray]:
    """For each length, the sum of ``of(length, matrix)`` over all ``vectors``."""
    add = lambda a, b: {k: a.get(k, 0) + b.get(k, 0) for k in a.keys() | b.keys()}
    measure = lambda batch: {k: of(k, x) for k, _, x in _by_length(batch.column(0))}
    return combine(vectors, measure, add, {})


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each length of vector, from all of ``vectors``, one column in fixed point."""
    totals = _sums(vectors, lambda _, x: np.append(x.sum(axis=0), len(x)))
    models = {k: Whitening(int(s[-1]), s[:-1], np.empty(0), np.empty(0)) for k, s in totals.items()}

    def products(length: int, x: np.ndarray) -> np.ndarray:
        centred = models[length].centred(x)
        return centred.T @ centred

    for length, sums in _sums(vectors, products).items():
        model, covariance = models[length], sums / models[length].n
        values, found = principal_components(covariance, components)
        total = covariance.trace()
        varies = values > length * _PRECISION * total
        model.explained = np.where(varies, values, 0) / (total or 1.0)
        model.projection = np.where(varies, found / np.sqrt(np.where(varies, values, 1)), np.nan)

    def whitened_products(length: int, x: np.ndarray) -> np.ndarray:
        whitened = models[length].centred(x) @ models[length].projection
        return whitened.T @ whitened

    for length, sums in _sums(vectors, whitened_products).items():
        errors = np.abs(sums / models[length].n - np.eye(len(sums)))
        models[length].identity_error = float(np.nanmax(errors, initial=0.0))
    return models


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component, numbered from 1 by falling variance.

    n: vectors of that length; deviation: squared distance from their mean,
    times n squared, in fixed point (null beyond a long's range); whitened: the
    component's value; explained: its share of the variance; identity_error: how
    far the covariance of all components is from the identity.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", fixed_point("embedding").alias("x")).where("x IS NOT NULL")
    # A few matrices as small as a vector is long.
    models = spark.sparkContext.broadcast(fit(rows.select("x"), components))
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"
    )

    def project(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for length, own, x in _by_length(batch.column("x")):
                model = models.value[length]
                values = model.centred(x) @ model.projection
                rows, count = values.shape
                deviation = model.deviation(x)
                each = np.repeat(np.arange(rows), count)
                columns = [
                    batch.column("vec_id").filter(own).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, model.n)),
                    pa.array(deviation.data, mask=np.ma.getmaskarray(deviation)).take(pa.array(each)),
                    pa.array(values.ravel(), mask=np.isnan(values.ravel())),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * count, model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
