"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks add up the scatter of centred vectors, so that a large common offset costs
no precision; one matrix of dimensions x dimensions reaches the driver.  Its
pivoted Cholesky factor is rotated by one-sided Jacobi until its columns are
orthogonal: their lengths then give the variances, their directions the
components, small variances as exactly as large ones.

Defined results: vectors that are null, empty, or hold a null or non-finite
entry are left out, and so are those of another length than most (of equally
frequent lengths the largest counts).  Repeated rows count as often as they
occur.  Directions whose variance is lost in the rounding of the largest one give
no component, so equal vectors, a single one or an empty table give none at all.
Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from plantflow.llm.workers import prepare_workers

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Spread:
    """Number of vectors, their sum per dimension (exact for integers) and covariance."""
    rows: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums], float)


@dataclass(frozen=True)
class Whitening:
    """Components, one a row and by falling variance, of vectors with this spread."""
    spread: Spread
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / np.trace(self.spread.covariance)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    bad = F.exists(F.col(column).cast("array<double>"),
                   lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where((F.size(column) > 0) & ~bad)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _scatter(mean: np.ndarray) -> Callable:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for vectors in _matrices(batches):
            centred = vectors - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(mean), dtype=np.int32), "values": list(total)})

    return add_up


def spread(vectors: DataFrame, column: str) -> Spread:
    """Mean and covariance of a column of usable vectors of one length."""
    sums = (vectors.select(F.posexplode(column).alias("i", "value")).groupBy("i")
            .agg(F.sum("value").alias("sum"), F.count("*").alias("rows")).orderBy("i").collect())
    if not sums:
        return Spread(0, [], np.zeros((0, 0)))
    found = Spread(sums[0]["rows"], [r["sum"] for r in sums], np.zeros((len(sums), len(sums))))
    entries = (vectors.select(F.col(column).cast("array<double>"))
               .mapInArrow(_scatter(found.mean), "i int, values array<double>")
               .select("i", F.posexplode("values").alias("j", "value"))
               .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    found.covariance[entries.i, entries.j] = entries.value / found.rows
    return found


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with as many columns as the matrix has rank; factor @ factor.T is the matrix.

    Its rows stay in the matrix's order; in pivot order it is triangular.
    """
    rest = np.diag(matrix).copy()
    least = len(matrix) * EPS * rest.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    while rest.max(initial=0) > least:
        pivot = int(rest.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column ** 2, 0)
        rest[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotates pairs of columns until all are orthogonal.

    Every round pairs each column with another one, as in a tournament, and
    turns all pairs at once.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    half = columns.shape[1] // 2
    order = np.arange(2 * half)
    turned = half > 0
    while turned:
        turned = False
        for _ in range(2 * half - 1):
            left, right = order[:half], order[:half - 1:-1]
            x, y = columns[:, left], columns[:, right]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > len(factor) * EPS * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                slope = (yy - xx)[skew] / (2 * xy[skew])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                x, y = x[:, skew], y[:, skew]
                columns[:, left[skew]] = cosine * (x - tangent * y)
                columns[:, right[skew]] = cosine * (y + tangent * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns[:, :factor.shape[1]]


def fit(vectors: DataFrame, column: str) -> Whitening:
    """Learns the components from all usable vectors."""
    prepare_workers(vectors.sparkSession)
    found = spread(same_length(vectors, column), column)
    columns = orthogonal_columns(pivoted_cholesky(found.covariance))
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")
    return Whitening(found, (columns / lengths).T[order], lengths[order] ** 2)


def same_length(vectors: DataFrame, column: str) -> DataFrame:
    """The usable vectors of the most frequent length."""
    vectors = usable(vectors, column)
    length = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size(column) == (length["length"] if length else 0))


def whiten(vectors: DataFrame, column: str, model: Whitening, components: int, out: str = "whitened") -> DataFrame:
    """Adds the vector's place along the first ``components`` components, in standard deviations.

    Rows that the model has no use for are left out.
    """
    prepare_workers(vectors.sparkSession)
    kept = usable(vectors, column).where(F.size(column) == len(model.spread.sums))
    rows = kept.select(F.col(column).cast("array<double>").alias("vector"),
                       F.struct(*[c for c in kept.columns if c != out]).alias("row"))
    weights = (model.components[:components] / np.sqrt(model.variances[:components, None])).T
    mean = model.spread.mean if model.spread.rows else np.zeros(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vectors in _matrices([batch]):
                places = pa.array(list((vectors - mean) @ weights), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(1), places], names=["row", "places"])

    schema = rows.select("row").schema.add("places", ArrayType(DoubleType()))
    return rows.mapInArrow(project, schema).select("row.*", F.col("places").alias(out))
