"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors, one a row, are a tall matrix A that no machine holds. A pass over them adds up
the small matrix A'A, whose Cholesky factor R makes the rows of A R^-1 nearly orthonormal. A'A squares
the condition of A, so the first factor is taken from A'A plus a small multiple of the identity, and
further passes over the rows, each solved with the factors so far, remove what that left over. The
factors multiplied give R with A = Q R, and the singular values of R are those of A: squared and
divided by the number of rows they are the variances along the principal directions, exact to double
precision also where the variances differ by many orders.

Only matrices of the vectors' own width are held outside the rows. Vectors of longs are centred
exactly, as n x - sum over n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import written

#: Passes over the rows, at most; fewer are enough unless the vectors do not vary in some direction.
PASSES = 4


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass
class Centre:
    """Number of vectors and their sum in each dimension (longs for vectors of longs)."""

    n: int
    sums: np.ndarray

    def removed(self, rows: np.ndarray) -> np.ndarray:
        if rows.dtype.kind == "i":
            return (self.n * rows - self.sums) / self.n
        return rows - self.sums / self.n


@dataclass
class Whitening:
    """Principal directions of a set of vectors, largest variance first, and how to whiten along them."""

    centre: Centre
    directions: np.ndarray  # one column a component
    variances: np.ndarray
    explained: np.ndarray  # shares of the whole variance
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance minus the identity

    @property
    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)

    def whitened(self, vector: Column) -> Column:
        """The vector's coordinates along the components, each with variance one over the fitted vectors."""
        centre, scaled = self.centre, self.scaled

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.float64()))
            out = centre.removed(_rows(vectors)) @ scaled
            ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.reshape(-1)))

        return project(vector)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of what `part` makes of their rows: a flat array of one length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_rows(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.mapInArrow(add, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells["value"].to_numpy()[np.argsort(cells["cell"].to_numpy())]


def _gram(vectors: DataFrame, centre: Centre, factors: list[np.ndarray], scale: np.ndarray | None = None) -> np.ndarray:
    """Q'Q over the centred rows, each solved with the factors in turn and then multiplied by `scale`."""
    width = len(centre.sums) if scale is None else scale.shape[1]
    upper = np.triu_indices(width)

    def part(rows: np.ndarray) -> np.ndarray:
        rows = centre.removed(rows)
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        rows = rows if scale is None else rows @ scale
        return (rows.T @ rows)[upper]

    out = np.zeros((width, width))
    out[upper] = _added(vectors, part)
    return out + np.triu(out, 1).T


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor. The matrix is shifted at first, and where rounding leaves it indefinite."""
    width = len(gram)
    shift = 11 * width * (n + width + 1) * 2.0 ** -53 * (np.trace(gram) or 1.0)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fitted(vectors: DataFrame, components: int) -> Whitening | None:
    """The first principal components of the only column of `vectors`, arrays of one width without nulls.

    Every row counts, repeated ones too. Directions in which the vectors do not vary give no component.
    None for an empty table. The rows are read once for each pass, so they should come from a table.
    """
    first = vectors.first()
    if first is None:
        return None
    whole_numbers = vectors.schema[0].dataType.elementType.typeName() == "long"
    sums = _added(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)), "bigint" if whole_numbers else "double")
    centre = Centre(int(sums[-1]), sums[:-1])
    factors: list[np.ndarray] = []
    for step in range(PASSES):
        gram = _gram(vectors, centre, factors)
        if step == PASSES - 1 or np.abs(gram - np.eye(len(gram))).max() < 1e-13 * len(gram):
            break
        factors.append(_factor(gram, centre.n, shifted=step == 0))
    sizes, axes = np.linalg.eigh(gram)  # of the last Q'Q: the identity, but for directions without variance
    whole = np.sqrt(np.maximum(sizes, 0))[:, None] * axes.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, singular, directions = np.linalg.svd(whole)
    variances = singular ** 2 / centre.n
    known = min(components, int((singular > 1e-12 * singular[0]).sum()))
    directions = directions[:known].T
    directions = directions * np.sign(np.take_along_axis(directions, np.abs(directions).argmax(axis=0)[None], axis=0))
    result = Whitening(centre, directions, variances[:known], variances[:known] / (variances.sum() or 1.0))
    if known:
        covariance = _gram(vectors, centre, [], result.scaled) / centre.n
        result.identity_error = float(np.abs(covariance - np.eye(known)).max())
    return result


def of_one_width(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has the most frequent width (of equally frequent ones the largest), empty ones aside."""
    widths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count()
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return vectors.where(F.size(column) == (usual.width if usual else 0)).where(F.size(column) > 0)


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Coordinates of every embedding along the first principal components, one row each.

    Entries are first put on a grid of 1/64, as whole numbers, and equal vectors on it are fitted once.
    Embeddings that are null, hold null or non-finite entries, or differ in width from the others are
    left out. `deviation` is the squared distance from the mean times n squared, null beyond a long.
    """
    grid = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000)))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 1e15))
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select("vec_id", grid.alias("x"))
    rows = of_one_width(rows, "x")
    model = fitted(written(rows.select("x").distinct()), components)
    if model is None:
        nothing = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], nothing)
    n, sums = F.lit(model.centre.n), F.array(*(F.lit(int(s)) for s in model.centre.sums))
    away = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    out = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(model.whitened(F.col("x"))).alias("i", "whitened"))
    return out.select("vec_id", (F.col("i") + 1).alias("component"), n.cast("long").alias("n"), "deviation", "whitened",
                      F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
