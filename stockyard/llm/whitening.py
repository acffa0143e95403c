"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without building it: each
pass over the vectors multiplies a few columns by it.  A Chebyshev polynomial
of the covariance, by its recurrence, damps the part of the spectrum that is
not wanted; then the columns are made orthogonal and turned towards the
eigenvectors.  This repeats until the residuals prove them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

COMPONENTS = 4
#: Steps per unit of an entry.
SCALE = 256
#: Columns beyond the wanted ones; they widen the gap to the damped spectrum.
SPARE = 20
#: Steps that estimate the ends of the spectrum.
PROBES = 10
#: Highest degree of the filter, and how far it may stretch the largest eigenvalue.
DEGREE, STRETCH = 12, 1e10
#: Largest residual of a certified eigenvector, as a part of the largest eigenvalue.
CERTIFIED = 1e-14
#: Partial sums that the driver adds up itself.
PARTIALS = 64


def _steps(vector: Column) -> Column:
    """Entries as whole steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of vectors, added up in tasks first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(_matrix(b.column(0), width)) for b in batches if b.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tobytes()], pa.binary())], ["part"])

    empty = part(np.zeros((0, width), np.int64))
    read = lambda column: [np.frombuffer(p, empty.dtype) for p in column.to_pylist()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p for b in batches for p in read(b.column(0))]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tobytes()], pa.binary())], ["part"])

    sums = vectors.mapInArrow(partial, "part binary")
    tasks = vectors.rdd.getNumPartitions()
    if tasks > PARTIALS:
        sums = sums.repartition(math.isqrt(tasks)).mapInArrow(add, "part binary")
    return sum(read(sums.toArrow()["part"]), empty.ravel()).reshape(empty.shape)


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest eigenvalues of a covariance, their vectors, and its product with these.

    ``times`` multiplies columns by the covariance.
    """
    columns = min(width, wanted + SPARE)
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.standard_normal((width, columns)))[0]
    # One more column walks through the spectrum (Lanczos) while the others turn towards its upper end.
    walk, diagonal, beside = [np.linalg.norm(v := rng.standard_normal(width)) ** -1 * v], [], []
    for _ in range(min(PROBES, width)):
        product = times(np.column_stack([basis, walk[-1]]))
        basis, step = np.linalg.qr(product[:, :-1])[0], product[:, -1]
        diagonal.append(walk[-1] @ step)
        for _ in range(2):
            step = step - np.column_stack(walk) @ (np.column_stack(walk).T @ step)
        beside.append(np.linalg.norm(step))
        if beside[-1] <= 1e-12 * max(map(abs, diagonal)):
            break
        walk.append(step / beside[-1])
    ends, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    low = max(0.0, ends[0] - beside[-1] * abs(vectors[-1, 0]))
    last = math.inf
    while True:
        product = times(basis)
        values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        residual = np.linalg.norm(product - basis * values, axis=0)[:wanted].max()
        # Rounding keeps residuals from falling further at some point, far below what the results show.
        if columns == width or residual <= CERTIFIED * values[0] or (residual <= 1e-11 * values[0] and residual > last / 2):
            return values[:wanted], basis[:, :wanted], product[:, :wanted]
        last = residual
        high = max(values[-1], low + 1e-6 * values[0])
        middle, half = (high + low) / 2, (high - low) / 2
        degree = max(2, min(DEGREE, int(math.log(STRETCH) / math.acosh(max((values[0] - middle) / half, 1.001)))))
        before, now = basis, (product - middle * basis) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) - middle * now) / half - before
        basis = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def whiten(rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their leading principal components, each scaled to variance 1.

    Entries count in whole steps of 1/256.  Equal vectors count once for the
    covariance, and every row is projected.  Returns per row and component
    ``id_col, component, n, deviation, whitened, explained, identity_error``:
    ``n`` distinct vectors; ``deviation`` the squared distance from their mean,
    times n squared, exact, or null beyond 64 bits; ``explained`` the component's share of the
    variance; ``identity_error`` how far the whitened covariance is from the identity.

    Rows with a null vector or a null or non-finite entry have no result, nor
    have vectors of another length than most.  Repeated rows and rows without id
    have one each.  A component without variance is 0 everywhere.  Other columns are ignored.
    """
    spark = rows.sparkSession
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = rows.where(_finite(F.col(vector_col))).select(F.col(id_col).alias("id"), _steps(F.col(vector_col)).alias("x"))
    lengths = usable.groupBy(F.size("x").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").head(1)
    if not lengths:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width = lengths[0]["width"]
    usable = usable.where(F.size("x") == width)
    fit = cut_lineage(usable.select("x").distinct(), "distinct-vectors")
    n, largest = fit.agg(F.count("*"), F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()
    sums, squares = _total(fit, width, lambda x: np.stack([x.sum(0), (x * x).sum(0)]))
    mean = sums / n
    trace = sum(n * int(q) - int(s) ** 2 for s, q in zip(sums, squares)) / n**2

    def times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _total(fit, width, part) / n

    wanted = min(components, width)
    values, vectors, product = leading_eigenvectors(times, width, wanted) if trace else (np.zeros(wanted), np.zeros((width, wanted)), np.zeros((width, wanted)))
    scale = np.where(values > 1e-12 * trace, 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0) if trace else np.zeros(wanted)
    covariance = (vectors * scale).T @ (product * scale)
    error = float(np.abs(covariance - np.diag((scale > 0).astype(float))).max())
    explained = values / trace if trace else values
    # Where the largest sum may pass 64 bits, Python's unbounded integers take over.
    exact = np.int64 if width * (2 * n * max(largest, 1)) ** 2 < 2**63 else object

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            away = n * x.astype(exact) - sums.astype(exact)
            deviation = [d if d < 2**63 else None for d in (away * away).sum(1).tolist()]
            whitened = ((x - mean) @ vectors) * scale
            at = np.repeat(np.arange(len(x)), wanted)
            each = lambda v: pa.array(np.tile(v, len(x)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)), each(np.arange(1, wanted + 1, dtype=np.int32)), pa.array(np.full(len(at), n)),
                    pa.array(deviation, pa.int64()).take(pa.array(at)), pa.array(whitened.ravel()), each(explained), pa.array(np.full(len(at), error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whiten_query(spark: SparkSession, root: str) -> DataFrame:
    """Whiten the embeddings table."""
    return whiten(read_table(spark, root, "embeddings"))
