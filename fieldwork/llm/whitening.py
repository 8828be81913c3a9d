"""Whitened embeddings: principal components scaled to unit variance.

1. Entries become fixed-point numbers, so counts and sums are exact whatever the
   order in which tasks deliver them.
2. Every task adds up the products of its centred vectors; one matrix of
   dimensions by dimensions reaches the driver.
3. A pivoted Cholesky factor of that scatter is rotated by one-sided Jacobi steps
   until its columns are orthogonal.  Their squared lengths are the eigenvalues,
   the scaled columns the components; the scatter itself is never diagonalised.
4. Every vector is centred, projected and scaled in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of vectors handled at once within a task.
CHUNK_ENTRIES = 1 << 20
#: Fixed-point numbers beyond this size are out of range.
MAX_ENTRY = float(1 << 40)


@dataclass(frozen=True)
class FixedPoint:
    """An entry c is read as the whole number floor(scale * c) + offset."""

    scale: int = 1024
    offset: int = 100_000


def _vectors(batches: Iterator[pa.RecordBatch], point: FixedPoint) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, fixed-point vectors) of usable rows, equal in length within each piece."""
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        length = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * point.scale)
        row = np.repeat(np.arange(len(length)), length)
        usable = length > 0
        usable[row[~(np.abs(entries) < MAX_ENTRY)]] = False  # also catches entries that are no number
        for size in np.unique(length[usable]).tolist():
            chosen = usable & (length == size)
            table = entries[chosen[row]].reshape(-1, size).astype(np.int64) + point.offset
            rows, step = np.flatnonzero(chosen), max(1, CHUNK_ENTRIES // size)
            for a in range(0, len(rows), step):
                yield ids.take(pa.array(rows[a:a + step])), table[a:a + step]


def _add(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """One row for each key, with the counts and tables of its rows added up."""
    total: dict[int, tuple] = {}
    for batch in batches:
        for key, n, sums in zip(*(batch.column(k).to_pylist() for k in range(3))):
            count, table = total.get(key, (0, 0))
            total[key] = count + n, table + np.frombuffer(sums, kind)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int64()), pa.array([n for n, _ in total.values()], pa.int64()),
         pa.array([t.tobytes() for _, t in total.values()], pa.binary())], ["key", "n", "sums"])


def _summed(vectors: DataFrame, tables: Callable, kind: type) -> DataFrame:
    """(key, n, sums): the tables that ``tables`` makes of each task's rows, added up by key."""
    schema = "key long, n long, sums binary"

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(key, n, np.ascontiguousarray(t, kind).tobytes()) for key, n, t in tables(batches)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                          enumerate((pa.int64(), pa.int64(), pa.binary()))], ["key", "n", "sums"])

    return vectors.mapInArrow(own, schema).repartition("key").mapInArrow(lambda batches: _add(batches, kind), schema)


def cholesky_columns(matrix: np.ndarray) -> np.ndarray:
    """Columns L with L L' = matrix, each taking the largest variance still left; as many as the matrix has rank."""
    left = np.diag(matrix).copy()
    columns = np.zeros((len(matrix), 0))
    done = np.zeros(len(matrix), bool)
    smallest = len(matrix) * np.finfo(float).eps * left.max(initial=0.0)
    while not done.all():
        pivot = int(np.argmax(np.where(done, -np.inf, left)))
        if left[pivot] <= smallest:
            break
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        column[done] = 0.0
        done[pivot] = True
        left -= column ** 2
        columns = np.column_stack([columns, column])
    return columns


def orthogonal_columns(columns: np.ndarray) -> np.ndarray:
    """The columns rotated against each other, pair by pair, until all are orthogonal; longest first.

    All pairs meet once a sweep, half of the columns against the other half at a time.
    """
    table = np.column_stack([columns, np.zeros((len(columns), columns.shape[1] % 2))])
    seats = np.arange(table.shape[1])
    enough = 4 * np.finfo(float).eps * max(1, len(seats)) ** 0.5
    turned = len(seats) > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            one, two = seats[:len(seats) // 2], seats[::-1][:len(seats) // 2]
            x, y = table[:, one], table[:, two]
            a, b, common = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            slant = np.abs(common) > enough * np.sqrt(a * b)
            if slant.any():
                turned = True
                ratio = (b - a)[slant] / (2 * common[slant])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                cosine = 1 / np.hypot(1.0, tangent)
                x, y = x[:, slant], y[:, slant]
                table[:, one[slant]] = cosine * (x - tangent * y)
                table[:, two[slant]] = cosine * (tangent * x + y)
            seats = np.append(seats[:1], np.roll(seats[1:], 1))
    return table[:, np.argsort(-(table ** 2).sum(axis=0), kind="stable")][:, :columns.shape[1]]


def whiten(vectors: DataFrame, components: int = 8, point: FixedPoint = FixedPoint(), id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every usable vector.

    ``component`` counts from 1 by falling variance, ``explained`` is its share of
    the whole variance and ``deviation`` the exact sum of (n * x - sum of x) ** 2
    over the dimensions, null where a long can't hold it.  ``identity_error`` is the largest
    entry by which the covariance of the whitened vectors differs from identity.

    Vectors that are null or empty, hold a null or non-finite entry or one out of
    range, or differ in length from most others are left out.  Repeated rows all
    count.  There are no more components than the vectors have rank, so equal
    vectors and an empty table give an empty result.  Other columns are not read.
    """
    schema = (f"vec_id {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    vectors = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))

    def sums(batches):
        total: dict[int, list] = {}
        for _, x in _vectors(batches, point):
            own = total.setdefault(x.shape[1], [0, 0])
            own[0] += len(x)
            own[1] = own[1] + x.sum(axis=0)
        return [(size, n, s) for size, (n, s) in total.items()]

    most = _summed(vectors, sums, np.int64).orderBy(F.desc("n"), "key").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n, total = most["key"], most["n"], np.frombuffer(most["sums"], np.int64)

    def centred(batches):
        for ids, x in _vectors(batches, point):
            if x.shape[1] == size:
                apart = n * x - total
                yield ids, apart, apart / n

    def covariance(axes: np.ndarray | None) -> np.ndarray:
        """Covariance of the centred vectors, or of what the axes make of them."""
        width = size if axes is None else axes.shape[1]

        def products(batches):
            table = np.zeros((width, width))
            for _, _, y in centred(batches):
                y = y if axes is None else y @ axes
                table += y.T @ y
            return [(i, 0, row) for i, row in enumerate(table)]

        rows = {r["key"]: np.frombuffer(r["sums"]) for r in _summed(vectors, products, np.float64).collect()}
        return np.array([rows[i] for i in range(width)]) / n

    scatter = covariance(None)
    turned = orthogonal_columns(cholesky_columns(scatter))[:, :components]
    variance = (turned ** 2).sum(axis=0)
    if not len(variance):
        return vectors.sparkSession.createDataFrame([], schema)
    axes = turned / variance  # unit columns, over the standard deviation
    explained = variance / np.trace(scatter)
    error = float(np.abs(covariance(axes) - np.eye(len(variance))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, apart, y in centred(batches):
            rows, count = len(y), len(variance)
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [ids.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, n)), deviation.take(each), pa.array((y @ axes).reshape(-1)),
                 pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
