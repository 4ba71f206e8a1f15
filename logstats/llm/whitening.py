"""Principal components of a table of vectors, and whitened coordinates along them.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Each step takes one pass over the data, in which
every task multiplies its rows by a direction (a new left vector Xv, one entry for each row) and adds the rows up with these entries (X'u).
New left and right vectors are orthogonalised against all earlier ones. The singular values of the small projected matrix are the standard
deviations along the components. Only sums as long as a vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.llm.stored import store_table

#: Residual of a component, as a share of the largest deviation, below which it counts as found.
_TOLERANCE = 1e-14
_TINY = 1e-12


@dataclass(frozen=True)
class Components:
    """Centre and principal components of ``rows`` vectors, by falling deviation."""

    rows: int
    sums: np.ndarray  # of every dimension, over all rows
    directions: np.ndarray  # one unit vector in each column
    deviations: np.ndarray  # standard deviation along each direction
    explained: np.ndarray  # share of the total variance
    identity_error: float  # largest difference between the covariance of the whitened rows and the identity

    def whiten(self, vectors: Column) -> Column:
        """Whitened coordinates of ``vectors``, one for each component."""
        centre, scaled = self.sums / max(self.rows, 1), self.directions / self.deviations

        @F.pandas_udf("array<double>")
        def coordinates(rows: pd.Series) -> pd.Series:
            return pd.Series(list((np.array(rows.tolist(), float).reshape(len(rows), -1) - centre) @ scaled)) if len(rows) else pd.Series([], dtype=object)

        return coordinates(vectors)


def complete_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has finite entries only and the length that most of these vectors have (of equally frequent ones, the largest)."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    lengths = rows.groupBy(F.size(vector_col).alias("size")).count()
    common = lengths.agg(F.max(F.struct("count", "size"))["size"]).first()[0]
    return rows.where(F.size(vector_col) == common) if common else rows


def _blocks(rows: DataFrame, vector_col: str) -> DataFrame:
    """The vectors as matrices of doubles, one for each Arrow batch, so that later passes only copy memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.num_rows]), pa.array([batch.column(0).flatten().to_numpy(zero_copy_only=False).tobytes()])], names=["rows", "block"])

    return store_table(rows.select(F.col(vector_col).cast("array<double>")).mapInArrow(run, "rows bigint, block binary"), "vector_blocks")


def _sum_over(blocks: DataFrame, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``function(matrix of rows)`` over all blocks; one partial sum for each task reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = function(np.frombuffer(block.as_buffer(), float).reshape(rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    # As many tasks as the cluster runs in a few rounds, so the number of partial sums does not grow with the table.
    found = blocks.coalesce(4 * blocks.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "total binary").collect()
    return sum(np.frombuffer(r.total, float) for r in found) if found else None


def _orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the columns of ``to``; done twice, as the first time leaves rounding errors."""
    for _ in range(2):
        vector = vector - to @ (to.T @ vector)
    return vector


def principal_components(table: DataFrame, vector_col: str, count: int = 8) -> Components:
    """The first ``count`` principal components of the vectors in ``table``, all finite and of one length.

    There are fewer where the rows vary in fewer directions, and none without rows. Repeated rows count as often as they occur. Covariances
    are divided by the number of rows.
    """
    blocks = _blocks(table, vector_col)
    first = _sum_over(blocks, lambda x: np.append(x.sum(0), len(x)))
    if first is None:
        return Components(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, sums = int(first[-1]), first[:-1]
    centre, size = sums / n, len(sums)
    variance = _sum_over(blocks, lambda x: np.array([((x - centre) ** 2).sum()]))[0] / n
    random = np.random.default_rng(7)
    directions = np.zeros((size, 0))
    # Left vectors are X times a column of ``left``, so they are never stored; ``returned`` holds X' times each of them.
    left, returned = np.zeros((size, 0)), np.zeros((size, 0))
    direction, coupling, leading = random.normal(size=size), 0.0, None
    found = (directions, np.zeros(0))
    while variance > 0 and directions.shape[1] < size:
        direction = _orthogonal(direction, directions)
        direction /= np.linalg.norm(direction)
        directions = np.c_[directions, direction]
        new = direction - coupling * left[:, -1] if coupling else direction

        def products(x: np.ndarray, factors: np.ndarray = np.c_[left, new]) -> np.ndarray:
            entries = (x - centre) @ factors
            return np.concatenate([entries.T @ entries[:, -1], (x - centre).T @ entries[:, -1]])

        sums_of = _sum_over(blocks, products) / n
        inner, square, back = sums_of[: left.shape[1]], sums_of[left.shape[1]], sums_of[left.shape[1] + 1 :]
        length = np.sqrt(max(square - inner @ inner, 0.0))
        coupling, direction = 0.0, random.normal(size=size)
        if length > _TINY * np.sqrt(variance):
            left = np.c_[left, (new - left @ inner) / length]
            returned = np.c_[returned, (back - returned @ inner) / length]
            rest = _orthogonal(returned[:, -1], directions)
            if np.linalg.norm(rest) > _TINY * np.sqrt(variance):
                coupling, direction = float(np.linalg.norm(rest)), rest
        if not left.shape[1]:
            continue
        inner_left, values, inner_right = np.linalg.svd(returned.T @ directions, full_matrices=False)
        found = (directions @ inner_right.T, values)
        residual = np.linalg.norm(returned @ inner_left - found[0] * values, axis=0)[:count]
        if len(residual) == count and residual.max() <= _TOLERANCE * values[0]:
            if leading is not None and np.allclose(leading, values[:count], rtol=1e-12):
                break
            # Equal deviations can hide behind each other, so a fresh direction must lead to the same values.
            leading, coupling, direction = values[:count], 0.0, random.normal(size=size)
    vectors, values = found
    kept = np.flatnonzero(values[:count] > 1e-9 * np.sqrt(variance))
    vectors, values = vectors[:, kept], values[kept]

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.c_[(x - centre) @ (vectors / values), np.ones(len(x))]
        return (white.T @ white).ravel()

    covariance = _sum_over(blocks, moments).reshape(len(values) + 1, -1) / n
    covariance = covariance[:-1, :-1] - np.outer(covariance[:-1, -1], covariance[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0.0))
    return Components(n, sums, vectors, values, values**2 / max(variance, np.finfo(float).tiny), error)
