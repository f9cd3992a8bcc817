"""Whiten embeddings: uncorrelated components of equal variance, from exact integer sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.llm.spectrum import leading_eigenpairs
from carelens.llm.table_sums import rows_of, summed_tables
from carelens.sources.tables import materialize

# Components count as these many steps for each 1.0.
STEPS = 64
# Larger components count as infinite: their steps would not fit into a double without loss.
LARGEST = float(1 << 46)

Batches = Iterator[pa.RecordBatch]
ToMatrix = Callable[[pa.Array], np.ndarray]


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector holds numbers only and has the commonest length (of equally common ones the longest)."""
    vector = F.col(f"`{vector_col}`")
    whole = rows.where(vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > LARGEST)))
    lengths = whole.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return whole.where(F.size(vector) == F.lit(common))


def in_steps(vectors: pa.Array) -> np.ndarray:
    """Whole steps of each component, one row per vector."""
    return np.floor(STEPS * rows_of(vectors))


def _blocks(vectors: pa.Array) -> Iterator[pa.Array]:
    return (vectors[low : low + 1024] for low in range(0, len(vectors), 1024))


def covariance(rows: DataFrame, vector_col: str, to_matrix: ToMatrix = rows_of) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n) of all vectors.

    A second pass centres them at the nearest whole numbers to the means
    before it multiplies. Of whole numbers the sums are then exact up to 2^53,
    in whatever order they are added, and what is left of the means is taken
    off at the end.
    """
    column = rows.select(F.col(f"`{vector_col}`"))
    sums = summed_tables(column, _blocks, lambda v: np.concatenate([[len(v)], to_matrix(v).sum(0)])[None], 1)[0]
    n, sums = int(sums[0]), sums[1:]
    centre = np.round(sums / n)
    rest = sums / n - centre

    def products_of(vectors: pa.Array) -> np.ndarray:
        apart = to_matrix(vectors) - centre
        return apart.T @ apart

    products = summed_tables(column, _blocks, products_of, min(16, len(sums)))
    return n, sums, products / n - np.outer(rest, rest)


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with ``sums`` in steps; ``axes`` maps centred steps to whitened components."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def fit_whitening(rows: DataFrame, vector_col: str, most: int = 32) -> Whitening | None:
    """Principal axes of all usable vectors, up to ``most``; None without vectors."""
    if rows.isEmpty():
        return None
    n, sums, matrix = covariance(rows, vector_col, in_steps)
    values, vectors = leading_eigenpairs(matrix, most)
    return Whitening(n, sums, vectors / np.sqrt(values), values / max(np.trace(matrix), np.finfo(float).tiny))


def whiten(rows: DataFrame, vector_col: str, fitted: Whitening) -> DataFrame:
    """Add ``whitened`` (one number for each axis) and ``deviation``, and drop the vectors.

    ``deviation`` is the exact sum over the components of (n * steps - sum)
    squared, as a decimal of 38 digits.
    """
    kept = [c for c in rows.columns if c not in (vector_col, "whitened", "deviation")]
    own = StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")
    whole_sums = fitted.sums.astype(np.int64)

    def deviations(steps: np.ndarray) -> list[int]:
        fits = (fitted.n * np.abs(steps).max(initial=0) + np.abs(fitted.sums).max(initial=0)) ** 2 * steps.shape[1] < 2**62
        apart = steps.astype(np.int64).astype(np.int64 if fits else object) * fitted.n - whole_sums
        return (apart**2).sum(1).tolist()

    def project(batches: Batches) -> Batches:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                steps = in_steps(part.column(0))
                found = (steps - fitted.sums / fitted.n) @ fitted.axes
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                yield pa.record_batch([*part.columns[1:], lists, pa.array(deviations(steps), pa.decimal128(38, 0))], [*kept, *own.names])

    chosen = rows.select(F.col(f"`{vector_col}`"), *(F.col(f"`{c}`") for c in kept))
    return chosen.mapInArrow(project, StructType([*(rows.schema[c] for c in kept), *own.fields]))


def whitened_components(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32) -> DataFrame:
    """One row per usable vector and leading component, fitted on all of them.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (see ``whiten``), ``whitened``, ``explained`` (part of the
    total variance) and ``identity_error``, the largest difference between the
    covariance of the whitened vectors and the identity matrix.

    Vectors take no part if they are null or empty, hold a null or a number
    that isn't finite, or have another length than most. Components without
    variance are left out, so equal vectors give no rows. Repeated ids are
    rows of their own; other columns are ignored.
    """
    usable = usable_vectors(rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")), "vector")
    fitted = fit_whitening(usable, "vector", most)
    kind = rows.schema[id_col].dataType.simpleString()
    if fitted is None or not len(fitted.explained):
        empty = f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], empty)
    found = materialize(whiten(usable, "vector", fitted))
    _, _, matrix = covariance(found, "whitened")
    error = float(np.abs(matrix - np.eye(len(matrix))).max())
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    each = found.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
