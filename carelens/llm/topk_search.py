"""Exact top-k inner-product search, one vector component (term) at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of a cell; its postings stay in a task's memory while all queries stream by.
CELL_VECTORS = 20_000


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Scaled integer components, one row per vector; shorter vectors end in zeros."""
    ends = np.cumsum(np.concatenate([[0], vectors.value_lengths().to_numpy(zero_copy_only=False)]))
    lengths = np.diff(ends)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(ends[-1]) - ends[row]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


class _Cell:
    """Postings of one cell: for each component, the vectors where it isn't zero and their weights."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids = ids
        self.postings = [(np.flatnonzero(column), column[np.flatnonzero(column)]) for column in rows.T]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, equal scores by smaller id."""
        scores = np.zeros(len(self.ids), np.int64)
        for term in np.flatnonzero(query[: len(self.postings)]):
            places, weights = self.postings[term]
            scores[places] += query[term] * weights
        others = np.flatnonzero(self.ids != query_id)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        others = others[np.lexsort((self.ids[others], -scores[others]))[:k]]
        return self.ids[others], scores[others]


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner product, for each query.

    Both tables have a 64-bit ``id`` and a ``vector`` of floating-point numbers;
    a component x counts as floor(scale * x). Returns ``query_id``, ``rank``
    (from 1), ``id`` and ``score``; equal scores go to the smaller id, and a
    query never finds its own id. Null vectors and those with a null or
    non-finite component take no part. Fewer than ``k`` rows give fewer results.

    The vectors are dealt to cells that fit into memory, and the queries are
    sent to every cell, where they stream past its postings. Only each cell's
    best k are merged. The queries are what is copied, so they should be the
    smaller table; neither is broadcast or collected.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors, queries = (t.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(whole & F.col("id").isNotNull()) for t in (vectors, queries))
    cells = vectors.count() // CELL_VECTORS + 1
    held = vectors.select(F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell"), F.lit(0).alias("asks"), "id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("cell"), F.lit(1).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, cell, current = [], None, None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            for low, high in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))([0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)])):
                if low == high:
                    continue
                ids, rows = batch.column(2)[low:high].to_numpy(), _matrix(batch.column(3)[low:high], scale)
                number, asks = divmod(int(keys[low]), 2)
                if number != current:
                    parts, cell, current = [], None, number
                if not asks:
                    parts.append((ids, rows))
                    continue
                if cell is None:
                    width = max([0, *(p.shape[1] for _, p in parts)])
                    padded = [np.pad(p, ((0, 0), (0, width - p.shape[1]))) for _, p in parts]
                    cell = _Cell(np.concatenate([np.zeros(0, np.int64), *(i for i, _ in parts)]), np.concatenate([np.zeros((0, width), np.int64), *padded]))
                    parts = []
                found = [cell.best(own, row, k) for own, row in zip(ids, rows)]
                asker = np.repeat(ids, [len(f[0]) for f in found])
                yield pa.record_batch([pa.array(asker), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "id", "score"])

    dealt = held.union(asked).repartition(cells, "cell").sortWithinPartitions("cell", "asks")
    found = dealt.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
