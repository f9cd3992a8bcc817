"""Add up one table of numbers over all rows of a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def rows_of(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def summed_tables(column: DataFrame, blocks: Callable[[pa.Array], Iterator[pa.Array]], table: Callable[[pa.Array], np.ndarray], tasks: int) -> np.ndarray | None:
    """Sum of the tables that ``table`` makes of each block of the only column; None without rows.

    Each task adds up its own blocks. The rows of these tables are then dealt by
    number and added in ``tasks`` tasks, so only the sum reaches the driver.
    All tables have the same shape; sums of whole numbers are exact up to 2^53.
    """

    def within(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            for block in blocks(batch.column(0)):
                own = table(block)
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total.astype(float)), pa.list_(pa.float64()))], ["i", "sums"])

    def across(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for i, own in zip(batch.column(0).to_pylist(), rows_of(batch.column(1))):
                totals[i] = totals[i] + own if i in totals else own.copy()
        yield pa.record_batch([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["i", "sums"])

    schema = "i long, sums array<double>"
    found = column.mapInArrow(within, schema).repartition(tasks, "i").mapInArrow(across, schema).toArrow()
    return rows_of(found.column("sums").combine_chunks())[np.argsort(found.column("i").to_numpy())] if len(found) else None
