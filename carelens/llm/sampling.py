"""Bounded, repeatable samples and folds of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out_fold(id_col: str) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_bounded_sample(rows: DataFrame, id_col: str, size: int) -> Column:
    """Condition that holds for the ``size`` rows with the smallest hashed ids, or for all rows if there are no more.

    Ids that repeat are taken together.
    """
    code = F.xxhash64(F.lit("sample"), F.col(id_col))
    last = rows.select(code.alias("code")).orderBy("code").limit(size).agg(F.max("code")).first()[0]
    return code <= F.lit(last).cast("long")
