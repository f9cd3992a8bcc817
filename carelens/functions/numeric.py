"""Numeric column helpers with results that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Doubles are summed as decimals at this scale so that a mean is the same
# whatever order the partitions are merged in.
_EXACT_SUM_TYPE = "decimal(32,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the scaled value.

    ``round(x * 10^d) / 10^d`` rounds the binary double that the scaling
    produces, so 1.005 rounds to 1.0 (it is stored as 1.00499...), the same
    answer a double-based SQL engine gives.
    """
    scale = float(10**digits)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def checked_int(c: Column | str, name: str) -> Column:
    """Cast an integral column to int, failing the job on a value that does not fit."""
    c = _col(c)
    return (
        F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} does not fit in int: "), c.cast("string"))))
        .cast("int")
    )


def exact_mean(c: Column | str, dtype=None) -> Column:
    """Mean of the non-NULL values, exact up to the final division.

    Integral values are summed as longs and fractional ones as decimals, so the
    result does not depend on how Spark splits and merges the partial sums.
    NULL when there are no values.
    """
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)) or dtype == "double":
        total = F.sum(c.cast(_EXACT_SUM_TYPE)).cast("double")
    else:
        total = F.sum(c.cast("long")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))
