"""Row-level cleaning: typing, range filters, flags, label trimming and rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import checked_int, round_half_away, strip_space_separators

# Physically possible ranges of the daily measures; NULL always passes.
SLEEP_HOURS_RANGE = (0.0, 24.0)
MIN_HRV = 0


def conform_columns(readings: DataFrame) -> DataFrame:
    """Select, type and rename reading columns into the silver layout.

    ``group`` becomes ``user_group`` unchanged; integer measures become int and
    a value that does not fit fails the job; ``uploaded_at`` is dropped.
    """
    return readings.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("date").cast("date").alias("date"),
        checked_int("age", "age").alias("age"),
        F.col("group").cast("string").alias("user_group"),
        F.col("sleep_hrs").cast("double").alias("sleep_hrs"),
        checked_int("hrv", "hrv").alias("hrv"),
        checked_int("steps", "steps").alias("steps"),
        checked_int("stress", "stress").alias("stress"),
    )


def valid_ranges(sleep_col: str = "sleep_hrs", hrv_col: str = "hrv") -> Column:
    """True when sleep is NULL or within its range and HRV is NULL or non-negative."""
    lo, hi = SLEEP_HOURS_RANGE
    sleep_ok = F.coalesce(F.col(sleep_col).between(lo, hi), F.lit(True))
    hrv_ok = F.coalesce(F.col(hrv_col) >= MIN_HRV, F.lit(True))
    return sleep_ok & hrv_ok


def filter_valid_ranges(df: DataFrame, sleep_col: str = "sleep_hrs", hrv_col: str = "hrv") -> DataFrame:
    """Keep rows whose sleep and HRV are missing or physically possible."""
    return df.where(valid_ranges(sleep_col, hrv_col))


def flag_missing(df: DataFrame, probe: str = "sleep_hrs", flag: str = "is_imputed") -> DataFrame:
    """Add ``is_imputed``: true exactly when the probe column is NULL. Nothing is filled in."""
    return df.withColumn(flag, F.col(probe).isNull())


def trim_labels(df: DataFrame, cols: tuple[str, ...] = ("county", "district", "facility_type")) -> DataFrame:
    """Strip leading and trailing Unicode space separators (not tabs) from label columns."""
    return df.withColumns({c: strip_space_separators(c) for c in cols})


def filter_positive(df: DataFrame, col: str = "approved_beds") -> DataFrame:
    """Drop rows whose ``col`` is zero, negative or NULL."""
    return df.where(F.col(col) > 0)


def safe_rate(num: Column | str, den: Column | str, scale: float = 100.0, digits: int = 1) -> Column:
    """``num / den * scale`` rounded half away from zero; NULL on a NULL or zero denominator."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return round_half_away(F.try_divide(num.cast("double"), den.cast("double")) * F.lit(float(scale)), digits)


def filter_observed(panel: DataFrame, cohort: str | None = "senior") -> DataFrame:
    """Keep observed panel rows (``is_imputed`` false), optionally of one exact cohort label."""
    cond = ~F.col("is_imputed")
    if cohort is not None:
        cond = cond & (F.col("user_group") == F.lit(cohort))
    return panel.where(cond)
