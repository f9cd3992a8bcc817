"""Daily panel operators: calendar, account-day grid, densification and rollups.

The panel has one row per account and calendar day (more when an account
uploads several readings for a day). It is built without joining the
readings to the grid: a reading that falls inside the calendar already sits
in its own grid cell, so only the cells *without* a reading have to be
generated. Those are found per account from the bounded set of its reading
days, which keeps the large reading table free of any shuffle and makes a hot
account (one holding a third of all rows) cost no more than any other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import exact_mean, round_half_away


@dataclass(frozen=True)
class Calendar:
    """A run of consecutive days; ``days`` counts them, the first is ``start``."""

    start: dt.date = dt.date(2024, 1, 1)
    days: int = 90

    @property
    def end(self) -> dt.date:
        return self.start + dt.timedelta(days=self.days - 1)

    def contains(self, date_col: Column | str) -> Column:
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return c.between(F.lit(self.start), F.lit(self.end))

    def days_array(self) -> Column:
        """All calendar days as an array column (``sequence`` is inclusive)."""
        return F.sequence(F.lit(self.start), F.lit(self.end))


# The 90-day study calendar, 2024-01-01 (a Monday) to 2024-03-30.
STUDY_CALENDAR = Calendar()

# Rounding of weekly and whole-period means, in decimals.
MEAN_DIGITS = {"sleep_hrs": 2, "hrv": 1, "steps": 0, "stress": 2}


def date_spine(spark, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """One row per calendar day."""
    return spark.range(1).select(F.explode(calendar.days_array()).alias("date"))


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value like any other."""
    return df.select(*cols).distinct()


def entity_date_grid(df: DataFrame, key: str = "user_id", calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """Every distinct ``key`` (NULL counting as one) paired with every calendar day.

    Each distinct key expands to its calendar days with a generator, so no
    join is needed.
    """
    return df.select(key).distinct().select(key, F.explode(calendar.days_array()).alias("date"))


def calendar_readings(df: DataFrame, key: str = "user_id", date: str = "date", calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """Readings that land in a grid cell: a non-NULL account and a calendar date."""
    return df.where(F.col(key).isNotNull() & calendar.contains(date))


def day_masks(day: str, inside: Column, name: str, calendar: Calendar = STUDY_CALENDAR) -> list[Column]:
    """Aggregates ``name0``, ``name1``, ... with a bit for each calendar day on which a row is ``inside``.

    ``day`` is a column with the day's number from 0. Each mask has 64 days, and is NULL without any.
    """
    masks = []
    for w in range((calendar.days + 63) // 64):
        bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), {day} - {64 * w})")
        masks.append(F.bit_or(F.when(inside & (F.col(day) >= 64 * w) & (F.col(day) < 64 * (w + 1)), bit)).alias(f"{name}{w}"))
    return masks


def gap_cells(df: DataFrame, key: str = "user_id", date: str = "date", calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """(key, date) grid cells without any reading.

    One aggregation per account ORs its reading days into bitmasks (one bit
    per calendar day, 64 days per long), a fixed-size buffer that Spark
    combines map-side whatever the account's size. Each account then expands
    to the days whose bit is clear. A NULL account matches no reading, so it
    gets every day.
    """
    words = (calendar.days + 63) // 64
    day = F.datediff(F.col(date), F.lit(calendar.start))
    inside = F.col(key).isNotNull() & calendar.contains(date)
    seen = df.select(key, date, day.alias("_day")).groupBy(key).agg(*day_masks("_day", inside, "_days", calendar))
    words_arr = ", ".join(f"coalesce(_days{w}, CAST(0 AS BIGINT))" for w in range(words))
    start = calendar.start.isoformat()
    missing_days = F.expr(
        f"transform(filter(sequence(0, {calendar.days - 1}), "
        f"i -> (shiftright(element_at(array({words_arr}), CAST(i DIV 64 AS INT) + 1), i % 64) & 1) = 0), "
        f"i -> date_add(DATE'{start}', i))"
    )
    return seen.select(key, F.explode(missing_days).alias(date))


def densify_panel(
    df: DataFrame,
    key: str = "user_id",
    date: str = "date",
    calendar: Calendar = STUDY_CALENDAR,
) -> DataFrame:
    """Readings on the account-day grid, with an all-NULL row for each empty cell.

    Equal to left-joining the readings onto ``entity_date_grid``: every
    reading inside the calendar is kept (repeats included), each cell without
    one gets a single row whose other columns are NULL, and readings dated
    outside the calendar or without an account do not appear.
    """
    values = [c for c in df.columns if c not in (key, date)]
    real = calendar_readings(df, key, date, calendar)
    gaps = gap_cells(df, key, date, calendar).select(
        key, date, *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in values]
    )
    return real.select(key, date, *values).unionByName(gaps)


def week_start(date: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "week")


def rounded_means(df: DataFrame, digits: dict[str, int] = MEAN_DIGITS) -> list[Column]:
    """``avg_<metric>`` columns: exact means of non-NULL values, rounded half away from zero."""
    return [
        round_half_away(exact_mean(m, df.schema[m].dataType), d).alias(f"avg_{m}")
        for m, d in digits.items()
    ]


def weekly_rollup(
    df: DataFrame,
    keys: list[str],
    date: str = "date",
    digits: dict[str, int] = MEAN_DIGITS,
    count_col: str = "days_recorded",
) -> DataFrame:
    """Means per ``keys`` and Monday-start week, plus the number of rows.

    All aggregates are partial (sums and counts), so a hot account is
    combined map-side before the shuffle.
    """
    return df.groupBy(*keys, week_start(date).alias("week_start")).agg(
        *rounded_means(df, digits), F.count(F.lit(1)).alias(count_col)
    )


# Order of the whole-period profile columns.
PROFILE_DIGITS = {"stress": 2, "steps": 0, "hrv": 1, "sleep_hrs": 2}


def entity_profile(observed: DataFrame, key: str = "user_id", digits: dict[str, int] = PROFILE_DIGITS) -> DataFrame:
    """Whole-period rounded means per ``key`` over the rows given (already filtered)."""
    return observed.groupBy(key).agg(*rounded_means(observed, digits))
