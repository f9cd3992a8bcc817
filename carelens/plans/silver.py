"""Silver tables: the dense daily panel and the cleaned facility registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import checked_int
from carelens.operators.clean import (
    conform_columns,
    filter_positive,
    flag_missing,
    safe_rate,
    trim_labels,
    valid_ranges,
)
from carelens.operators.panel import STUDY_CALENDAR, Calendar, calendar_readings, gap_cells

PANEL_COLUMNS = ["user_id", "date", "age", "user_group", "sleep_hrs", "hrv", "steps", "stress", "is_imputed"]

FACILITY_COLUMNS = [
    "facility_id",
    "facility_name",
    "county",
    "district",
    "facility_type",
    "approved_beds",
    "occupied_beds",
    "occupancy_rate_pct",
    "address",
    "phone",
]


def panel_readings(raw: DataFrame, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """The rows of the daily panel that hold a reading.

    Readings of a known account inside the calendar, with out-of-range sleep
    or HRV removed, typed and flagged. A narrow, filter-only plan whose
    filters reach the Parquet scan.
    """
    real = calendar_readings(raw, "user_id", "date", calendar).where(valid_ranges())
    return flag_missing(conform_columns(real)).select(*PANEL_COLUMNS)


def panel_gaps(raw: DataFrame, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """The rows of the daily panel for account-days without any reading: all values NULL."""
    gaps = gap_cells(raw, "user_id", "date", calendar)
    return gaps.select(
        "user_id",
        "date",
        F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("user_group"),
        F.lit(None).cast("double").alias("sleep_hrs"),
        F.lit(None).cast("int").alias("hrv"),
        F.lit(None).cast("int").alias("steps"),
        F.lit(None).cast("int").alias("stress"),
        F.lit(True).alias("is_imputed"),
    )


def clean_health_records(raw: DataFrame, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """Dense, typed, flagged daily panel: every account on every calendar day.

    Equal to left-joining the readings onto the account-day grid and then
    dropping out-of-range sleep (outside [0, 24]) and negative HRV: an outlier
    day therefore has no row at all, repeated readings all stay, a NULL
    account gets a gap row for every day, and ``is_imputed`` marks rows whose
    sleep is NULL. Nothing is filled in.
    """
    return panel_readings(raw, calendar).unionByName(panel_gaps(raw, calendar))


def observed_readings(raw: DataFrame, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """Observed panel rows (``is_imputed`` false): readings with a sleep value.

    Gap rows are always imputed, so the observed part of the panel needs no
    grid at all.
    """
    return panel_readings(raw, calendar).where(~F.col("is_imputed"))


def clean_facilities(raw: DataFrame) -> DataFrame:
    """Facilities with positive capacity, trimmed labels and an occupancy rate.

    Labels lose surrounding Unicode space separators only (tabs, case and
    spelling variants stay). The rate is occupied / approved x 100 rounded to
    one decimal. Repeated rows and relisted ids all stay.
    """
    kept = trim_labels(filter_positive(raw))
    return kept.select(
        "facility_id",
        "facility_name",
        "county",
        "district",
        "facility_type",
        checked_int("approved_beds", "approved_beds").alias("approved_beds"),
        checked_int("occupied_beds", "occupied_beds").alias("occupied_beds"),
        safe_rate("occupied_beds", "approved_beds", 100.0, 1).alias("occupancy_rate_pct"),
        "address",
        "phone",
    )


def silver_drop_audit(readings: DataFrame, facilities: DataFrame, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """Input rows the silver layer discards, counted by their first reason.

    Readings: no account, dated outside the calendar, sleep out of range,
    negative HRV. Listings: capacity not positive. Reasons without rows are
    omitted.
    """
    lo, hi = 0.0, 24.0
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(~calendar.contains("date"), F.lit("out_of_calendar"))
        .when(F.col("sleep_hrs").isNotNull() & ~F.col("sleep_hrs").between(lo, hi), F.lit("sleep_out_of_range"))
        .when(F.col("hrv") < 0, F.lit("hrv_negative"))
    )
    r = readings.select(reason.alias("reason")).where(F.col("reason").isNotNull())
    r = r.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    f = facilities.where(F.coalesce(F.col("approved_beds") <= 0, F.lit(True)))
    f = f.agg(F.count(F.lit(1)).cast("long").alias("rows")).where(F.col("rows") > 0)
    return r.select(F.lit("health_readings").alias("table_name"), "reason", "rows").unionByName(
        f.select(F.lit("care_facilities").alias("table_name"), F.lit("beds_not_positive").alias("reason"), "rows")
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """One reading per account and day: the latest upload, re-uploads replacing earlier values.

    The newest row is picked with one ``max`` over a struct that starts with
    the upload time (the remaining columns break ties deterministically), an
    aggregate Spark combines map-side, so an account uploading many times a
    day never gathers its rows in one task. Readings without an account are
    kept as they are, since they cannot be matched to one another.
    """
    cols = [c for c in readings.columns if c not in ("user_id", "date", "uploaded_at")]
    keyed = readings.where(F.col("user_id").isNotNull())
    newest = keyed.groupBy("user_id", "date").agg(F.max(F.struct("uploaded_at", *cols)).alias("_r"))
    picked = newest.select("user_id", "date", *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.uploaded_at").alias("uploaded_at"))
    return picked.unionByName(readings.where(F.col("user_id").isNull()).select(*picked.columns)).select(*readings.columns)
