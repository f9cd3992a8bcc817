"""Bring the layered tables up to date with newly uploaded readings, touching only the accounts' parts concerned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.plans import gold, silver
from carelens.plans.layers import run_together
from carelens.sources.tables import Warehouse, part_of

WEEK_KEYS = ["user_id", "user_group", "age", "week_start"]


def changed_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or has with other values, and which of the two (``change``)."""
    values = [c for c in after.columns if c not in WEEK_KEYS]
    old = before.select(*(F.col(c).alias(f"old_{c}") for c in before.columns))
    same_key = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in WEEK_KEYS))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in values))
    known = F.col("old_days_recorded").isNotNull()
    found = after.join(old, same_key, "left").where(~known | ~same)
    return found.select(*after.columns, F.when(known, "changed").otherwise("new").alias("change"))


def add_uploads(warehouse: Warehouse, readings: DataFrame, batch: str, parts: int) -> DataFrame:
    """Add a batch of readings to all tables that follow from them, and return the weekly rows that it changed.

    The tables must be stored in ``parts`` (see ``refresh_layers``). Parts in
    which no account has a new reading keep their files, and so do the tables
    without accounts. ``batch`` is a name of letters and digits that no other
    batch has. A batch is added once: after a stop, or by mistake, the same
    call can be made again, replaces the same parts and returns the same rows.

    A week is ``changed`` if the table had a row with its account, label, age
    and first day before the batch, whether or not its means moved.
    """
    if not batch.isalnum():
        raise ValueError(f"the name of a batch has letters and digits only, not {batch!r}")
    if not warehouse.holds("raw_health_records", batch):
        warehouse.replace_parts(readings, "raw_health_records", "user_id", parts, only=[], label=batch)
    touched = sorted(row[0] for row in readings.select(part_of("user_id", parts)).distinct().collect())

    raw = warehouse.scan_parts("raw_health_records", touched)
    warehouse.replace_parts(silver.clean_health_records(raw), "stg_health_records", "user_id", parts, touched)
    panel, facilities = warehouse.scan_parts("stg_health_records", touched), warehouse.scan_table("stg_ltc_facilities")
    run_together(
        [
            lambda: warehouse.replace_parts(gold.health_weekly(panel), "gold_health_weekly", "user_id", parts, touched),
            lambda: warehouse.replace_parts(gold.health_capacity_cross(panel, facilities), "gold_ltc_health_cross", "user_id", parts, touched),
        ]
    )
    earlier = silver.clean_health_records(warehouse.scan_parts("raw_health_records", touched, without=batch))
    return changed_weeks(gold.health_weekly(earlier), warehouse.scan_parts("gold_health_weekly", touched))
