"""Typed tables from headed CSV files of unknown schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.files import scan_text_csv
from carelens.sources.tables import Warehouse

# Types from the narrowest to the widest; bit k of a cell's mask says that the k-th one fits.
TYPES = ("bigint", "double", "date", "timestamp_ntz", "string")

_WHOLE = r"^-?(0|[1-9][0-9]*)$"
_DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+(E-?[0-9]+)?)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# A double keeps any number of up to this many digits.
_SAFE_DIGITS = 15
# Numbers with so few digits are told by their text alone.
_SHORT_WHOLE = r"^-?(0|[1-9][0-9]{0,14})$"
_SHORT_DECIMAL = r"^-?(0|[1-9][0-9]*)\.[0-9]+$"

REPORT = "table_name string, column_name string, position int, inferred_type string, non_empty long"


def fitting_types(cell: Column) -> Column:
    """Mask of the types that hold a text without changing its value; NULL for an empty cell.

    Leading zeros, thousands separators and surrounding spaces make a number
    text, as do more digits than a double keeps. The common forms are decided
    by the first test that they pass, and only the rest is tried against every type.
    """
    only = {kind: (1 << k) | (1 << TYPES.index("string")) for k, kind in enumerate(TYPES)}
    size, text = F.length(cell), F.lit(only["string"])
    # Numbers, dates and times begin with a digit or a minus sign.
    plain = (cell < "-") | (cell >= ":")
    day = F.when(cell.try_cast("date").isNotNull(), only["date"]).otherwise(text)
    moment = F.when(cell.try_cast("timestamp_ntz").isNotNull(), only["timestamp_ntz"]).otherwise(text)
    common = (
        F.when(cell.isNull() | (cell == ""), F.lit(None).cast("int"))
        .when(plain, text)
        .when((size <= _SAFE_DIGITS + 1) & cell.rlike(_SHORT_WHOLE), only["bigint"] | only["double"])
        .when((size <= _SAFE_DIGITS + 1) & cell.rlike(_SHORT_DECIMAL), only["double"])
        .when((size == 10) & cell.rlike(_DATE), day)
        .when((size >= 19) & cell.rlike(_TIMESTAMP), moment)
    )
    return common.otherwise(_every_fitting_type(cell))


def _every_fitting_type(cell: Column) -> Column:
    """The mask of ``fitting_types`` for a text that isn't empty, by trying each type."""
    digits = F.length(F.regexp_replace(F.regexp_replace(cell, r"E.*$|[-.]", ""), "^0+", ""))
    double = cell.try_cast("double")
    kept = cell.rlike(_DECIMAL) & double.isNotNull() & ((digits <= _SAFE_DIGITS) | (double.cast("string") == cell))
    fits = [
        cell.rlike(_WHOLE) & cell.try_cast("bigint").isNotNull(),
        kept & (F.abs(double) < float("inf")),
        cell.rlike(_DATE) & cell.try_cast("date").isNotNull(),
        cell.rlike(_TIMESTAMP) & cell.try_cast("timestamp_ntz").isNotNull(),
        F.lit(True),
    ]
    return sum((F.coalesce(fit, F.lit(False)).cast("int") * (1 << k) for k, fit in enumerate(fits)), F.lit(0))


def infer_types(text: DataFrame) -> list[tuple[str, str, int]]:
    """Name, narrowest type and number of non-empty cells of each column of an all-text table.

    One pass over every row: each task keeps the types that still fit a
    column, and these sets are intersected. A column without values is text.
    """
    masks = F.transform(F.array(*(F.col(f"`{c}`") for c in text.columns)), fitting_types)
    cells = text.select(F.posexplode(masks).alias("place", "fits"))
    found = cells.groupBy("place").agg(F.bit_and("fits").alias("fits"), F.count("fits").alias("n"))
    by_place = {row["place"]: row for row in found.collect()}
    out = []
    for place, name in enumerate(text.columns):
        fits, n = (by_place[place]["fits"], by_place[place]["n"]) if place in by_place else (None, 0)
        kind = next(t for k, t in enumerate(TYPES) if fits & (1 << k)) if fits else "string"
        out.append((name, kind, n))
    return out


def load_untyped_csv(spark: SparkSession, files: dict[str, str], warehouse: Warehouse, multi_line: bool = True) -> DataFrame:
    """Load each folder of headed CSV files (table name to path) as a typed table, and report the types.

    The tables replace earlier ones of the same names and hold every row.
    Empty cells of text columns stay as they are, all others become NULL.
    Returns one row per table and column: ``table_name``, ``column_name``,
    ``position`` in the file from 1, ``inferred_type`` and ``non_empty`` rows.
    """
    report = []
    for table, path in files.items():
        text = scan_text_csv(spark, path, multi_line)
        types = infer_types(text)
        typed = [F.col(f"`{c}`") if kind == "string" else F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kind).alias(c) for c, kind, _ in types]
        warehouse.replace_table(text.select(*typed), table)
        report += [(table, column, place, kind, n) for place, (column, kind, n) in enumerate(types, 1)]
    return spark.createDataFrame(report, REPORT)
