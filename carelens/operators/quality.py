"""Declared column rules (not NULL, unique, accepted values) evaluated as reports.

A rule's failures follow the usual data-test conventions: for ``not_null``
the NULL rows; for ``unique`` the non-NULL values seen in more than one row;
for ``accepted_values`` the distinct non-NULL values outside the list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    rule: str
    values: tuple[str, ...] = ()


# Accepted cohort labels and facility types.
COHORTS = ("senior", "midage", "healthy")
FACILITY_TYPES = ("居家式", "社區式", "機構式")

# The declared rules of the silver and gold tables, in declaration order.
DECLARED_RULES: tuple[Rule, ...] = (
    *(Rule("stg_health_records", c, "not_null") for c in ("user_id", "date", "user_group", "sleep_hrs", "hrv", "steps", "stress")),
    Rule("stg_health_records", "user_group", "accepted_values", COHORTS),
    *(Rule("stg_ltc_facilities", c, "not_null") for c in ("facility_id", "county", "facility_type", "approved_beds", "occupancy_rate_pct")),
    Rule("stg_ltc_facilities", "facility_id", "unique"),
    Rule("stg_ltc_facilities", "facility_type", "accepted_values", FACILITY_TYPES),
    *(
        Rule("gold_ltc_gap", c, "not_null")
        for c in (
            "county",
            "facility_count",
            "total_approved_beds",
            "available_beds",
            "avg_occupancy_rate_pct",
            "senior_population_65plus",
            "beds_per_1000_seniors",
        )
    ),
    Rule("gold_ltc_gap", "county", "unique"),
    *(Rule("gold_health_weekly", c, "not_null") for c in ("user_id", "user_group", "week_start", "avg_hrv", "avg_steps", "avg_stress")),
    *(Rule("gold_ltc_health_cross", c, "not_null") for c in ("user_id", "county", "avg_stress", "avg_steps", "is_high_risk")),
    Rule("gold_ltc_health_cross", "user_id", "unique"),
)


def check_not_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL count per column, from one aggregate over the table."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures")) for c in cols])
        ).alias("r")
    )
    return stacked.select("r.column_name", "r.failures", (F.col("r.failures") == 0).alias("passed"))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their number of rows."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values`` (exact text), with their number of rows."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    )


def _failure_count(df: DataFrame, rule: Rule) -> DataFrame:
    if rule.rule == "unique":
        found = check_unique(df, rule.column)
    else:
        found = check_accepted_values(df, rule.column, rule.values)
    return found.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def quality_report(tables: dict[str, DataFrame], rules: tuple[Rule, ...] = DECLARED_RULES) -> DataFrame:
    """Evaluate every rule and report (table, column, rule, failures, passed), one row per rule.

    The not-NULL rules of a table share one aggregate; each unique and
    accepted-values rule is one grouping. Failing rules are reported, never raised.
    """
    parts = []
    by_table: dict[str, list[str]] = {}
    for r in rules:
        if r.rule == "not_null":
            by_table.setdefault(r.table, []).append(r.column)
    for table, cols in by_table.items():
        nn = check_not_null(tables[table], cols)
        parts.append(
            nn.select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.lit("not_null").alias("rule"),
                "failures",
            )
        )
    for r in rules:
        if r.rule == "not_null":
            continue
        parts.append(
            _failure_count(tables[r.table], r).select(
                F.lit(r.table).alias("table_name"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.rule).alias("rule"),
                "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
