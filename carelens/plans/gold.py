"""Gold tables: county capacity gap, weekly health means and the senior risk cross."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.capacity import (
    add_gap_rates,
    assign_by_modulo,
    attach_population,
    capacity_summary,
    flag_high_risk,
    join_profiles,
)
from carelens.operators.clean import filter_observed
from carelens.functions import round_half_away
from carelens.operators.panel import PROFILE_DIGITS, entity_profile, weekly_rollup
from carelens.operators.ranking import index_dimension

GAP_COLUMNS = [
    "county",
    "facility_count",
    "total_approved_beds",
    "total_occupied_beds",
    "available_beds",
    "avg_occupancy_rate_pct",
    "available_rate_pct",
    "senior_population_65plus",
    "beds_per_1000_seniors",
]

WEEKLY_COLUMNS = [
    "user_id",
    "user_group",
    "age",
    "week_start",
    "avg_sleep_hrs",
    "avg_hrv",
    "avg_steps",
    "avg_stress",
    "days_recorded",
]

CROSS_COLUMNS = [
    "user_id",
    "age",
    "county",
    "avg_stress",
    "avg_steps",
    "avg_hrv",
    "avg_sleep_hrs",
    "total_approved_beds",
    "available_beds",
    "avg_occupancy_rate_pct",
    "is_high_risk",
]

SENIOR = "senior"


def capacity_gap(facilities: DataFrame, population: DataFrame) -> DataFrame:
    """County capacity and care beds per 1,000 seniors (unordered).

    One aggregate shuffle over the facilities; the county-sized result is then
    joined to the population. ``order_gap`` gives the report order.
    """
    summary = capacity_summary(facilities)
    return add_gap_rates(attach_population(summary, population)).select(*GAP_COLUMNS)


def order_gap(gap: DataFrame) -> DataFrame:
    """Lowest bed density first, counties without a density last."""
    return gap.orderBy(F.asc_nulls_last("beds_per_1000_seniors"), F.asc_nulls_last("county"))


def health_weekly(panel: DataFrame) -> DataFrame:
    """Weekly means per account, cohort label and age over the observed panel rows (unordered).

    Accepts the full panel or only its reading rows: gap rows are always
    imputed and so never counted.
    """
    observed = filter_observed(panel, None)
    return weekly_rollup(observed, ["user_id", "user_group", "age"]).select(*WEEKLY_COLUMNS)


def order_weekly(weekly: DataFrame) -> DataFrame:
    """By cohort label, account and week (age breaks the rare tie of an age change)."""
    return weekly.orderBy(
        F.asc_nulls_last("user_group"), F.asc_nulls_last("user_id"), F.asc_nulls_last("week_start"), F.asc_nulls_last("age")
    )


def senior_profiles(panel: DataFrame) -> DataFrame:
    """Whole-period rounded means of every observed senior account."""
    return entity_profile(filter_observed(panel, SENIOR))


def assigned_seniors(panel: DataFrame, facilities: DataFrame) -> DataFrame:
    """Distinct (user_id, user_group, age) seniors, each given a county by account number."""
    seniors = panel.where(F.col("user_group") == SENIOR).select("user_id", "user_group", "age").distinct()
    return assign_by_modulo(seniors, index_dimension(facilities, "county"))


def _senior_account_ages(panel: DataFrame) -> DataFrame:
    """One row per senior (user_id, age) with sums and counts over its observed rows.

    Both the distinct seniors and their whole-period profiles come from this
    one aggregate, so the reading table is scanned and shuffled once.
    """
    rows = panel.where(F.col("user_group") == SENIOR)
    observed = ~F.col("is_imputed")
    sums = []
    for m in PROFILE_DIGITS:
        v = F.when(observed, F.col(m))
        total = v.cast("decimal(32,6)") if m == "sleep_hrs" else v.cast("long")
        sums += [F.sum(total).alias(f"_sum_{m}"), F.count(v).alias(f"_n_{m}")]
    return rows.groupBy("user_id", "age").agg(*sums, F.count_if(observed).alias("_observed"))


def _profiles_from_account_ages(account_ages: DataFrame) -> DataFrame:
    """Per account, rounded means from the per-age sums (accounts with observed rows only)."""
    merged = account_ages.where(F.col("_observed") > 0).groupBy("user_id").agg(
        *[F.sum(f"_sum_{m}").alias(f"_sum_{m}") for m in PROFILE_DIGITS],
        *[F.sum(f"_n_{m}").alias(f"_n_{m}") for m in PROFILE_DIGITS],
    )
    return merged.select(
        "user_id",
        *[
            round_half_away(F.try_divide(F.col(f"_sum_{m}").cast("double"), F.col(f"_n_{m}").cast("double")), d).alias(f"avg_{m}")
            for m, d in PROFILE_DIGITS.items()
        ],
    )


def health_capacity_cross(panel: DataFrame, facilities: DataFrame) -> DataFrame:
    """Senior health profiles beside their county's capacity, with a risk flag (unordered).

    One per-(account, age) aggregate over the readings yields both the
    seniors to assign and their profiles; it combines map-side, so the shared
    account is no hotter than any other. The county tables are tiny and are
    broadcast at run time by adaptive execution.
    """
    account_ages = _senior_account_ages(panel)
    seniors = account_ages.select("user_id", "age")
    assigned = assign_by_modulo(seniors, index_dimension(facilities, "county"))
    profiles = _profiles_from_account_ages(account_ages)
    joined = join_profiles(assigned, profiles, capacity_summary(facilities))
    return flag_high_risk(joined).select(*CROSS_COLUMNS)


def order_cross(cross: DataFrame) -> DataFrame:
    """High-risk seniors first, most stressed first; account and age break ties."""
    return cross.orderBy(
        F.desc_nulls_last("is_high_risk"), F.desc_nulls_last("avg_stress"), F.asc_nulls_last("user_id"), F.asc_nulls_last("age")
    )
