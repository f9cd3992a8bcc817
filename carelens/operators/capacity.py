"""County capacity: facility sums, population, county assignment and risk flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import exact_mean, round_half_away
from carelens.operators.clean import safe_rate
from carelens.operators.ranking import index_dimension

# Thresholds of the high-risk flag: mean stress at least 6, mean steps at
# most 3,000, county occupancy at least 70%.
HIGH_RISK_STRESS = 6
HIGH_RISK_STEPS = 3000
HIGH_RISK_OCCUPANCY = 70

# Bed-density tiers per 1,000 seniors: below 2.5 severe, below 4 low, else ample.
TIER_CUTS = (2.5, 4.0)


def capacity_summary(facilities: DataFrame, by: str = "county") -> DataFrame:
    """Per county: facility count, approved, occupied and free beds, mean occupancy.

    Free beds sum ``approved - occupied`` over listings with a known
    occupancy, so overfull listings subtract. The mean occupancy is the plain
    mean of the listings' rounded rates, rounded to one decimal.
    """
    free = F.when(F.col("occupied_beds").isNotNull(), F.col("approved_beds") - F.col("occupied_beds"))
    return facilities.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("facility_count"),
        F.sum(F.col("approved_beds").cast("long")).alias("total_approved_beds"),
        F.sum(F.col("occupied_beds").cast("long")).alias("total_occupied_beds"),
        F.sum(free.cast("long")).alias("available_beds"),
        round_half_away(exact_mean("occupancy_rate_pct", "double"), 1).alias("avg_occupancy_rate_pct"),
    )


def attach_population(summary: DataFrame, population: DataFrame, on: str = "county") -> DataFrame:
    """Left-join each county's senior population; unmatched counties keep NULL.

    Both sides are county-sized; adaptive execution broadcasts whichever is
    small enough at run time.
    """
    pop = population.select(on, F.col("senior_population_65plus").cast("long").alias("senior_population_65plus"))
    return summary.join(pop, on, "left")


def add_gap_rates(df: DataFrame) -> DataFrame:
    """Add the availability rate (%) and beds per 1,000 seniors."""
    return df.withColumns(
        {
            "available_rate_pct": safe_rate("available_beds", "total_approved_beds", 100.0, 1),
            "beds_per_1000_seniors": safe_rate("total_approved_beds", "senior_population_65plus", 1000.0, 2),
        }
    )


def account_number(id_col: str = "user_id") -> Column:
    """The integer in an account id after removing the letter ``U``."""
    return F.replace(F.col(id_col), F.lit("U"), F.lit("")).cast("long")


def assign_by_modulo(entities: DataFrame, dimension: DataFrame, id_col: str = "user_id", on: str = "county") -> DataFrame:
    """Give each entity the dimension row at index ``(number in its id - 1) mod n``.

    ``dimension`` holds ``on`` and ``idx`` (0 to n - 1). The remainder takes
    the sign of the dividend, so an id numbered 0 matches nothing. The count n
    is a single number fetched once; the dimension is joined on the index.
    """
    n = dimension.count()
    if n == 0:
        return entities.withColumn(on, F.lit(None).cast("string")).limit(0)
    key = (account_number(id_col) - F.lit(1)) % F.lit(n)
    keyed = entities.withColumn("_idx", key)
    return keyed.join(dimension.select(F.col("idx").alias("_idx"), on), "_idx").drop("_idx")


def join_profiles(assigned: DataFrame, profiles: DataFrame, county_stats: DataFrame) -> DataFrame:
    """Inner-join assigned entities to their profiles and their county's capacity."""
    stats = county_stats.select("county", "total_approved_beds", "available_beds", "avg_occupancy_rate_pct")
    joined = assigned.join(profiles, "user_id").join(stats, "county")
    front = [c for c in ("user_id", "age", "county") if c in joined.columns]
    return joined.select(*front, *[c for c in joined.columns if c not in front])


def high_risk(
    stress: str = "avg_stress",
    steps: str = "avg_steps",
    occupancy: str = "avg_occupancy_rate_pct",
) -> Column:
    """Stressed, inactive and in a full county, on the rounded values; NULL gives false."""
    cond = (
        (F.col(stress) >= HIGH_RISK_STRESS)
        & (F.col(steps) <= HIGH_RISK_STEPS)
        & (F.col(occupancy) >= HIGH_RISK_OCCUPANCY)
    )
    return F.coalesce(cond, F.lit(False))


def flag_high_risk(df: DataFrame) -> DataFrame:
    """Add ``is_high_risk``."""
    return df.withColumn("is_high_risk", high_risk())


def classify_tiers(df: DataFrame, col: str = "beds_per_1000_seniors", out: str = "tier") -> DataFrame:
    """Band bed density into 'severe', 'low' and 'ample'; NULL density gives a NULL tier."""
    severe, low = TIER_CUTS
    c = F.col(col)
    tier = (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c < severe, F.lit("severe"))
        .when(c < low, F.lit("low"))
        .otherwise(F.lit("ample"))
    )
    return df.withColumn(out, tier)


__all__ = [
    "account_number",
    "add_gap_rates",
    "assign_by_modulo",
    "attach_population",
    "capacity_summary",
    "classify_tiers",
    "flag_high_risk",
    "high_risk",
    "index_dimension",
    "join_profiles",
]
