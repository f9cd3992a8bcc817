"""Analysis tables behind the five questions: ranking, trends, risk, tests and fits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import exact_mean, strip_white_space
from carelens.operators.capacity import classify_tiers
from carelens.operators.panel import STUDY_CALENDAR, Calendar, day_masks
from carelens.operators.permutation import permutation_test
from carelens.operators.ranking import exact_median, value_positions
from carelens.operators.stats import linear_fit, pearson_test, spearman_test
from carelens.sources.tables import materialize

HEALTH_METRICS = ("avg_stress", "avg_steps", "avg_hrv")
DENSITY = "beds_per_1000_seniors"


def median_value(df: DataFrame, col: str = DENSITY):
    """Exact median of the non-NULL values of ``col`` as a number (None when there are none).

    Computed with a distributed rank; only the single result reaches the driver.
    """
    rows = exact_median(df, col).select("median").collect()
    return rows[0][0] if rows else None


def column_median(df: DataFrame, col: str = DENSITY) -> DataFrame:
    """One row: the number of non-NULL values and their exact median (NULL when none)."""
    median = median_value(df, col)
    return df.agg(F.count(col).cast("long").alias("n")).withColumn(
        "median_beds_per_1000", F.lit(median).cast("double")
    )


def bed_gap_ranking(gap: DataFrame) -> DataFrame:
    """Counties by bed density with a shortage tier and the median density on every row.

    The median is a single number computed once with a distributed rank and
    attached as a literal.
    """
    median = median_value(gap, DENSITY)
    tiered = classify_tiers(gap.select("county", DENSITY, "senior_population_65plus"))
    return tiered.withColumn("median_beds_per_1000", F.lit(median).cast("double")).orderBy(
        F.asc_nulls_last(DENSITY), F.asc_nulls_last("county")
    )


def bottom_counties(gap: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` counties with the fewest beds per 1,000 seniors (a top-k, not a full sort)."""
    return (
        gap.select("county", DENSITY, "senior_population_65plus")
        .orderBy(F.asc_nulls_last(DENSITY), F.asc_nulls_last("county"))
        .limit(k)
    )


def cohort_trend(weekly: DataFrame) -> DataFrame:
    """Per cohort label and week: unrounded mean of the accounts' weekly HRV and sleep means."""
    return weekly.groupBy("user_group", "week_start").agg(
        exact_mean("avg_hrv", "double").alias("avg_hrv"),
        exact_mean("avg_sleep_hrs", "double").alias("avg_sleep_hrs"),
    )


def county_risk_summary(cross: DataFrame) -> DataFrame:
    """Per county: seniors' mean stress and steps, free beds, occupancy and high-risk count."""
    return cross.groupBy("county").agg(
        exact_mean("avg_stress", "double").alias("avg_stress"),
        exact_mean("avg_steps", "double").alias("avg_steps"),
        F.max("available_beds").alias("available_beds"),
        F.max("avg_occupancy_rate_pct").alias("avg_occupancy_rate_pct"),
        F.count_if(F.col("is_high_risk")).cast("long").alias("high_risk_count"),
    )


def county_health_means(cross: DataFrame) -> DataFrame:
    """Per county: unrounded means of its seniors' stress, steps and HRV profiles."""
    return cross.groupBy("county").agg(*[exact_mean(m, "double").alias(m) for m in HEALTH_METRICS])


def merge_county_metrics(health: DataFrame, gap: DataFrame) -> DataFrame:
    """County health means beside bed density and occupancy; counties on both sides only."""
    return health.join(gap.select("county", DENSITY, "avg_occupancy_rate_pct"), "county", "inner")


def _long_metrics(merged: DataFrame) -> DataFrame:
    """One row per (metric, county) with x = bed density and y = the metric."""
    return merged.unpivot(
        ["county", DENSITY], list(HEALTH_METRICS), "metric", "y"
    ).select("metric", "county", F.col(DENSITY).cast("double").alias("x"), F.col("y").cast("double").alias("y"))


def correlation_report(merged: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of bed density against each county health metric.

    Significant when the smaller available p-value is below 0.05. The
    county table is materialized first: the rank steps read it several times.
    """
    long = _long_metrics(materialize(merged))
    pear = pearson_test(long, "x", "y", "metric", "pearson_r", "pearson_p")
    spear = spearman_test(long, "x", "y", "metric", "spearman_rho", "spearman_p").drop("n")
    metrics = long.select("metric").distinct()
    out = metrics.join(pear, "metric", "left").join(spear, "metric", "left")
    return out.select(
        "metric",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        "pearson_r",
        "pearson_p",
        "spearman_rho",
        "spearman_p",
        F.coalesce(F.least("pearson_p", "spearman_p") < 0.05, F.lit(False)).alias("significant"),
    )


def correlation_permutation_test(merged: DataFrame) -> DataFrame:
    """Whether bed density goes with senior health, by a test that holds for few counties and for six tests at once."""
    return permutation_test(merged, DENSITY, list(HEALTH_METRICS)).withColumnRenamed("column", "metric")


def density_fit_lines(merged: DataFrame) -> DataFrame:
    """Least-squares line of each metric on bed density, with each county's fitted value.

    The county table is materialized first: the fit and the fitted values both read it.
    """
    long = _long_metrics(materialize(merged)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fits = linear_fit(long, "x", "y", "metric").drop("n")
    return long.join(fits, "metric").select(
        "metric",
        "county",
        "x",
        "y",
        "slope",
        "intercept",
        (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted"),
    )


def county_name_variants(facilities: DataFrame) -> DataFrame:
    """County labels that name the same county in different spellings.

    Labels are compared after removing surrounding white space of every kind
    and writing the variant character 台 as 臺. One row per label of every
    county that appears under two or more labels, with its listing count.
    """
    canonical = F.replace(strip_white_space("county"), F.lit("台"), F.lit("臺"))
    labels = (
        facilities.where(F.col("county").isNotNull())
        .groupBy(canonical.alias("canonical_county"), "county")
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
    )
    spread = labels.groupBy("canonical_county").agg(F.count(F.lit(1)).cast("long").alias("variants"))
    return labels.join(spread.where(F.col("variants") > 1), "canonical_county").select(
        "canonical_county", "county", "listings", "variants"
    )


def weekly_coverage(panel: DataFrame, calendar: Calendar = STUDY_CALENDAR) -> DataFrame:
    """Per account and week: calendar days, days with an observed reading, and their ratio.

    ``calendar_days`` counts the days of the week inside the calendar, also
    those whose readings were all out of range and so are not on the panel.

    An account's days are gathered as bits, so it takes one small row of memory
    and of the shuffle, and its weeks are counted from these.
    """
    day = F.datediff("date", F.lit(calendar.start)).alias("_day")
    masks = (*day_masks("_day", F.lit(True), "_listed", calendar), *day_masks("_day", ~F.col("is_imputed"), "_observed", calendar))
    accounts = panel.select("user_id", day, "is_imputed").groupBy("user_id").agg(*masks)
    weeks = []
    for first in range(-calendar.start.weekday(), calendar.days, 7):
        days = range(max(first, 0), min(first + 7, calendar.days))

        def counted(name: str) -> Column:
            """Days of this week whose bit is set."""
            bits = [(w, sum(1 << (d - 64 * w) for d in days if d // 64 == w)) for w in sorted({d // 64 for d in days})]
            signed = ((w, b - (1 << 64) if b >> 63 else b) for w, b in bits)
            return sum((F.bit_count(F.coalesce(f"{name}{w}", F.lit(0)).bitwiseAND(F.lit(b).cast("long"))) for w, b in signed), F.lit(0)).cast("long")

        monday = F.lit(calendar.start + dt.timedelta(days=first)).alias("week_start")
        weeks.append(F.struct(monday, F.lit(len(days)).cast("long").alias("calendar_days"), counted("_observed").alias("observed_days"), counted("_listed").alias("listed")))
    found = accounts.select("user_id", F.explode(F.array(*weeks)).alias("week")).select("user_id", "week.*").where(F.col("listed") > 0)
    return found.drop("listed").withColumn("coverage", F.col("observed_days") / F.col("calendar_days"))


def upload_lag_profile(readings: DataFrame) -> DataFrame:
    """How many days after its date each reading was uploaded, with cumulative shares.

    The cumulative share up to a lag is the fraction of readings a stream
    would keep with a watermark of that many days; it tells how long a
    streaming rollup must keep its state.
    """
    lag = F.datediff(F.to_date("uploaded_at"), F.col("date")).alias("lag_days")
    counts = readings.groupBy(lag).agg(F.count(F.lit(1)).alias("readings")).where(F.col("lag_days").isNotNull())
    pos = value_positions(counts, "lag_days", "readings")
    return pos.select(
        F.col("lag_days").cast("int").alias("lag_days"),
        F.col("readings").cast("long").alias("readings"),
        (F.col("readings") / F.col("group_total")).alias("share"),
        ((F.col("below") + F.col("readings")) / F.col("group_total")).alias("cumulative_share"),
    )


def account_load(readings: DataFrame) -> DataFrame:
    """Per account: readings, days with readings, most readings on one day, and share of all rows.

    Shared or demo accounts stand out with many readings per day and a large
    share. Counts per account-day are combined map-side before the per-account
    totals, so the busiest account costs one row per task.
    """
    per_day = readings.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_account = per_day.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("readings"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
        F.max("_n").cast("long").alias("max_readings_per_day"),
    )
    total = readings.count()
    return per_account.withColumn("share_of_readings", F.col("readings") / F.lit(float(total)))


def age_changes(readings: DataFrame) -> DataFrame:
    """Accounts whose reported age changes: youngest and oldest age and the first day of the oldest.

    Such accounts appear once per age in the weekly and risk tables. Rows are
    reduced per (account, age) first, so no reading is joined or shuffled
    whole, however many rows one account holds.
    """
    rows = readings.where(F.col("user_id").isNotNull() & F.col("age").isNotNull())
    per_age = rows.groupBy("user_id", "age").agg(F.min("date").alias("_first"))
    per_account = per_age.groupBy("user_id").agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.count(F.lit(1)).cast("long").alias("ages"),
        F.max_by("_first", "age").alias("first_date_at_max_age"),
    )
    return per_account.where(F.col("ages") > 1)
