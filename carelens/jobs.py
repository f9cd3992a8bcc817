"""Named jobs: each reads the raw tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
tables as Parquet (``health_readings``, ``care_facilities``,
``census_ages``). Jobs that must store a table write it under the session's
shared folder (see ``work_root``) and return the table as read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import capacity, census, clean, panel, quality, ranking, stats
from carelens.plans import accounts, analysis, gold, population, registry, silver
from carelens.plans.layers import Landing, run_together
from carelens.sources.files import scan_csv, sink_csv
from carelens.sources.schemas import CLEAN_FACILITIES, POPULATION
from carelens.sources.tables import Warehouse, shared_root, table_counts as count_tables

RAW_TABLES = ("health_readings", "care_facilities", "census_ages")


# ---------------------------------------------------------------- locations


def work_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of this library's tables for one set of raw tables."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/carelens/{tag}"


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Where the jobs store their tables for this folder of raw tables."""
    return Warehouse(spark, f"{work_root(spark, tables_dir)}/warehouse")


def landing(spark: SparkSession, tables_dir: str) -> Landing:
    """Where landing files for this folder of raw tables are written."""
    return Landing(f"{work_root(spark, tables_dir)}/landing")


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of the folder, as Parquet."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark, d):
    """The raw daily readings."""
    return raw(spark, d, "health_readings")


def facilities(spark, d):
    """The raw facility registry."""
    return raw(spark, d, "care_facilities")


def census_ages(spark, d):
    """The raw wide census table."""
    return raw(spark, d, "census_ages")


# ------------------------------------------------------- derived DataFrames


def _panel(spark, d):
    return silver.clean_health_records(readings(spark, d))


def _facilities(spark, d):
    return silver.clean_facilities(facilities(spark, d))


def _population(spark, d):
    return population.senior_population(census_ages(spark, d))


def _gap(spark, d):
    return gold.capacity_gap(_facilities(spark, d), _population(spark, d))


def _weekly(spark, d):
    return gold.health_weekly(_panel(spark, d))


def _cross(spark, d):
    return gold.health_capacity_cross(_panel(spark, d), _facilities(spark, d))


def _merged(spark, d):
    return analysis.merge_county_metrics(analysis.county_health_means(_cross(spark, d)), _gap(spark, d))


def _observed(spark, d):
    return clean.filter_observed(_panel(spark, d), None)


# ------------------------------------------------------- layer tables


def senior_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census text to county population, landed as the population CSV file and read back."""
    path = landing(spark, tables_dir).path("population")
    sink_csv(_population(spark, tables_dir), path, POPULATION.fieldNames())
    return scan_csv(spark, path, POPULATION)


def senior_population_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and 65-plus population per county and census year."""
    return population.senior_population_by_year(census_ages(spark, tables_dir))


def clean_health_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense daily panel, stored as ``stg_health_records``."""
    return warehouse(spark, tables_dir).replace_table(_panel(spark, tables_dir), "stg_health_records")


def clean_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned facility registry, stored as ``stg_ltc_facilities``."""
    return warehouse(spark, tables_dir).replace_table(_facilities(spark, tables_dir), "stg_ltc_facilities")


def capacity_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County capacity gap, stored as ``gold_ltc_gap``, lowest bed density first."""
    stored = warehouse(spark, tables_dir).replace_table(_gap(spark, tables_dir), "gold_ltc_gap")
    return gold.order_gap(stored)


def health_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly means per account, stored as ``gold_health_weekly``, in report order."""
    stored = warehouse(spark, tables_dir).replace_table(_weekly(spark, tables_dir), "gold_health_weekly")
    return gold.order_weekly(stored)


def health_capacity_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senior risk cross, stored as ``gold_ltc_health_cross``, high risk first."""
    stored = warehouse(spark, tables_dir).replace_table(_cross(spark, tables_dir), "gold_ltc_health_cross")
    return gold.order_cross(stored)


def build_checked_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Store the two silver and three gold tables and return them as read back.

    The tables of each layer are written as concurrent Spark jobs.
    """
    wh = warehouse(spark, tables_dir)
    run_together(
        [
            lambda: wh.replace_table(_panel(spark, tables_dir), "stg_health_records"),
            lambda: wh.replace_table(_facilities(spark, tables_dir), "stg_ltc_facilities"),
        ]
    )
    panel_t, fac_t = wh.scan_table("stg_health_records"), wh.scan_table("stg_ltc_facilities")
    pop = _population(spark, tables_dir)
    run_together(
        [
            lambda: wh.replace_table(gold.capacity_gap(fac_t, pop), "gold_ltc_gap"),
            lambda: wh.replace_table(gold.health_weekly(panel_t), "gold_health_weekly"),
            lambda: wh.replace_table(gold.health_capacity_cross(panel_t, fac_t), "gold_ltc_health_cross"),
        ]
    )
    names = ["stg_health_records", "stg_ltc_facilities", "gold_ltc_gap", "gold_health_weekly", "gold_ltc_health_cross"]
    return {n: wh.scan_table(n) for n in names}


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the silver and gold tables, then evaluate every declared rule on them."""
    return quality.quality_report(build_checked_tables(spark, tables_dir))


# ------------------------------------------------------- analysis


def bed_gap_ranking(spark, d):
    """Counties by care beds per 1,000 seniors, with a shortage tier and the median density on every row."""
    return analysis.bed_gap_ranking(_gap(spark, d))


def bottom_counties(spark, d):
    """The five counties with the fewest care beds per 1,000 seniors, with their senior population."""
    return analysis.bottom_counties(_gap(spark, d))


def cohort_trend(spark, d):
    """Per cohort label and week, the mean of the accounts' weekly HRV and sleep means."""
    return analysis.cohort_trend(_weekly(spark, d))


def county_risk_summary(spark, d):
    """Per county, seniors' mean stress and steps beside free beds, occupancy and the number of high-risk seniors."""
    return analysis.county_risk_summary(_cross(spark, d))


def hrv_welch_test(spark, d):
    """Welch's t-test of daily HRV, seniors against the middle-aged, every observed day counting."""
    return stats.welch_ttest(_observed(spark, d), "hrv", "user_group", "senior", "midage")


def welch_ttest_user_means(spark, d):
    """Welch's t-test of HRV with one mean per account, so accounts are the independent units."""
    means = stats.entity_means(_observed(spark, d), "hrv", "user_id", "user_group")
    return stats.welch_ttest(means, "hrv", "user_group", "senior", "midage")


def grouped_histogram(spark, d):
    """Histogram of daily HRV for seniors and the middle-aged: 40 equal bins over each cohort's own range."""
    rows = _observed(spark, d).where(F.col("user_group").isin("senior", "midage"))
    return stats.grouped_histogram(rows, "user_group", "hrv", 40)


def describe_groups(spark, d):
    """Count, mean and sample standard deviation of daily HRV per cohort label."""
    return stats.describe_groups(_observed(spark, d), "user_group", "hrv")


def county_health_means(spark, d):
    """Per county, the mean of its seniors' stress, steps and HRV profiles."""
    return analysis.county_health_means(_cross(spark, d))


def merge_county_metrics(spark, d):
    """County senior-health means beside bed density and occupancy, counties on both sides only."""
    return _merged(spark, d)


def correlation_report(spark, d):
    """Pearson and Spearman correlation of bed density against county stress, steps and HRV."""
    return analysis.correlation_report(_merged(spark, d))


def correlation_permutation_test(spark, d):
    """Permutation test of bed density against county stress, steps and HRV, corrected for testing six times."""
    return analysis.correlation_permutation_test(_merged(spark, d))


def density_fit_lines(spark, d):
    """Least-squares line of each county health metric on bed density, with each county's fitted value."""
    return analysis.density_fit_lines(_merged(spark, d))


def pearson_test(spark, d):
    """Pearson correlation of daily sleep and HRV per cohort label, with its p-value."""
    return stats.pearson_test(_observed(spark, d), "sleep_hrs", "hrv", "user_group", "r", "p")


def spearman_test(spark, d):
    """Spearman rank correlation of daily sleep and HRV per cohort label, with its p-value."""
    return stats.spearman_test(_observed(spark, d), "sleep_hrs", "hrv", "user_group", "rho", "p")


def linear_fit(spark, d):
    """Least-squares line of daily HRV on sleep hours per cohort label."""
    return stats.linear_fit(_observed(spark, d), "sleep_hrs", "hrv", "user_group")


def column_median(spark, d):
    """Exact median of county bed density (the reference line of the ranking chart)."""
    return analysis.column_median(_gap(spark, d))


def classify_tiers(spark, d):
    """Each county's bed density banded into severe, low or ample shortage."""
    return capacity.classify_tiers(_gap(spark, d).select("county", "beds_per_1000_seniors"))


def sort_report(spark, d):
    """The senior risk table in report order: high-risk seniors first, most stressed first."""
    return gold.order_cross(_cross(spark, d))


def silver_drop_audit(spark, d):
    """Readings and listings the silver layer discards, counted by reason."""
    return silver.silver_drop_audit(readings(spark, d), facilities(spark, d))


def county_name_variants(spark, d):
    """County labels of the registry that name one county in different spellings."""
    return analysis.county_name_variants(facilities(spark, d))


def weekly_coverage(spark, d):
    """Per account and week, the days with an observed reading against the calendar days."""
    return analysis.weekly_coverage(_panel(spark, d))


def upload_lag_profile(spark, d):
    """Readings per upload lag in days, with shares and cumulative shares."""
    return analysis.upload_lag_profile(readings(spark, d))


def imputed_panel(spark, d):
    """One usable row per account and calendar day, gaps filled from the account's nearest days."""
    return accounts.imputed_panel(readings(spark, d))


def hrv_alerts(spark, d):
    """Days on which an account's HRV falls far below its own last four weeks."""
    return accounts.hrv_alerts(readings(spark, d))


def hrv_drivers(spark, d):
    """Regression of HRV on age, sleep, steps and stress over accounts."""
    return accounts.hrv_drivers(readings(spark, d))


def risk_episodes(spark, d):
    """Spells of a week or longer in which an account stays stressed and inactive."""
    return accounts.risk_episodes(readings(spark, d))


def senior_outlook(spark, d):
    """Each county's seniors one year ahead, and the beds to add to keep today's bed density."""
    return population.senior_outlook(census_ages(spark, d), capacity.capacity_summary(_facilities(spark, d)))


def hrv_age_percentile(spark, d):
    """Each account's HRV as a percentile among accounts of about its age."""
    return accounts.hrv_age_percentile(readings(spark, d))


def census_repair(spark, d):
    """The census in long form, with blank cells restored from the other sexes' figures or the total."""
    return population.census_repair(census_ages(spark, d))


def facility_matches(spark, d):
    """Pairs of facility ids that probably name one facility."""
    return registry.facility_matches(facilities(spark, d))


def latest_readings(spark, d):
    """One reading per account and day, the latest upload replacing earlier ones."""
    return silver.latest_readings(readings(spark, d))


def account_load(spark, d):
    """Per-account volume of readings, to spot shared or demo accounts."""
    return analysis.account_load(readings(spark, d))


def age_changes(spark, d):
    """Accounts whose reported age changes within the readings."""
    return analysis.age_changes(readings(spark, d))


# ------------------------------------------------------- sources and sinks


def sink_csv_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned facilities as headed CSV in a fixed order and read the folder back."""
    path = landing(spark, tables_dir).path("stg_ltc_facilities_csv")
    sink_csv(_facilities(spark, tables_dir), path, CLEAN_FACILITIES.fieldNames())
    return scan_csv(spark, path, CLEAN_FACILITIES)


def replace_table_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the panel as ``stg_health_records`` twice; one copy remains."""
    wh = warehouse(spark, tables_dir)
    wh.replace_table(_panel(spark, tables_dir), "stg_health_records")
    return wh.replace_table(_panel(spark, tables_dir), "stg_health_records")


def scan_gold_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ``gold_ltc_gap`` and read it back for analysis."""
    wh = warehouse(spark, tables_dir)
    wh.replace_table(_gap(spark, tables_dir), "gold_ltc_gap")
    return wh.scan_table("gold_ltc_gap")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of each raw table."""
    return count_tables({t: raw(spark, tables_dir, t) for t in RAW_TABLES})


# ------------------------------------------------------- single operators


def conform_columns(spark, d):
    """Readings typed and renamed into the silver layout."""
    return clean.conform_columns(readings(spark, d))


def filter_valid_ranges(spark, d):
    """Readings whose sleep and HRV are missing or physically possible."""
    return clean.filter_valid_ranges(readings(spark, d))


def flag_missing(spark, d):
    """Every reading, flagged when its sleep value is missing."""
    return clean.flag_missing(readings(spark, d))


def trim_labels(spark, d):
    """Facility listings with county, district and type stripped of surrounding spaces."""
    return clean.trim_labels(facilities(spark, d))


def filter_positive(spark, d):
    """Facility listings with positive approved capacity."""
    return clean.filter_positive(facilities(spark, d))


def safe_rate(spark, d):
    """Occupancy rate per facility listing, NULL where it cannot be computed."""
    return facilities(spark, d).select(
        "facility_id",
        "approved_beds",
        "occupied_beds",
        clean.safe_rate("occupied_beds", "approved_beds", 100.0, 1).alias("occupancy_rate_pct"),
    )


def filter_observed(spark, d):
    """Observed daily panel rows of the senior cohort."""
    return clean.filter_observed(_panel(spark, d), "senior")


def select_keyed_rows(spark, d):
    """The annual, both-sexes county rows of the census, with their county."""
    return census.select_keyed_rows(census_ages(spark, d)).select("label", "county")


def clean_counts(spark, d):
    """Census total-population text read as integers."""
    return census.clean_counts(census_ages(spark, d), ["total"]).select(
        F.col("area_label").alias("label"), F.col("total").alias("total_population")
    )


def sum_column_band(spark, d):
    """Census population aged 65 and over on each row."""
    out = census.sum_column_band(census_ages(spark, d))
    return out.select(F.col("area_label").alias("label"), "senior_population_65plus")


def flag_high_risk(spark, d):
    """The high-risk flag recomputed for every senior of the risk table."""
    return capacity.flag_high_risk(_cross(spark, d)).select("user_id", "age", "is_high_risk")


def entity_date_grid(spark, d):
    """Every account paired with every calendar day."""
    return panel.entity_date_grid(readings(spark, d), "user_id")


def densify_panel(spark, d):
    """Readings on the account-day grid, with an empty row for each day without one."""
    return panel.densify_panel(readings(spark, d).drop("uploaded_at"), "user_id", "date")


def attach_population(spark, d):
    """County capacity summary with each county's senior population."""
    summary = capacity.capacity_summary(_facilities(spark, d))
    return capacity.attach_population(summary, _population(spark, d))


def assign_by_modulo(spark, d):
    """Each senior given a county from the number in the account id."""
    return gold.assigned_seniors(_panel(spark, d), _facilities(spark, d))


def join_profiles(spark, d):
    """Assigned seniors joined to their health profiles and their county's capacity."""
    p = _panel(spark, d)
    f = _facilities(spark, d)
    assigned = gold.assigned_seniors(p, f).drop("user_group")
    return capacity.join_profiles(assigned, gold.senior_profiles(p), capacity.capacity_summary(f))


def distinct_keys(spark, d):
    """Distinct account, cohort label and age combinations of the raw readings."""
    return panel.distinct_keys(readings(spark, d), ["user_id", "group", "age"])


def capacity_summary(spark, d):
    """Per county: facility count, approved, occupied and free beds, mean occupancy."""
    return capacity.capacity_summary(_facilities(spark, d))


def weekly_rollup(spark, d):
    """Weekly means per account, cohort label and age straight from the raw readings."""
    rows = readings(spark, d).where(F.col("sleep_hrs").isNotNull())
    return panel.weekly_rollup(rows, ["user_id", "group", "age"])


def entity_profile(spark, d):
    """Whole-period means of every observed senior account."""
    return gold.senior_profiles(_panel(spark, d))


def index_dimension(spark, d):
    """The distinct facility counties numbered from 0 in code-point order."""
    return ranking.index_dimension(_facilities(spark, d), "county")


def average_rank(spark, d):
    """Average rank of each distinct daily step count, ties sharing their mean rank."""
    return ranking.average_rank(readings(spark, d), "steps").select("steps", "n", "avg_rank")


def check_not_null(spark, d):
    """NULL count per column of the daily panel."""
    return quality.check_not_null(_panel(spark, d))


def check_unique(spark, d):
    """Facility ids held by more than one cleaned listing."""
    return quality.check_unique(_facilities(spark, d), "facility_id")


def check_accepted_values(spark, d):
    """Cohort labels outside the accepted list, with their row counts."""
    return quality.check_accepted_values(_panel(spark, d), "user_group", quality.COHORTS)
