"""Every job with reference SQL returns what that SQL returns in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from carelens import jobs
from carelens.reference_sql import jobs_with_reference_sql
from tests.compare import close
from tests.conftest import data_dir

# Job name -> library function of (spark, tables_dir).
JOBS = {
    "senior_population": jobs.senior_population,
    "clean_health_records": jobs.clean_health_records,
    "clean_facilities": jobs.clean_facilities,
    "capacity_gap": jobs.capacity_gap,
    "health_weekly": jobs.health_weekly,
    "health_capacity_cross": jobs.health_capacity_cross,
    "quality_report": jobs.quality_report,
    "bed_gap_ranking": jobs.bed_gap_ranking,
    "bottom_counties": jobs.bottom_counties,
    "cohort_trend": jobs.cohort_trend,
    "county_risk_summary": jobs.county_risk_summary,
    "hrv_welch_test": jobs.hrv_welch_test,
    "welch_ttest_user_means": jobs.welch_ttest_user_means,
    "grouped_histogram": jobs.grouped_histogram,
    "describe_groups": jobs.describe_groups,
    "county_health_means": jobs.county_health_means,
    "merge_county_metrics": jobs.merge_county_metrics,
    "correlation_report": jobs.correlation_report,
    "density_fit_lines": jobs.density_fit_lines,
    "sink_csv": jobs.sink_csv_facilities,
    "replace_table": jobs.replace_table_twice,
    "scan_table": jobs.scan_gold_gap,
    "table_counts": jobs.table_counts,
    "conform_columns": jobs.conform_columns,
    "filter_valid_ranges": jobs.filter_valid_ranges,
    "flag_missing": jobs.flag_missing,
    "trim_labels": jobs.trim_labels,
    "filter_positive": jobs.filter_positive,
    "safe_rate": jobs.safe_rate,
    "filter_observed": jobs.filter_observed,
    "select_keyed_rows": jobs.select_keyed_rows,
    "clean_counts": jobs.clean_counts,
    "sum_column_band": jobs.sum_column_band,
    "flag_high_risk": jobs.flag_high_risk,
    "classify_tiers": jobs.classify_tiers,
    "entity_date_grid": jobs.entity_date_grid,
    "densify_panel": jobs.densify_panel,
    "attach_population": jobs.attach_population,
    "distinct_keys": jobs.distinct_keys,
    "capacity_summary": jobs.capacity_summary,
    "weekly_rollup": jobs.weekly_rollup,
    "entity_profile": jobs.entity_profile,
    "column_median": jobs.column_median,
    "index_dimension": jobs.index_dimension,
    "average_rank": jobs.average_rank,
    "sort_report": jobs.sort_report,
    "pearson_test": jobs.pearson_test,
    "spearman_test": jobs.spearman_test,
    "linear_fit": jobs.linear_fit,
    "check_not_null": jobs.check_not_null,
    "check_unique": jobs.check_unique,
    "check_accepted_values": jobs.check_accepted_values,
    "silver_drop_audit": jobs.silver_drop_audit,
    "county_name_variants": jobs.county_name_variants,
    "weekly_coverage": jobs.weekly_coverage,
    "upload_lag_profile": jobs.upload_lag_profile,
    "latest_readings": jobs.latest_readings,
    "account_load": jobs.account_load,
    "age_changes": jobs.age_changes,
    "imputed_panel": jobs.imputed_panel,
    "hrv_alerts": jobs.hrv_alerts,
    "risk_episodes": jobs.risk_episodes,
    "senior_outlook": jobs.senior_outlook,
    "hrv_age_percentile": jobs.hrv_age_percentile,
    "census_repair": jobs.census_repair,
}

SCALES = ["odd", "sf0.01"]


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("health_readings", "care_facilities", "census_ages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def test_every_sql_file_belongs_to_a_job():
    assert set(jobs_with_reference_sql()) <= set(JOBS) | {"capacity_summary"}


ORDERED = ["capacity_gap", "health_weekly", "health_capacity_cross", "sort_report", "bed_gap_ranking", "bottom_counties"]
