"""Reshaping the wide census text into county populations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import parse_count, strip_white_space

# Labels of the rows to keep: annual figures for 2024 (ROC year 113), both sexes.
ANNUAL_PREFIX = "113年/"
BOTH_SEXES_SUFFIX = "/ 性別總計"
# The national-total row, which is not a county.
NATIONAL_TOTAL = "區域別總計"
# Age columns summed into the 65-plus population.
SENIOR_AGE_COLUMNS = [f"age_{a}" for a in range(65, 100)] + ["age_100_plus"]


def select_keyed_rows(
    census: DataFrame,
    key: str = "area_label",
    prefix: str = ANNUAL_PREFIX,
    suffix: str = BOTH_SEXES_SUFFIX,
    exclude: str = NATIONAL_TOTAL,
) -> DataFrame:
    """Keep annual both-sexes county rows and name their county.

    Adds ``label`` (the stripped row label) and ``county`` (its second
    ``/``-separated field, stripped); blank, monthly, other-year, single-sex,
    national-total and footnote rows fall out.
    """
    label = strip_white_space(key)
    county = strip_white_space(F.split_part(label, F.lit("/"), F.lit(2)))
    return (
        census.withColumn("label", label)
        .where(F.col("label").startswith(prefix) & F.col("label").endswith(suffix))
        .withColumn("county", county)
        .where(F.col("county") != F.lit(exclude))
    )


def clean_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn count text such as ``'1,234'`` into longs; empty or NULL is 0, other text fails."""
    return df.withColumns({c: parse_count(c, c) for c in cols})


def sum_column_band(df: DataFrame, cols: list[str] = SENIOR_AGE_COLUMNS, out: str = "senior_population_65plus") -> DataFrame:
    """Add up the count columns in ``cols`` that exist, in one projection."""
    present = [c for c in cols if c in df.columns]
    total = reduce(lambda a, b: a + b, [parse_count(c, c) for c in present], F.lit(0).cast("long"))
    return df.withColumn(out, total.cast("long"))
