"""County population from the wide census extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import parse_count, strip_white_space
from carelens.operators.census import SENIOR_AGE_COLUMNS, select_keyed_rows, sum_column_band

# Calendar year of the census that the capacity gap uses.
CENSUS_YEAR = 2024
# Census labels count years from 1912 as year 1.
FIRST_YEAR = 1911
# Third field of a census label: both sexes, men, women.
BOTH, MEN, WOMEN = "性別總計", "男", "女"


def _populations(keyed: DataFrame) -> DataFrame:
    counted = sum_column_band(keyed, SENIOR_AGE_COLUMNS, "senior_population_65plus")
    return counted.select(
        "county",
        (F.regexp_extract("label", "^[0-9]+", 0).cast("long") + FIRST_YEAR).alias("year"),
        parse_count("total", "total").alias("total_population"),
        F.col("senior_population_65plus").cast("long").alias("senior_population_65plus"),
    )


def senior_population(census: DataFrame, year: int = CENSUS_YEAR) -> DataFrame:
    """One row of total and 65-plus population per annual both-sexes county row of ``year``.

    A narrow projection over the census: no shuffle. A county listed twice
    appears twice.
    """
    return _populations(select_keyed_rows(census, prefix=f"{year - FIRST_YEAR}年/"))


def senior_population_by_year(census: DataFrame) -> DataFrame:
    """The same for every census year, so that users can pick one year or compare them."""
    return _populations(select_keyed_rows(census, prefix="").where(F.col("label").rlike("^[0-9]{1,3}年/")))


def senior_outlook(census: DataFrame, capacity: DataFrame, year: int = CENSUS_YEAR) -> DataFrame:
    """Each county's seniors one year ahead, and the beds to add to keep today's bed density.

    Everyone who is 64 or older in one year is 65 or older in the next. The
    share that last year's 64-and-over kept until ``year`` (deaths and moves)
    is applied to this year's. ``capacity`` has ``county`` and
    ``total_approved_beds``. A county listed twice in a year takes the larger
    figures; without last year's row, or with a zero to divide by, the outlook
    is NULL.
    """
    annual = select_keyed_rows(census, prefix="").where(F.col("label").rlike("^[0-9]{1,3}年/"))
    counted = sum_column_band(sum_column_band(annual, SENIOR_AGE_COLUMNS, "s65"), ["age_64", *SENIOR_AGE_COLUMNS], "s64")
    this, last = (F.regexp_extract("label", "^[0-9]+", 0).cast("long") + FIRST_YEAR == y for y in (year, year - 1))
    counties = counted.groupBy("county").agg(
        F.max(F.when(this, F.col("s65"))).alias("now"),
        F.max(F.when(this, F.col("s64"))).alias("soon"),
        F.max(F.when(last, F.col("s64"))).alias("before"),
    )
    counties = counties.where(F.col("now").isNotNull()).join(capacity.select("county", "total_approved_beds"), "county", "left")
    ahead = F.col("soon") * F.try_divide(F.col("now").cast("double"), F.col("before"))
    return counties.select(
        "county",
        F.col("now").alias(f"seniors_{year}"),
        ahead.alias(f"seniors_{year + 1}"),
        F.col("total_approved_beds").cast("long").alias("total_approved_beds"),
        (F.col("total_approved_beds") * (F.try_divide(ahead, F.col("now")) - 1)).alias("beds_to_add"),
    )


def census_repair(census: DataFrame) -> DataFrame:
    """The census with one row per period, area, sex and age, its blank cells restored where that is possible.

    A blank cell follows from the other two sexes' (``source`` is then
    ``sexes``), or else from the row's total, if it is the only blank one or
    nothing is left for the blank ones (``total``). Only given cells are used for
    this, and a negative result doesn't count. The others stay NULL (``missing``).
    ``month`` is NULL for annual figures. Of rows for the same period, area and
    sex each cell's largest value counts. Text that isn't a count fails the job.
    """
    fields = F.split("area_label", "/")
    period, area, sex = (strip_white_space(F.get(fields, F.lit(k))) for k in range(3))
    wanted = census.where((F.size(fields) == 3) & sex.isin(BOTH, MEN, WOMEN) & period.rlike(r"^[0-9]+年([\s\p{Zs}]*[0-9]+月)?\z"))
    columns = ["total", *(f"age_{a}" for a in range(100)), "age_100_plus"]
    cells = wanted.select(
        (F.regexp_extract(period, "^[0-9]+", 0).cast("long") + FIRST_YEAR).alias("year"),
        F.nullif(F.regexp_extract(period, "([0-9]+)月", 1), F.lit("")).cast("int").alias("month"),
        area.alias("area"),
        sex.alias("sex"),
        F.posexplode(F.array(*columns)).alias("place", "cell"),
    )
    table = ["year", "month", "area"]
    count = F.when(F.replace("cell", F.lit(","), F.lit("")) != "", parse_count("cell", "the census"))
    given = cells.repartition(*table).groupBy(*table, "sex", (F.col("place") - 1).alias("age")).agg(F.max(count).alias("given"))

    # The total stands in front of the ages, as age -1.
    same_age, same_row = Window.partitionBy(*table, "age"), Window.partitionBy(*table, "sex")
    both, men, women = (F.max(F.when(F.col("sex") == s, F.col("given"))).over(same_age) for s in (BOTH, MEN, WOMEN))
    is_age = F.col("age") >= 0
    total = F.max(F.when(~is_age, F.col("given"))).over(same_row)
    rest = total - F.coalesce(F.sum(F.when(is_age, F.col("given"))).over(same_row), F.lit(0))
    blanks = F.count_if(is_age & F.col("given").isNull()).over(same_row)
    by_sexes = F.when(F.col("sex") == BOTH, men + women).when(F.col("sex") == MEN, both - women).otherwise(both - men)
    found = given.select("*", by_sexes.alias("sexes"), F.when((blanks == 1) | (rest == 0), rest).alias("rest")).where(is_age)
    sources = {"given": F.col("given").isNotNull(), "sexes": F.col("sexes") >= 0, "total": F.col("rest") >= 0}
    source = F.coalesce(*(F.when(holds, F.lit(name)) for name, holds in sources.items()), F.lit("missing"))
    people = F.coalesce("given", *(F.when(F.col(c) >= 0, F.col(c)) for c in ("sexes", "rest")))
    return found.select(*table, "sex", "age", people.alias("people"), source.alias("source"))
