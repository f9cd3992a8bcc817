"""Small hand-made cases for the cleaning, panel, capacity and quality operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelens.functions import checked_int, round_half_away
from carelens.operators import capacity, census, panel, quality, ranking

D = dt.date
TS = dt.datetime(2024, 4, 1, 8, 0, 0)


def test_assign_by_modulo(spark):
    dim = ranking.index_dimension(spark.createDataFrame([("C",), ("A",), ("B",), ("A",)], "county string"), "county")
    seniors = spark.createDataFrame([("U001",), ("U003",), ("U004",), ("U000",)], "user_id string")
    out = {r.user_id: r.county for r in capacity.assign_by_modulo(seniors, dim).collect()}
    assert out == {"U001": "A", "U003": "C", "U004": "A"}


def test_index_dimension_null_last(spark):
    dim = ranking.index_dimension(spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "county string"), "county")
    assert sorted((r.idx, r.county) for r in dim.collect()) == [(0, "a"), (1, "b"), (2, None)]


def test_high_risk_thresholds(spark):
    df = spark.createDataFrame(
        [(6.0, 3000.0, 70.0), (5.99, 3000.0, 70.0), (6.0, 3000.0, None)],
        "avg_stress double, avg_steps double, avg_occupancy_rate_pct double",
    )
    assert [r.is_high_risk for r in capacity.flag_high_risk(df).collect()] == [True, False, False]


def test_count_text_that_is_not_a_number_fails(spark):
    df = spark.createDataFrame([("x", "12a")], "area_label string, total string")
    with pytest.raises(Exception):
        census.clean_counts(df, ["total"]).collect()


def test_quality_rule_failures(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "z", "z", None, None]], "v string")
    assert quality.check_not_null(df, ["v"]).collect()[0].failures == 2
    assert quality.check_unique(df, "v").count() == 2
    assert [r.v for r in quality.check_accepted_values(df, "v", ("a",)).collect()] == ["z"]


def test_quality_report_has_every_declared_rule(spark):
    assert len(quality.DECLARED_RULES) == 35


def test_rounding_and_int_cast(spark):
    df = spark.createDataFrame([(1.005, 3_000_000_000)], "x double, big long")
    assert df.select(round_half_away("x", 2)).first()[0] == 1.0
    with pytest.raises(Exception):
        df.select(checked_int("big", "big")).collect()


def test_index_dimension_over_many_ranges(spark):
    rnd = random.Random(8)
    names = [f"縣{rnd.randint(0, 5000):05d}" for _ in range(900)] + [None, None]
    dim = ranking.index_dimension(spark.createDataFrame([(n,) for n in names], "county string"), "county")
    got = sorted((r.idx, r.county) for r in dim.collect())
    distinct = sorted({n for n in names if n is not None})
    assert got == [(i, n) for i, n in enumerate(distinct)] + [(len(distinct), None)]


def test_labels_and_counts_that_end_in_a_line_break(spark):
    from carelens.functions import text

    row = spark.createDataFrame([(" A \n",)], "v string").select(text.strip_space_separators("v").alias("v")).first()
    assert row.v == "A \n"
    with pytest.raises(Exception, match="not a count"):
        spark.createDataFrame([("1234\n",)], "v string").select(text.parse_count("v", "total")).collect()
