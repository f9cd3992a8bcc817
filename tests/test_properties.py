"""Property tests on random small inputs: the join-free panel and distributed ranks."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelens.operators import panel, ranking
from carelens.operators.panel import Calendar

CAL = Calendar(dt.date(2024, 1, 1), 10)
TS = dt.datetime(2024, 2, 1)

reading = st.tuples(
    st.sampled_from(["U00000001", "U00000002", "U00000042", None]),
    st.dates(dt.date(2023, 12, 29), dt.date(2024, 1, 13)),
    st.sampled_from([40, 70, None]),
    st.sampled_from(["senior", "Senior ", "midage", None]),
    st.sampled_from([0.0, 7.5, 24.0, 24.1, -1.0, None]),
    st.sampled_from([0, 35, -1, None]),
    st.sampled_from([0, 4000, None]),
    st.sampled_from([1, 10, None]),
)

def _key(row):
    return tuple((v is None, str(v)) for v in row)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(-20, 20) | st.none(), min_size=0, max_size=60), st.integers(1, 6))
def test_average_rank_equals_sorting(spark, values, ranges):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.avg_rank for r in ranking.average_rank(df, "v", ranges=ranges).collect()}
    present = sorted(v for v in values if v is not None)
    expected = {v: present.index(v) + 1 + (present.count(v) - 1) / 2 for v in set(present)}
    assert got == expected
