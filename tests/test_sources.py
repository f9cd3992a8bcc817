"""CSV landing files, warehouse tables, table counts and publishing."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from carelens.plans import layers
from carelens.sources import inference, tables

TS = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)

# Made-up facility listings with awkward text: commas, quotes, line breaks,
# padding with spaces, U+3000 and tabs, empty strings and NULLs.
ODD_FACILITIES = [
    ("LTC000000001", 'Name, with "quotes"', " 甲市", "區\t", "居家式", 10, 5, "Line one\nline two", "02-1234-5678"),
    ("LTC000000002", "　padded　", "乙市　", None, "機構式 ", 20, None, "", None),
    ("LTC000000003", "plain", "\t丙市", "", "日間照顧", 5, 7, "Road 1", "(02) 1234"),
    ("LTC000000003", "plain", "\t丙市", "", "日間照顧", 5, 7, "Road 1", "(02) 1234"),
]


def test_replace_table_twice_leaves_one_copy(spark, scratch_dir):
    wh = tables.Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.replace_table(spark.createDataFrame([("old", 1, 2)], "a string, b int, c int"), "t")
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    wh.replace_table(df, "t")
    back = wh.replace_table(df, "t")
    assert back.columns == ["x"] and sorted(r.x for r in back.collect()) == [1, 1, 2]


def test_table_counts_and_publish(spark, scratch_dir):
    wh = tables.Warehouse(spark, os.path.join(scratch_dir, "wh"))
    store = tables.Warehouse(spark, os.path.join(scratch_dir, "serving"))
    wh.replace_table(spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string"), "t1")
    wh.replace_table(spark.createDataFrame([(1,)], "x int"), "t2")
    first = tables.publish_tables(wh, store, ["t1", "t2"]).collect()
    again = tables.publish_tables(wh, store, ["t1", "t2"]).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) == [("t1", 2, 2), ("t2", 1, 1)]
    assert sorted(os.listdir(store.root)) == ["t1", "t2"]


def test_publish_to_an_orc_store(spark, scratch_dir):
    wh = tables.Warehouse(spark, os.path.join(scratch_dir, "wh"))
    store = tables.Warehouse(spark, os.path.join(scratch_dir, "orc"), "orc")
    wh.replace_table(spark.createDataFrame([(1, dt.date(2024, 1, 1), None)], "x int, d date, s string"), "t")
    manifest = tables.publish_tables(wh, store, ["t"]).collect()
    assert [tuple(r) for r in manifest] == [("t", 1, 3)]
    assert store.scan_table("t").schema == wh.scan_table("t").schema


def test_stored_tables_as_sql_views(spark, scratch_dir):
    wh = tables.Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.replace_table(spark.createDataFrame([("甲", 3), ("乙", 5)], "county string, beds int"), "gap_view_test")
    wh.register_views(["gap_view_test"])
    assert spark.sql("SELECT sum(beds) AS b FROM gap_view_test WHERE county = '乙'").first().b == 5


def test_types_hold_every_value_unchanged(spark):
    columns = {
        "whole": (["1", "-20", "9223372036854775807", "0", None], "bigint"),
        "too_big": (["1", "9223372036854775808", None, None, None], "string"),
        "number": (["1", "-0.5", "25.5", "1.0E-5", ""], "double"),
        "long_number": (["0.12345678901234567890123", "1", None, None, None], "string"),
        "code": (["007", "12", "5", None, None], "string"),
        "thousands": (["1,234", "5", None, None, None], "string"),
        "padded": ([" 5", "6", None, None, None], "string"),
        "day": (["2024-02-29", "2023-12-31", None, "", None], "date"),
        "no_day": (["2023-02-29", "2023-12-31", None, None, None], "string"),
        "moment": (["2024-02-29T10:00:00.123456", "2024-02-29 10:00:00", None, None, None], "timestamp_ntz"),
        "day_or_moment": (["2024-02-29T10:00:00", "2024-02-29", None, None, None], "string"),
        "nothing": ([None, "", None, None, None], "string"),
        "not_a_number": (["NaN", "Infinity", "1e400", None, None], "string"),
    }
    rows = list(zip(*(values for values, _ in columns.values())))
    found = inference.infer_types(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)).repartition(4))
    assert found == [(c, kind, sum(bool(v) for v in values)) for c, (values, kind) in columns.items()]


def test_parts_are_written_where_their_rows_are(spark, scratch_dir):
    wh = tables.Warehouse(spark, scratch_dir)
    wh.replace_parts(spark.range(0, 30, 1, 3).select(F.lit("a").alias("user")), "t", "user", 4)
    assert len(wh.scan_table("t").inputFiles()) == 3 and wh.scan_table("t").count() == 30


def test_tables_are_published_side_by_side(spark, scratch_dir, monkeypatch):
    wh, store = (tables.Warehouse(spark, f"{scratch_dir}/{name}") for name in ("wh", "store"))
    for name in ("a", "b"):
        wh.replace_table(spark.range(3), name)
    both, write = threading.Barrier(2, timeout=30), store.replace_table
    monkeypatch.setattr(store, "replace_table", lambda df, name: (both.wait(), write(df, name))[1])
    assert [tuple(r) for r in tables.publish_tables(wh, store, ["a", "b"]).collect()] == [("a", 3, 1), ("b", 3, 1)]


def test_a_stopped_write_leaves_the_old_table(spark, scratch_dir):
    wh = tables.Warehouse(spark, os.path.join(scratch_dir, "wh"))
    old = wh.replace_table(spark.range(3), "t")
    with pytest.raises(Exception):
        wh.replace_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), "t")
    assert wh.scan_table("t").count() == 3
    new = wh.replace_table(wh.scan_table("t").where("id > 0"), "t")
    assert old.count() == 3 and new.count() == 2, "a table handed out earlier stays readable"
    assert len(wh.remove_superseded()) == 2 and wh.remove_superseded() == []
    assert wh.scan_table("t").count() == 2 and len(os.listdir(os.path.join(scratch_dir, "wh", "t"))) == 2


def test_only_own_versions_are_removed(spark, scratch_dir):
    first, second = (tables.Warehouse(spark, os.path.join(scratch_dir, "wh")) for _ in range(2))
    old = first.replace_table(spark.range(3), "t")
    second.replace_table(spark.range(4), "t")
    assert second.remove_superseded() == [] and old.count() == 3


def test_a_plain_folder_is_a_table(spark, scratch_dir):
    spark.range(3).write.parquet(os.path.join(scratch_dir, "t"))
    wh = tables.Warehouse(spark, scratch_dir)
    assert wh.scan_table("t").count() == 3 and wh.versions("t") == []


def test_materialized_folders_are_removed(spark):
    tables.remove_materialized(spark)
    held = tables.materialize(spark.range(3))
    folder = held.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert held.count() == 3 and os.path.isdir(folder)
    assert tables.remove_materialized(spark) == 1 and not os.path.exists(folder)
