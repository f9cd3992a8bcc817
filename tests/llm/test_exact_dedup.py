"""Repeated texts are found as by a plain dictionary."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import jobs
from carelens.llm.exact_dedup import build_index, find_repeats, look_up
from carelens.llm.perfect_hash import PerfectHash, as_words


def _digests(n: int, salt: str = "") -> bytes:
    return b"".join(hashlib.sha256(f"{salt}{k}".encode()).digest() for k in range(n))


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_perfect_hash_numbers_all_digests_without_a_gap(n):
    words = as_words(_digests(n))
    built = PerfectHash.build(words)
    stored = PerfectHash(built.sizes, built.bits)
    assert sorted(stored.slots(words).tolist()) == list(range(n))
    others = stored.slots(as_words(_digests(50, "other")))
    assert ((others >= -1) & (others < max(n, 1))).all()


def test_job_equals_a_dictionary(spark, scratch_dir):
    texts = ["a b", "a  b", "a\t\n b", "a b ", "", None, " ", "A b", "ü x", "ü x", "long " * 50000, "long  " * 50000]
    rows = [(7 * k % 101, texts[k % len(texts)]) for k in range(100)] + [(1000 + k, "a b") for k in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    groups = {}
    for number, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(number)
    expected = sorted(
        (number, min(own), len(own), number == min(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for number in own
    )
    assert sorted(tuple(r) for r in jobs.repeated_documents(spark, scratch_dir).collect()) == expected


def test_index_finds_only_whole_digests(spark, monkeypatch):
    monkeypatch.setattr("carelens.llm.exact_dedup.PART_DIGESTS", 10)
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest")
    index = build_index(spark.range(100).select(digest, F.col("id").alias("first")))
    assert index.parts == 11
    found = look_up(spark.range(50, 300).select(digest, (-F.col("id")).alias("first")), index).collect()
    assert sorted((-r["first"], r["known"]) for r in found) == [(k, k if k < 100 else None) for k in range(50, 300)]


def test_missing_and_repeated_ids(spark):
    rows = [(None, "x"), (None, "x"), (5, "x"), (None, "y"), (None, "y"), (3, "z"), (3, "z")]
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 7 and sum(r["kept"] for r in found) == 3
    assert {(r["keep_id"], r["group_size"]) for r in found} == {(5, 3), (None, 2), (3, 2)}
    assert [r["doc_id"] for r in found if r["kept"] and r["keep_id"] == 5] == [5]


def test_empty_table_and_clashing_columns(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    odd = spark.createDataFrame([(1, "a", 3, "b"), (2, "a", 4, "c")], "doc_id long, text string, row int, digest string")
    assert sorted((r["doc_id"], r["keep_id"]) for r in find_repeats(odd).collect()) == [(1, 1), (2, 1)]
