"""Rule-based quality filter: plain counts, then a hashed n-gram likelihood ratio.

A text is judged by how much likelier its one- and two-word sequences are in
trusted texts than in the raw corpus. Both are multinomials over hash buckets.
Everything is built-in column functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
# Mean log-ratio per n-gram from which on a text is kept.
LEAST_RATIO = -0.05
# N-grams, spread like those of the raw corpus, that are added to the trusted ones.
PRIOR_GRAMS = 200_000
# Bits of the table that tells which ids are likely trusted.
ID_BITS = 1 << 22
_SPACE = " \t\n\x0b\x0c\r"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once instead of at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three words that the text has at least twice."""

    def covered(hashes: Column) -> Column:
        def again(rows: Column) -> Column:
            def start(row: Column, i: Column) -> Column:
                beside = (F.get(rows, i - 1)["h"] == row["h"]) | (F.get(rows, i + 1)["h"] == row["h"])
                return F.when(beside, row["i"])

            starts = F.array_sort(F.filter(F.transform(rows, start), lambda i: i.isNotNull()))
            first = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(starts, first, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_bound(ordered, again))

    def hashed(ws: Column) -> Column:
        pairs = F.zip_with(ws, F.slice(ws, 2, F.size(ws)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = F.zip_with(pairs, F.slice(ws, 3, F.size(ws)), lambda p, c: F.xxhash64(p["a"], p["b"], c))
        return F.slice(runs, 1, F.size(ws) - 2)

    return _bound(words, lambda ws: F.when(F.size(ws) < 3, F.lit(0).cast("long")).otherwise(_bound(hashed(ws), covered)))


def _grams(words: Column) -> Column:
    """Hash buckets of the one- and two-word sequences."""

    def both(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)))
        return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS))), F.slice(pairs, 1, F.size(hashes) - 1))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > 0, _bound(hashes, both)).otherwise(F.array().cast("array<bigint>"))


def bucket_counts(texts: DataFrame, text_col: str = "text") -> dict[int, int]:
    """How often each hash bucket's n-grams occur in all the texts."""
    grams = texts.select(F.explode(_grams(_words(F.col(text_col)))).alias("bucket"))
    return {r["bucket"]: r["n"] for r in grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}


def log_ratios(trusted: dict[int, int], raw: dict[int, int]) -> list[float]:
    """Per bucket, the log of its smoothed share in trusted texts over that in the raw corpus."""
    all_trusted, all_raw = sum(trusted.values()), sum(raw.values())
    return [
        math.log((trusted.get(b, 0) + PRIOR_GRAMS * share) / (all_trusted + PRIOR_GRAMS)) - math.log(share)
        for b in range(BUCKETS)
        for share in [(raw.get(b, 0) + 1) / (all_raw + BUCKETS)]
    ]


def _likely_in(ids: DataFrame, id_col: str) -> Column:
    """Condition that holds for all the ids and for few others, from one bit for each hashed id in a table of fixed size."""
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(ID_BITS))
    words = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    held = {row["word"]: row["bits"] for row in words.collect()}
    table = F.from_json(F.lit(json.dumps([held.get(k, 0) for k in range(ID_BITS // 64)])), "array<bigint>")
    return F.call_function("getbit", F.get(table, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1


def trusted_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """All documents labelled 1.

    Where the labels are too many for a broadcast, the join moves texts. Most
    texts without such a label are left out before that.
    """
    trusted = labels.where(F.col(label_col) == 1).select(id_col)
    return docs.where(_likely_in(trusted, id_col)).join(trusted, id_col, "left_semi")


def apply_quality_rules(docs: DataFrame, ratios: list[float], text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the rule columns to every row: counts, ``base_failed``, ``ratio`` and ``kept``.

    Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``.
    ``base_failed`` marks texts of fewer than 50 words and those more than half
    of whose words lie in three-word runs that the text repeats. The others are
    kept if their mean log-ratio per n-gram is at least ``least_ratio``. A null
    text has no words, so it fails. Columns of the same names are replaced.
    """
    weights = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    gain = F.aggregate(_grams(F.col("_words")), F.lit(0.0), lambda total, g: total + F.get(weights, g.cast("int")))
    counted = docs.withColumn("_words", _words(text)).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, _SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
            "n_dup_lines": _bound(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_words")),
            "ratio": gain / F.greatest(2 * F.size("_words") - 1, F.lit(1)),
        }
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)).drop("_words")
