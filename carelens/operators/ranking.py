"""Order statistics without a single-partition window.

A global rank over a whole column would pull every row into one task. Here
the column is first reduced to one row per distinct value (with its count),
the distinct values are dealt to tasks by value range, running counts are taken inside each range in parallel, and each
range's offset (the count of all smaller ranges) is added back from a table
with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.sources.tables import materialize


def value_positions(
    counts: DataFrame,
    value: str,
    weight: str,
    groups: tuple[str, ...] = (),
    ranges: int | None = None,
) -> DataFrame:
    """For one row per (groups, value) with ``weight`` copies, add positions.

    Adds ``below`` (total weight of smaller values in the same group) and
    ``group_total`` (total weight of the group). NULL values are not ranked
    and must be filtered out first. There are as many value ranges as
    ``ranges`` says, or else as the session has shuffle partitions.
    """
    counts = materialize(counts)
    ordered = counts.repartitionByRange(ranges, value) if ranges else counts.repartitionByRange(value)
    ranged = materialize(ordered.withColumn("_range", F.spark_partition_id()))
    parts = [*groups, "_range"]
    before = Window.partitionBy(*parts).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below_in_range", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    totals = ranged.groupBy(*parts).agg(F.sum(weight).alias("_range_total"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*groups)
    offsets = totals.select(
        *parts,
        F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_range_total").over(everything).alias("group_total"),
    )
    return (
        local.join(offsets, parts)
        .withColumn("below", (F.col("_below_in_range") + F.col("_offset")).cast("long"))
        .withColumn("group_total", F.col("group_total").cast("long"))
        .drop("_range", "_below_in_range", "_offset")
    )


def average_rank(
    df: DataFrame,
    col: str,
    groups: tuple[str, ...] = (),
    ranges: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Average rank of each distinct non-NULL value of ``col`` (ties share their mean rank).

    Returns one row per (groups, value): the value, ``n`` (its number of
    occurrences), ``avg_rank`` = values below + (n + 1) / 2, and
    ``group_total``. With ``weight``, each input row stands for that many
    occurrences (rows already reduced to value counts).
    """
    occurrences = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(col).isNotNull()).groupBy(*groups, col).agg(occurrences.cast("long").alias("n"))
    pos = value_positions(counts, col, "n", groups, ranges)
    return pos.withColumn("avg_rank", F.col("below") + (F.col("n") + F.lit(1)) / F.lit(2.0)).drop("below")


def index_dimension(df: DataFrame, col: str = "county", ranges: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` from 0 in code-point order, NULL last."""
    distinct = materialize(df.select(col).distinct().withColumn("_one", F.lit(1)))
    ranked = value_positions(distinct.where(F.col(col).isNotNull()), col, "_one", (), ranges)
    non_null = ranked.select(col, F.col("below").alias("idx"))
    n_values = distinct.where(F.col(col).isNotNull()).count()
    nulls = distinct.where(F.col(col).isNull()).select(col, F.lit(n_values).cast("long").alias("idx"))
    return non_null.unionByName(nulls)


def exact_median(df: DataFrame, col: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Exact median of the non-NULL values of ``col`` per group.

    The middle value for an odd count, the mean of the two middle values for
    an even count. Returns one row per group that has values, with ``n`` and
    ``median``.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*groups, col).agg(F.count(F.lit(1)).alias("_n"))
    pos = value_positions(counts, col, "_n", groups)
    lo_rank = F.floor((F.col("group_total") + 1) / 2)
    hi_rank = F.ceil((F.col("group_total") + 1) / 2)
    def covers(r: Column) -> Column:
        return (F.col("below") < r) & (r <= F.col("below") + F.col("_n"))

    picked = pos.select(
        *groups,
        "group_total",
        F.when(covers(lo_rank), F.col(col).cast("double")).alias("_lo"),
        F.when(covers(hi_rank), F.col(col).cast("double")).alias("_hi"),
    ).where(F.col("_lo").isNotNull() | F.col("_hi").isNotNull())
    return picked.groupBy(*groups).agg(
        F.max("group_total").cast("long").alias("n"),
        ((F.max("_lo") + F.max("_hi")) / F.lit(2.0)).alias("median"),
    )
