"""Shuffle rows into training shards in two passes, as an external shuffle does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.sources.tables import materialize

# Types whose values have no fixed size.
_LONG = ("string", "binary", "array", "map", "struct", "varchar", "char")


def _row_bytes(rows: DataFrame) -> Column:
    """About how many bytes a row takes."""
    own = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name, kind in rows.dtypes if kind.startswith(_LONG)]
    return sum(own, F.lit(8 * len(rows.columns)).cast("long"))


def shuffled_shards(rows: DataFrame, id_col: str, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Put every row into one of ``shards`` shards at random: adds ``shard`` and ``slot``.

    The first pass scatters the whole rows over buckets of about
    ``bucket_bytes`` by a seeded hash of ``id_col``. The second shuffles each
    bucket in memory (Spark's ``shuffle`` is a Fisher-Yates shuffle). The
    buckets one after another are the shuffled table, and its rows are dealt to
    the shards in turn: counts differ by one at most, and slots have no gap.
    Buckets are the partitions of the result, in order.

    ``bucket_bytes`` of rows must fit into a task's memory a few times. Ids
    should tell the rows apart, as rows of one id share a bucket; null ids and
    whole rows that repeat are rows like any other. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    buckets = (rows.agg(F.sum(_row_bytes(rows))).first()[0] or 0) // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets)).cast("int").alias("bucket")
    counts = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = materialize(counts.select("bucket", F.coalesce(before, F.lit(0)).alias("before")))

    row = F.struct(F.xxhash64(F.lit(seed + 1), F.col(id_col)).alias("_order"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    gathered = rows.select(bucket, row.alias("row")).repartitionById(buckets, F.col("bucket")).groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    mixed = gathered.join(F.broadcast(counts), "bucket").sortWithinPartitions("bucket").select("before", F.shuffle("rows", seed).alias("rows"))
    placed = mixed.select("before", F.posexplode("rows").alias("place", "row")).select("row.row.*", (F.col("place") + F.col("before")).alias("_position"))
    return placed.withColumn("shard", (F.col("_position") % shards).cast("int")).withColumn("slot", F.expr(f"_position div {shards}")).drop("_position")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder for each shard, its files and their rows in the order of the slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
