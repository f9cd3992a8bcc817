"""Checks of the facility registry itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import remove_white_space
from carelens.operators.near_texts import near_texts
from carelens.sources.tables import materialize


def facility_matches(facilities: DataFrame) -> DataFrame:
    """Pairs of facility ids that probably name one facility, so that its beds aren't counted twice.

    Two listings match when their names and their addresses are each at most two
    characters apart. White space doesn't count and 台 is read as 臺. Listings
    without a name or an address match nothing. ``edits`` is the smallest sum of
    both distances over the listings of two ids. Matches aren't chained.
    """
    name, address = (F.replace(remove_white_space(c), F.lit("台"), F.lit("臺")).alias(c) for c in ("facility_name", "address"))
    listings = materialize(facilities.select("facility_id", name, address).where((F.length(name) > 0) & (F.length(address) > 0)).distinct())
    texts = materialize(listings.select("facility_name", "address").distinct().withColumn("text", F.monotonically_increasing_id()))
    ids = materialize(listings.join(texts, ["facility_name", "address"]).select("text", "facility_id"))
    near = near_texts(texts, "text", "facility_name", "address")
    different = near.join(ids.toDF("id_a", "a"), "id_a").join(ids.toDF("id_b", "b"), "id_b").select("a", "b", "edits")
    equal = ids.toDF("text", "a").join(ids.toDF("text", "b"), "text").where(F.col("a") < F.col("b")).select("a", "b", F.lit(0).alias("edits"))
    pairs = different.where(F.col("a") != F.col("b")).unionByName(equal)
    return pairs.groupBy(F.least("a", "b").alias("facility_id_a"), F.greatest("a", "b").alias("facility_id_b")).agg(F.min("edits").cast("int").alias("edits"))
