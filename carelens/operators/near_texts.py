"""Pairs of records whose texts differ by a few typing errors, found without comparing all pairs.

Two texts at most two characters apart become equal once at most two
characters are deleted from each. Records are therefore grouped by every text
that such deletions leave, and only records of one group are compared. Long
texts have too many such rests: they are grouped by thirds, one of which two
edits must leave whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.sources.tables import materialize

MAX_EDITS = 2
# Texts longer than this are grouped by thirds. One of 32 characters leaves up to 529 rests.
LONGEST_WITH_RESTS = 32
# Groups of more records than this are split by the thirds of their second text.
LARGE_GROUP = 1000


def _rests(text: Column) -> Column:
    """Hashes of what is left of a text without any none, one or two of its characters."""
    end = F.length(text) + 1

    def without(i: Column, j: Column) -> Column:
        return F.xxhash64(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.greatest(j - i - 1, F.lit(0))), text.substr(j + 1, end)))

    # A place behind the end deletes nothing.
    return F.flatten(F.transform(F.sequence(F.lit(1), end), lambda i: F.transform(F.sequence(i, end), lambda j: without(i, j))))


def _thirds(text: Column) -> Column:
    """Hashes of the thirds that a text shares with any text up to two edits away.

    For each length that the other text may have, these are the pieces at the
    places where its thirds can lie after the edits before and behind them.
    """
    keys = []
    for longer in range(-MAX_EDITS, MAX_EDITS + 1):
        length = F.length(text) - longer
        for third in range(3):
            start, stop = (F.floor(length * k / 3).cast("int") for k in (third, third + 1))
            for shift in range(-third, third + 1):
                if abs(shift - longer) <= MAX_EDITS - third:
                    keys.append(F.xxhash64(length, F.lit(third), text.substr(start + shift + 1, stop - start)))
    return F.array(*keys)


def _characters(text: Column) -> Column:
    """A bit for each character that occurs; an edit changes two bits at most."""
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(text.substr(i, F.lit(1))), F.lit(64)).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0).cast("long"), lambda bits, i: bits.bitwiseOR(bit(i)))


def near_texts(records: DataFrame, id_col: str, first: str, second: str, large: int = LARGE_GROUP) -> DataFrame:
    """Pairs of records with both texts at most two edits apart: ``id_a`` < ``id_b`` and ``edits``, the sum of both distances.

    An edit inserts, deletes or replaces one character. Ids are unique; texts
    are neither NULL nor empty. ``first`` should be the text that tells records
    apart better. The records of a large group also have to share a third of
    the second text, so one that thousands share doesn't pair them all.
    """
    length = F.length(first)
    none = F.array().cast("array<long>")
    # Lengths at the limit take part in both, as a partner may be on either side of it.
    keys = F.concat(
        F.when(length <= LONGEST_WITH_RESTS, _rests(F.col(first))).otherwise(none),
        F.when(length > LONGEST_WITH_RESTS - MAX_EDITS, _thirds(F.col(first))).otherwise(none),
    )
    signed = records.select(F.col(id_col).alias("id"), keys.alias("keys"), _characters(F.col(second)).alias("characters"))
    grouped = materialize(signed.select("id", "characters", F.explode(F.array_distinct("keys")).alias("key")))
    sizes = grouped.groupBy("key").count().where(F.col("count") > 1)
    shared = materialize(grouped.join(sizes, "key"))
    split = shared.where(F.col("count") > large).join(records.select(F.col(id_col).alias("id"), F.array_distinct(_thirds(F.col(second))).alias("thirds")), "id")
    split = split.select("id", "characters", "key", F.explode("thirds").alias("third"))
    members = shared.where(F.col("count") <= large).select("id", "characters", "key", F.lit(0).cast("long").alias("third")).unionByName(split)

    a, b = members.alias("a"), members.alias("b")
    changed = F.bit_count(F.col("a.characters").bitwiseXOR(F.col("b.characters")))
    together = (F.col("a.key") == F.col("b.key")) & (F.col("a.third") == F.col("b.third")) & (F.col("a.id") < F.col("b.id"))
    pairs = a.join(b, together & (changed <= 2 * MAX_EDITS)).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()

    texts = lambda side: records.select(F.col(id_col).alias(f"id_{side}"), F.col(first).alias(f"first_{side}"), F.col(second).alias(f"second_{side}"))
    compared = pairs.join(texts("a"), "id_a").join(texts("b"), "id_b")
    distances = [F.levenshtein(f"{t}_a", f"{t}_b", MAX_EDITS) for t in ("first", "second")]
    found = compared.select("id_a", "id_b", *(d.alias(n) for d, n in zip(distances, ("d1", "d2"))))
    # Spark gives -1 for texts further apart than the limit.
    return found.where((F.col("d1") >= 0) & (F.col("d2") >= 0)).select("id_a", "id_b", (F.col("d1") + F.col("d2")).alias("edits"))
