"""Find repeated texts against an index of all texts seen before."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.perfect_hash import PerfectHash, as_words
from carelens.sources.tables import materialize

# Distinct digests in a part of the index, about.
PART_DIGESTS = 1 << 16
# Texts with at least this part of all rows are so few that they fit into every task.
FREQUENT = 1 << 10


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space counts as one space; a null text is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def _part(digest: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(parts)).cast("int")


def _joined(column: pa.Array) -> bytes:
    return b"".join(column.to_pylist())


@dataclass(frozen=True)
class DigestIndex:
    """Stored index of distinct digests, dealt to ``parts`` by hash.

    A row holds a part's perfect hash (``sizes``, ``bits``), and for each slot
    the whole digest (``digests``) and where the text that stays is (``first``).
    """

    table: DataFrame
    parts: int


def build_index(history: DataFrame) -> DigestIndex:
    """Index distinct digests: ``history`` has ``digest`` (32 bytes, not repeated) and ``first`` (long)."""
    parts = history.count() // PART_DIGESTS + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = as_words(_joined(held.values.field("digest")))
                found = PerfectHash.build(words)
                slots = np.argsort(found.slots(words))
                digests, first = words[slots].tobytes(), held.values.field("first").to_numpy()[slots].astype("<i8").tobytes()
                yield pa.RecordBatch.from_pylist([{"part": part, "sizes": found.sizes, "bits": found.bits, "digests": digests, "first": first}], schema)

    schema = pa.schema([("part", pa.int32()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("digests", pa.binary()), ("first", pa.binary())])
    gathered = history.groupBy(_part(F.col("digest"), parts).alias("part")).agg(F.collect_list(F.struct("digest", "first")).alias("held"))
    return DigestIndex(materialize(gathered.mapInArrow(build, "part int, sizes array<long>, bits binary, digests binary, first binary")), parts)


def look_up(arrivals: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``known``: the ``first`` that the index holds for each distinct ``digest``, null if it holds none.

    A slot counts only if the whole digest in it is the same. ``arrivals``
    keeps ``digest`` and ``first``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, sizes, bits, digests, first in zip(*batch.columns):
                own = asked.values.field("digest")
                known, words = pa.nulls(len(own), pa.int64()), as_words(_joined(own))
                if sizes.is_valid:
                    slots = PerfectHash(sizes.as_py(), bits.as_py()).slots(words)
                    same = (slots >= 0) & (as_words(digests.as_py())[slots] == words).all(1)
                    known = pa.array(np.frombuffer(first.as_py(), "<i8")[slots], mask=~same)
                yield pa.record_batch([own, asked.values.field("first"), known], ["digest", "first", "known"])

    part = _part(F.col("digest"), index.parts).alias("part")
    gathered = arrivals.groupBy(part).agg(F.collect_list(F.struct("digest", "first")).alias("asked"))
    beside = gathered.join(index.table, "part", "left").select("asked", "sizes", "bits", "digests", "first")
    return beside.mapInArrow(search, "digest binary, first long, known long")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents repeat the text of another one, and which one stays.

    Texts are equal when they are so after each run of space, ``\\t \\n \\v \\f
    \\r`` became one space; a null text is empty. Of equal texts the row with the
    smallest id stays, rows without an id last; where ids repeat, one of the
    rows stays. Returns one row per document: ``id_col``, ``keep_id`` (id of
    the row that stays), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the
    normalised text). Other columns are ignored.

    The lower half of the ids is indexed as the history. The texts of the
    other half are looked up there, and only those that it lacks are grouped
    among themselves. Only digests move, once per distinct text, and the text
    columns are read once.
    """
    seen = docs.select(F.col(f"`{id_col}`").alias("id"), text_digest(F.col(f"`{text_col}`")).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(seen)
    middle = rows.agg(F.percentile_approx("id", 0.5)).first()[0]
    old = F.coalesce(F.col("id") <= F.lit(middle), F.lit(False))

    first = F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    distinct = materialize(rows.groupBy("digest", old.alias("old")).agg(first, F.count(F.lit(1)).alias("copies")))
    history, arrivals = (distinct.where(side).select("digest", "first") for side in ("old", "not old"))
    found = look_up(arrivals, build_index(history)).select("digest", F.coalesce("known", "first").alias("first"))

    stays = materialize(history.union(found).distinct())
    copies = distinct.groupBy("digest").agg(F.sum("copies").alias("copies"))
    kept_ids = rows.select(F.col("row").alias("first"), F.col("id").alias("keep_id"))
    groups = materialize(stays.join(copies, "digest").join(kept_ids, "first"))

    frequent = F.broadcast(groups.where(F.col("copies") * FREQUENT >= rows.count()))
    told = rows.join(frequent, "digest").unionByName(rows.join(frequent, "digest", "left_anti").join(groups, "digest"))
    return told.select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("first")).alias("kept"), "digest"
    )
