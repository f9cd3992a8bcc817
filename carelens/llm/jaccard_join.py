"""Exact Jaccard self-join of documents on word shingles, through a token-group matrix.

Sets that may link are found by hashed parts: linked sets of like sizes differ
in at most k shingles, so if shingles are dealt into more than k parts, the
other parts are the same in both. A part holds several shingles, which unlike
documents hardly ever have in common. Each part hangs its sets under one of
them, so a family of near copies costs rows in proportion to its members.

The sets that parts join are one family, and links never leave it. A family is
a group, or several if it is large. A group stores the union of its members'
shingles and who holds each; a set is compared with the members only if its
overlap with that union, an upper bound, can still reach the threshold.

Equal sets are joined once for all their documents, so copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.table_sums import summed_tables
from carelens.llm.text_arrays import mixed, shingle_sets, text_slices
from carelens.sources.tables import materialize

# Shingle counts are kept in this many hashed buckets. They only tell rare parts from common ones, so any number gives right results.
COUNT_BUCKETS = 1 << 16
# Sets with many empty parts are dealt anew, up to this many times in all; only after the last one do empty parts count as equal.
DEALS = 4
# Shingles and sets of a group, about; larger families are split.
GROUP_SHINGLES = 1 << 17
GROUP_SETS = 1 << 9
# Hashed ids that tell which documents' sets are worth gathering; others are dropped later by a join.
ID_BITS = 1 << 23

Batches = Iterator[pa.RecordBatch]


def _shingle_counts(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur in all documents."""

    def count(texts: pa.Array) -> np.ndarray:
        every = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts, width)])
        return np.bincount((every % COUNT_BUCKETS).astype(np.int64), minlength=COUNT_BUCKETS).reshape(64, -1)

    total = summed_tables(docs.select(text), text_slices, count, 16)
    return np.zeros(COUNT_BUCKETS) if total is None else total.ravel()


def _identity(codes: np.ndarray) -> int:
    """One 64-bit code for a whole set, from the mixed codes of its shingles."""
    return int(mixed(np.array([codes.sum() + np.uint64(len(codes))])).view(np.int64)[0])


def _packed(own: np.ndarray) -> bytes:
    """The upper five bytes of each code: two sets of 10,000 shingles then agree by chance in 0.0001 of them."""
    return own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(own: bytes) -> np.ndarray:
    codes = np.zeros((len(own) // 5, 8), np.uint8)
    codes[:, 3:] = np.frombuffer(own, np.uint8).reshape(-1, 5)
    return codes.view("<u8").ravel()


def _size_steps(percent: int) -> tuple[np.ndarray, list[int]]:
    """Largest set size of each step, and the most shingles that two linked sets differ in if the smaller is of that step.

    Linked sets are of the same step or of neighbouring ones.
    """
    tops = [0]
    while tops[-1] < 1 << 40:
        tops.append(100 * (tops[-1] + 1) // percent)
    return np.array(tops), [(top + 100 * top // percent) * (100 - percent) // (100 + percent) for top in tops]


def _part_codes(codes: np.ndarray, spread: np.ndarray, tops: np.ndarray, differ: list[int]) -> np.ndarray:
    """Codes of the parts of a set; different sets that link have at least one in common.

    A set is dealt once as the smaller and once as the larger one of a pair of
    neighbouring steps. Of ``parts`` parts, linked sets have ``parts - most``
    or more in common. If a set has fewer empty parts than that, some of the
    common ones hold shingles; otherwise both sets of the pair are dealt anew.
    All sets rank parts alike, by their least ``spread``. The rarest of the
    common parts comes before all others of them, so as many of a set's most
    widespread parts can go. Those are what unlike documents share.
    """
    step, found = int(np.searchsorted(tops, len(codes))), [codes[:0]]
    for smaller in (step - 1, step):
        most = differ[smaller]
        parts = most + most // 2 + 2
        for deal in range(DEALS if most else 0):
            salt = mixed(np.array([smaller * DEALS + deal + 1], np.uint64))
            place = (mixed(codes ^ salt) % np.uint64(parts)).astype(np.int64)
            sums, rarest = np.zeros(parts, np.uint64), np.full(parts, np.inf)
            np.add.at(sums, place, codes)
            np.minimum.at(rarest, place, spread)
            held = sums != 0
            common = parts - most - np.count_nonzero(~held)
            named = mixed(sums + mixed(np.arange(parts, dtype=np.uint64) + salt))
            if common > 0:
                named, rarest = named[held], rarest[held]
                found.append(named[np.lexsort((named, rarest))[: len(named) - common + 1]])
                break
            found.append(named if deal == DEALS - 1 else named[held])
    return np.concatenate(found)


def _signer(counts: np.ndarray, width: int, percent: int) -> Callable[[Batches], Batches]:
    """Size, identity and codes of the parts of each document's set.

    A task gives the parts of equal sets only once.
    """
    steps = _size_steps(percent)

    def sign(batches: Batches) -> Batches:
        seen = set()
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(1)):
                sizes, sets, held_parts = [], [], []
                for own in shingle_sets(texts, width):
                    codes = mixed(own)
                    same = _identity(codes)
                    if len(own) and same not in seen:
                        held_parts.append(_part_codes(codes, counts[(own % COUNT_BUCKETS).astype(np.int64)], *steps) >> np.uint64(16))
                    else:
                        held_parts.append(codes[:0])
                    seen.add(same)
                    sizes.append(len(own)), sets.append(same)
                bounds = np.cumsum([0, *map(len, held_parts)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(held_parts).view(np.int64)))
                columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), lists]
                yield pa.record_batch([batch.column(0)[start : start + len(texts)], *columns], ["id", "n", "same", "held_parts"])
                start += len(texts)

    return sign


def _families(signed: DataFrame) -> DataFrame:
    """The family of each set that has a part in common with another one: ``same`` and ``family``."""
    held = signed.select("same", F.explode("held_parts").alias("part"))
    first = F.min("same").over(Window.partitionBy("part")).alias("b")
    found = connected_components(held.select(F.col("same").alias("a"), first).where("a <> b").distinct())
    return found.select(F.col("id").alias("same"), F.col("component").alias("family"))


def _grouped(members: DataFrame) -> DataFrame:
    """Give each set its group: its family, split where that is too large."""
    room = F.greatest("n", F.lit(GROUP_SHINGLES // GROUP_SETS))
    parts = members.groupBy("family").agg(F.ceil(F.sum(room) / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64(F.lit(1), "same"), "parts")
    return members.join(parts, "family").withColumn("group", F.xxhash64("family", part)).drop("parts")


def _group_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups of one family with members of like sizes."""
    sizes = grouped.groupBy("family", "group").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    a, b = (sizes.select("family", *(F.col(c).alias(c + side) for c in ("group", "low", "high"))) for side in "ab")
    like = (100 * F.col("higha") >= percent * F.col("lowb")) & (100 * F.col("highb") >= percent * F.col("lowa"))
    return a.join(b, "family").where((F.col("groupa") < F.col("groupb")) & like).select("groupa", "groupb")


def _beside(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of groups with the members of both."""
    a, b = (groups.select(F.col("group").alias("group" + side), F.col("members").alias(side)) for side in "ab")
    return pairs.join(a, "groupa").join(b, "groupb").select("groupa", "groupb", "a", "b")


def _id_bits(ids: DataFrame) -> np.ndarray:
    """A bit for each hash of an id, in words of 32 bits."""
    word = F.expr(f"pmod(xxhash64(id), {ID_BITS}) div 32").alias("word")
    words = ids.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(pmod(xxhash64(id), 32) as int)))").alias("bits")).toPandas()
    table = np.zeros(ID_BITS // 32, np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def _collector(width: int, likely: np.ndarray) -> Callable[[Batches], Batches]:
    """The whole sets of the documents whose ids are likely wanted."""

    def collect(batches: Batches) -> Batches:
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((likely[place // 32] >> (place % 32).astype(np.uint32) & 1).astype(bool)))
            sets = list(shingle_sets(batch.column(1), width))
            same = pa.array([_identity(mixed(own)) for own in sets], pa.int64())
            yield pa.record_batch([batch.column(0), same, pa.array([_packed(own) for own in sets], pa.binary())], ["id", "same", "shingles"])

    return collect


class _Group:
    """Members of one group with the union of their shingles and who holds each of them."""

    def __init__(self, members: list[dict]):
        members = list({(m["id"], m["shingles"]): m for m in members}.values())
        self.ids = np.array([m["id"] for m in members], np.int64)
        self.copies = np.array([m["copies"] for m in members], np.int64)
        self.sets = [_unpacked(m["shingles"]) for m in members]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        everything = np.concatenate(self.sets)
        order = np.argsort(everything, kind="stable")
        self.holders = np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        self.union, self.starts = np.unique(everything[order], return_index=True)
        self.stops = np.append(self.starts[1:], len(everything))

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Places of the members whose similarity to ``query`` is at least ``percent``."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if 100 * len(at) < percent * max(len(query), int(self.sizes.min())):
            return at[:0]
        spans = self.stops[at] - self.starts[at]
        places = np.arange(spans.sum()) + np.repeat(self.starts[at] - np.cumsum(spans) + spans, spans)
        common = np.bincount(self.holders[places], minlength=len(self.ids))
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(query) - common))


def _smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest place that the links between places a and b reach from each of n places."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linker(percent: int) -> Callable[[Batches], Batches]:
    """Links between the members of two groups, as stars of linked members with their numbers of links."""

    def link(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                same = not batch.column(1)[i].is_valid
                left = _Group(batch.column(0)[i].as_py())
                right = left if same else _Group(batch.column(1)[i].as_py())
                shift = 0 if same else len(left.ids)
                ids = left.ids if same else np.concatenate([left.ids, right.ids])
                found = [right.linked(own, percent) for own in left.sets]
                a = np.repeat(np.arange(len(found)), [len(f) for f in found])
                b = np.concatenate(found) + shift
                a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
                copies = left.copies if same else np.concatenate([left.copies, right.copies])
                links = np.bincount(a, copies[b], len(ids)) + (0 if same else np.bincount(b, copies[a], len(ids)))
                to = _smallest_reached(a, b, len(ids))
                own = np.flatnonzero(links)
                yield pa.record_batch([pa.array(ids[own]), pa.array(ids[to[own]]), pa.array(links[own].astype(np.int64))], ["a", "b", "links"])

    return link


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by similar word shingles, one row per document.

    Words are split at space, ``\\t \\n \\v \\f \\r``, with A-Z lower-cased. A
    document's set holds its distinct runs of ``width`` words (all its words
    as one run if it has fewer). Two documents link when 100 times the size of
    the intersection is at least ``percent`` times that of the union.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``n_links`` (documents that it links to). A null or empty
    text has no shingles and links to nothing. Rows that repeat an id count as
    further documents of that id, and other columns are ignored. Ids are
    64-bit integers and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = _shingle_counts(texts, "text", width)
    signed = materialize(texts.mapInArrow(_signer(counts, width, percent), "id long, n long, same long, held_parts array<long>"))
    firsts = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    wanted = materialize(_grouped(materialize(firsts.join(_families(signed), "same"))))
    pairs = _group_pairs(wanted, percent)
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)).alias("place")
    sets = texts.select("id", "text", place).mapInArrow(_collector(width, _id_bits(wanted)), "id long, same long, shingles binary")
    groups = sets.join(wanted.drop("n"), ["id", "same"]).groupBy("group").agg(F.collect_list(F.struct("id", "copies", "shingles")).alias("members"))
    groups = materialize(groups)
    within = groups.where(F.size("members") > 1).select(F.col("members").alias("a"), F.lit(None).cast(groups.schema["members"].dataType).alias("b"))
    links = _beside(pairs, groups).select("a", "b").union(within)
    links = materialize(links.mapInArrow(_linker(percent), "a long, b long, links long"))

    reached = connected_components(links)
    totals = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = firsts.join(reached, "id", "left").join(totals, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = signed.select("id", "n", F.when(F.col("n") > 0, F.col("same")).alias("same")).join(classes, "same", "left")
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
