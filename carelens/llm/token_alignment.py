"""Line up the tokens that two vocabularies cut the same text into, and count which tokens go together."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.llm.text_arrays import text_slices
from carelens.llm.vocabularies import byte_level_encoder, piece_encoder
from carelens.sources.tables import materialize

# A pair of ids is one number: the first id times this, plus the second id.
PAIR = 1 << 32
# Pairs that make up at least this part of all links are looked up in memory, so there are no more than that; rarer ones are joined.
FREQUENT = 1 << 20


def _run(a_ends: bytes, b_ends: bytes, i: int, j: int) -> int:
    """How many tokens from places ``i`` and ``j`` on end one by one at the same bytes; four bytes hold an end.

    The stretch compared doubles as long as it agrees, then halves to find
    where it ends, so a long run takes few comparisons.
    """
    i, j = 4 * i, 4 * j
    start, last, step = i, len(a_ends), 16
    while i + step <= last and a_ends[i : i + step] == b_ends[j : j + step]:
        i, j, step = i + step, j + step, 2 * step
    while step > 4:
        step //= 2
        if i + step <= last and a_ends[i : i + step] == b_ends[j : j + step]:
            i, j = i + step, j + step
    return (i - start) // 4


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest groups of tokens that cover the same bytes.

    Takes the offsets where the tokens of both sides end (32-bit; both sides
    end at the same one). Returns the places of each group's last tokens, and
    those of the other tokens that overlap within a group, in text order.

    Runs of tokens that end together are skipped as a whole. Between runs, the
    side that is behind moves on until both end together again, which sets the
    shift between the places for the next run.
    """
    whole_a, whole_b, each_a, each_b = a_ends.tobytes(), b_ends.tobytes(), a_ends.tolist(), b_ends.tolist()
    last_a, last_b, i, j = bytearray(b"\1") * len(each_a), bytearray(b"\1") * len(each_b), 0, 0
    while i < len(each_a):
        x, y = each_a[i], each_b[j]
        if x == y:
            n = _run(whole_a, whole_b, i, j)
            i, j = i + n, j + n
            continue
        while x != y:
            if x < y:
                last_a[i] = 0
                i += 1
                x = each_a[i]
            else:
                last_b[j] = 0
                j += 1
                y = each_b[j]
        i, j = i + 1, j + 1
    last_a, last_b = np.frombuffer(last_a, bool), np.frombuffer(last_b, bool)
    # A token that ends alone also overlaps the other side's token around its end.
    alone_a, alone_b = np.flatnonzero(~last_a), np.flatnonzero(~last_b)
    inner_a = np.concatenate([alone_a, np.searchsorted(a_ends, b_ends[alone_b])])
    inner_b = np.concatenate([np.searchsorted(b_ends, a_ends[alone_a]), alone_b])
    order = np.argsort(inner_a + inner_b)
    return np.flatnonzero(last_a), np.flatnonzero(last_b), inner_a[order], inner_b[order]


@cache
def _lengths(byte_vocabulary: str, piece_vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes each token of both vocabularies stands for."""
    both = byte_level_encoder(byte_vocabulary)[1], piece_encoder(piece_vocabulary)[1]
    return tuple(np.array([len(token) for token in tokens], np.int32) for tokens in both)


@cache
def _names(ids: int) -> pa.Array:
    """The ids below ``ids`` as text, followed by each of the marks within groups in turn."""
    return pa.array([f"{k}{mark}" for mark in ",|;" for k in range(ids)], pa.large_string())


def _group_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, bounds: np.ndarray, names: pa.Array) -> pa.Array:
    """The ids of the groups of each document, whose groups end at ``bounds``, as text: ``a1,a2|b1;a3|b2``."""
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[last_a], marks_b[last_b] = 1, 2
    before_b, before_a = np.concatenate([[0], last_b + 1]), last_a + 1
    group_a, group_b = np.cumsum(marks_a) - marks_a, (np.cumsum(marks_b) - marks_b) // 2
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[group_a]] = a + marks_a * (len(names) // 3)
    order[np.arange(len(b)) + before_a[group_b]] = b + marks_b * (len(names) // 3)
    _, offsets, data = names.take(pa.array(order)).buffers()
    tokens = np.concatenate([[0], last_a + last_b + 2])[bounds]
    ends = np.frombuffer(offsets, np.int64)[tokens].tolist()
    whole = memoryview(data) if data else b""
    return pa.array([str(whole[low : max(low, high - 1)], "ascii") for low, high in zip(ends, ends[1:])], pa.string())


def _aligned(texts: list[str | None], byte_vocabulary: str, piece_vocabulary: str) -> list[pa.Array]:
    """Columns that ``align_documents`` adds, for texts that are aligned as one."""
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level_encoder(byte_vocabulary), piece_encoder(piece_vocabulary)
    lengths_a, lengths_b = _lengths(byte_vocabulary, piece_vocabulary)
    a, b = [], []
    for text in texts:
        whole = " " + text if text else ""
        own, other = (np.array(encode_a(whole), np.int64), encode_b(text)) if text else ([], [])
        data = whole.encode()
        # A byte-level encoder changes no byte, so its tokens are right if none is missing.
        same = len(data) > 0 and lengths_a[own].sum() == len(data) and b"".join(map(bytes_b.__getitem__, other)) == data
        a.append(own if same else np.zeros(0, np.int64))
        b.append(np.array(other if same else [], np.int64))
    n_a, n_b = (np.array([len(own) for own in side]) for side in (a, b))
    a, b = np.concatenate(a), np.concatenate(b)
    a_ends, b_ends = (np.cumsum(lengths[ids], dtype=np.int32) for lengths, ids in ((lengths_a, a), (lengths_b, b)))
    last_a, last_b, inner_a, inner_b = align(a_ends, b_ends)

    bounds = np.concatenate([[0], np.searchsorted(last_a, np.cumsum(n_a))])
    left, right = np.concatenate([last_a, inner_a]), np.concatenate([last_b, inner_b])
    text_of = np.repeat(np.arange(len(texts)), n_a)[left]
    width = len(bytes_b)
    links, times = np.unique((text_of * len(bytes_a) + a[left]) * width + b[right], return_counts=True)
    owner, pair = np.divmod(links, len(bytes_a) * width)
    ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    pairs = pa.ListArray.from_arrays(ends, pa.array(pair // width * PAIR + pair % width))
    groups = _group_text(a, b, last_a, last_b, bounds, _names(max(len(bytes_a), width)))
    counts = [n_a, n_b, np.diff(bounds), np.bincount(text_of, minlength=len(texts))]
    return [*(pa.array(x, pa.int64()) for x in counts), groups, pairs, pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))]


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, text_col: str = "text") -> DataFrame:
    """Encode each text with both vocabularies and align the tokens.

    Keeps all columns but ``text_col`` and adds ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens that share a byte), ``groups`` (the ids of
    each group, as ``a1,a2|b1``, joined by ``;``), and ``pairs`` with ``times``:
    the distinct id pairs among the links and how often each occurs. Columns
    of these names are replaced.

    Both encode the text with a space before it. A text that is null or empty,
    or that a vocabulary cannot give back byte for byte, has no tokens: all
    counts are 0 and ``groups`` is empty. Every executor must be able to read
    the vocabulary files.
    """
    own = StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    kept = [c for c in docs.columns if c != text_col and c not in own.names]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(0)):
                found = _aligned(texts.to_pylist(), byte_vocabulary, piece_vocabulary)
                yield pa.record_batch([*batch.slice(start, len(texts)).columns[1:], *found], [*kept, *own.names])
                start += len(texts)

    rows = docs.select(F.col(f"`{text_col}`").cast("string"), *(F.col(f"`{c}`") for c in kept))
    return rows.mapInArrow(encode, StructType([*(docs.schema[c] for c in kept), *own.fields]))


def score_links(aligned: DataFrame) -> DataFrame:
    """Tell for each aligned document how usual its links are in the whole corpus.

    Takes rows with ``pairs`` and ``times`` and replaces these two by
    ``count_sum``, the corpus-wide count of a link's id pair summed over the
    links, and ``n_best``, the links whose count is the highest of their second
    id, ties included. Rows without links get 0.

    Pairs that hold a fixed part of all links are so few that their counts fit
    into every task. Only the rare ones are shuffled.
    """
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()))
    pair = F.explode(F.arrays_zip("pairs", "times")).alias("p")
    counts = materialize(rows.select(pair).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n")))
    second = F.expr(f"pair % {PAIR}").alias("second")
    highest = counts.groupBy(second).agg(F.max("n").alias("highest"))
    counts = materialize(counts.withColumn("second", second).join(highest, "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= F.lit(total / FREQUENT)).orderBy("pair").toPandas()
    keys, sums, best = frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), frequent["best"].to_numpy(np.int64)
    kept = [c for c in rows.columns if c not in ("pairs", "times", "count_sum", "n_best")]
    own = StructType.fromDDL("count_sum long, n_best long, rare array<struct<pair:long,times:long>>")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            lengths = pairs.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            place = np.searchsorted(keys, pairs)
            known = np.zeros(len(pairs), bool)
            inside = place < len(keys)
            known[inside] = keys[place[inside]] == pairs[inside]
            totals = np.zeros((2, len(lengths)), np.int64)
            np.add.at(totals[0], row[known], times[known] * sums[place[known]])
            np.add.at(totals[1], row[known], times[known] * best[place[known]])
            ends = np.cumsum(np.concatenate([[0], np.bincount(row[~known], minlength=len(lengths))]))
            rare = pa.StructArray.from_arrays([pa.array(pairs[~known]), pa.array(times[~known])], ["pair", "times"])
            found = [pa.array(totals[0]), pa.array(totals[1]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *found], [*kept, *own.names])

    looked = materialize(rows.mapInArrow(look_up, StructType([*(rows.schema[c] for c in kept), *own.fields])))
    rare = looked.select("_row", F.explode("rare").alias("r")).select("_row", "r.*").join(counts, "pair")
    rare = rare.groupBy("_row").agg(F.sum(F.expr("times * n")).alias("_sum"), F.sum(F.expr("times * cast(best as long)")).alias("_best"))
    joined = looked.join(rare, "_row", "left")
    count_sum = (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum")
    n_best = (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best")
    return joined.select(*(F.col(f"`{c}`") for c in kept if c != "_row"), count_sum, n_best)
