"""Byte-level BPE encoding and decoding with a segment tree over byte positions."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.word_memo import WordMemo

# Splits a text into the parts that are merged separately, as published with the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = 1 << 62
# Parts of up to this many bytes need no tree above their pairs.
ONE_NODE = 64


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merge_few(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges where one node holds the ranks of all pairs that are left."""
    rank_of = ranks.get
    bounds = list(range(len(part) + 1))
    pairs = [rank_of(part[i : i + 2], _NONE) for i in bounds[:-2]]
    while pairs and (least := min(pairs)) != _NONE:
        i = pairs.index(least)
        del bounds[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(part[bounds[i] : bounds[i + 2]], _NONE)
        if i:
            pairs[i - 1] = rank_of(part[bounds[i - 1] : bounds[i + 1]], _NONE)
    return [ranks[part[low:high]] for low, high in zip(bounds, bounds[1:])]


def merge_bytes(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one part: merge the leftmost pair of the lowest rank until none is left.

    Leaves of the tree hold rank and position of the pair that starts there,
    inner nodes the least of theirs, so the root is the next merge. A merge
    changes the pairs at three positions, each a path to the root; a part of n
    bytes takes n log n steps, however long it is. The pairs of a usual word are
    few enough for a single node.
    """
    if part in ranks:
        return [ranks[part]]
    n = len(part)
    if n <= ONE_NODE:
        return _merge_few(part, ranks)
    size = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(part[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != _NONE:
        i = tree[1] % size
        gone = after[i]
        after[i] = after[gone]
        if after[i] <= n:
            before[after[i]] = i
        for start in (gone, i, before[i]):
            if start < 0:
                continue
            value = _NONE
            if start != gone and after[start] < n:
                rank = ranks.get(part[start : after[after[start]]])
                if rank is not None:
                    value = rank * size + start
            node = size + start
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[part[i : after[i]]])
        i = after[i]
    return ids


@cache
def _memo(path: str) -> WordMemo:
    ranks, split = load_ranks(path), regex.compile(SPLIT_PATTERN)

    def encode(text: str) -> bytes:
        ids = [k for part in split.findall(text) for k in merge_bytes(part.encode(), ranks)]
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordMemo(encode, lambda words: [encode(word) for word in words])


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids`` (little-endian unsigned 32-bit).

    A null text is empty. Strings of special tokens are ordinary text. Every
    executor must be able to read ``ranks_file``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(ranks_file)
        for batch in batches:
            for low in range(0, batch.num_rows, 64):
                part = batch.slice(low, 64)
                ids = memo.ids([text or "" for text in part.column(1).to_pylist()])
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary")


@cache
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(path).items()}


def decoded_bytes(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        tokens = _tokens(ranks_file)
        return pa.array([None if row is None else b"".join(map(tokens.__getitem__, np.frombuffer(row, "<u4").tolist())) for row in rows.to_pylist()], pa.binary())

    return decode(ids)
