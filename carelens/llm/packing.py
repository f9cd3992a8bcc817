"""Pack tokenized documents into training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.cutting_stock import packing_patterns
from carelens.llm.text_arrays import text_slices
from carelens.llm.vocabularies import byte_level_encoder
from carelens.sources.tables import materialize

# Lengths are rounded up to this many tokens when patterns are sought.
UNIT = 8


def cut_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, cut into pieces of at most ``capacity`` ids.

    One row per piece: ``id_col``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned numbers, two
    bytes each if the vocabulary allows it, else four). Only a document's last
    piece is shorter than ``capacity``. Special tokens' strings in a text are
    ordinary text, and a null text is empty. The vocabulary file must be a
    byte-level one that every executor can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens = byte_level_encoder(tokenizer_file)
        kind = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                rows, starts, lengths, totals, pieces = [], [], [], [], []
                for k, text in enumerate(texts.to_pylist(), done):
                    ids = np.array([*encode(text or ""), end_id], kind)
                    for start in range(0, len(ids), capacity):
                        own = ids[start : start + capacity]
                        rows.append(k), starts.append(start), lengths.append(len(own)), totals.append(len(ids)), pieces.append(own.tobytes())
                done += len(texts)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(pieces, pa.binary())],
                    [id_col, "start", "length", "doc_tokens", "ids"],
                )

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary")


def wide_ids(ids: Column, length: Column) -> Column:
    """The ids of pieces as little-endian unsigned 32-bit numbers, however wide they are stored."""

    @F.arrow_udf("binary")
    def widen(rows: pa.Array, lengths: pa.Array) -> pa.Array:
        pairs = zip(rows.to_pylist(), lengths.to_pylist())
        return pa.array([np.frombuffer(row, f"<u{len(row) // n}").astype("<u4").tobytes() for row, n in pairs], pa.binary())

    return widen(ids, length)


def _by_size(pieces: DataFrame) -> DataFrame:
    """Pieces with their size in units (``_size``) and a number for each row (``_row``).

    Those of one size are numbered one after another within their task. Spark
    does that itself, as a second Python step beside the one that makes the
    pieces would double the Python workers of an executor.
    """
    sized = pieces.withColumn("_size", F.expr(f"(length + {UNIT - 1}) div {UNIT}"))
    return sized.sortWithinPartitions("_size").withColumn("_row", F.monotonically_increasing_id())


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length``.

    No sequence holds more than ``capacity`` ids, and offsets leave no gap. The
    mixes of lengths that share a sequence come from cutting stock over the
    histogram of lengths. Pieces of one length are numbered where they are
    and dealt to the sequences by number, so whole pieces move only once, to
    their sequence. Other columns, such as the ids, are kept. The pieces of a
    sequence come one after another, in the order of their offsets. Repeated
    rows are further pieces, and an empty table gives an empty one.
    """
    own = [F.col("_size"), F.col("_bucket")]
    # The upper bits of a row's number are those of its task.
    numbered = materialize(_by_size(pieces)).withColumn("_bucket", F.shiftright("_row", 33))
    counts = numbered.groupBy(*own).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_least"))
    before = F.sum("_n").over(Window.partitionBy("_size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = materialize(counts.withColumn("_before", F.coalesce(before, F.lit(0))))
    totals = counts.groupBy("_size").agg(F.sum("_n").alias("n")).orderBy("_size").collect()

    spans, used, sequences = [], {}, 0
    for pattern, times in packing_patterns([r["_size"] for r in totals], [r["n"] for r in totals], capacity // UNIT):
        for kind, each in pattern.items():
            first = used.get(kind, 0)
            used[kind] = first + each * times
            spans.append((kind, first, used[kind], each, sequences))
        sequences += times
    columns = np.array(spans, np.int64).reshape(-1, 5).T
    # An Arrow table needs no Python workers to be read, unlike a list of rows.
    plan = F.broadcast(pieces.sparkSession.createDataFrame(pa.table(list(columns), ["_size", "_first", "_end", "_each", "_sequence"])))

    placed = numbered.join(counts.drop("_n"), ["_size", "_bucket"]).withColumn("_number", F.expr("_row - _least + _before"))
    placed = placed.join(plan, "_size").where("_number >= _first and _number < _end")
    placed = placed.withColumn("sequence_id", F.expr("_sequence + (_number - _first) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_number").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return placed.select(*(F.col(f"`{c}`") for c in pieces.columns), "sequence_id", "offset")
