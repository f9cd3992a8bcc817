"""Quality of texts by a vote of their nearest labelled neighbours in latent semantic space.

A text is described by the surface of its words (letters, capitals, digits and
marks in order, and whether a word repeats the one before), which tells prose
from markup, tables, shouting and repetition in any language. The weighted
counts are projected onto the main directions of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.sampling import in_bounded_sample
from carelens.llm.text_arrays import mixed, text_bytes, text_slices, word_codes, word_shapes

TERMS = 2048
DIMENSIONS = 48
# Texts compared with all labelled vectors at once.
BLOCK_TEXTS = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of dampened term shares, one row per text; a text without words is a zero row."""
    for part in text_slices(texts):
        yield from _terms_of_slice(part)


def _terms_of_slice(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    words, bounds = word_codes(data, offsets)
    shapes = word_shapes(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    follows = np.zeros(len(words), bool)
    follows[1:] = owner[1:] == owner[:-1]
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & follows[1:]
    single = mixed(shapes + repeats.astype(np.uint64))
    double = single.copy()
    double[1:] = mixed(single[1:] + single[:-1] * _STEP * follows[1:].astype(np.uint64))
    for low in range(0, len(texts), BLOCK_TEXTS):
        high = min(len(texts), low + BLOCK_TEXTS)
        own = slice(bounds[low], bounds[high])
        counts = np.zeros((high - low) * TERMS)
        for codes in (single, double):
            counts += np.bincount((owner[own] - low) * TERMS + (codes[own] % TERMS).astype(np.int64), minlength=len(counts))
        counts = counts.reshape(-1, TERMS)
        yield np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Term weights, latent directions and the labelled texts' vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        out = [np.zeros(0)]
        for terms in _term_weights(texts):
            if not len(self.labels):
                out.append(np.full(len(terms), usual))
                continue
            alike = _unit((terms * self.weights) @ self.directions) @ self.vectors.T
            k = min(self.neighbours, len(self.labels))
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(alike, near, 1), 0).astype(float) ** 4
            total = votes.sum(1)
            out.append(np.where(total > 1e-9, (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-9), usual))
        return np.clip(np.concatenate(out), 0, 1)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", labelled_texts: int = 4000, neighbours: int = 15) -> QualityModel:
    """Learn from a bounded sample of ``labelled_texts`` texts with a 0 or 1 in ``label_col``.

    The sample's ids are few, so they are broadcast to the documents. The
    driver gets one row of ``TERMS`` numbers for each sampled text.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.where(in_bounded_sample(marked, "id", labelled_texts)).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marked), "id").select("text", "label", "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for block in _term_weights(batch.column(0)) for row in block]
            yield pa.record_batch([batch.column(2), batch.column(1), pa.array(rows, pa.binary())], ["id", "label", "terms"])

    rows = sorted(tuple(r) for r in texts.withColumn("id", F.col("id").cast("string")).mapInArrow(describe, "id string, label int, terms binary").collect())
    terms = np.frombuffer(b"".join(r[2] for r in rows), np.float32).reshape(-1, TERMS)
    weights = np.log((1 + len(rows)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
    weighted = terms * weights
    basis = np.random.default_rng(0).standard_normal((TERMS, min(2 * DIMENSIONS, TERMS)), np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, turned = np.linalg.svd(weighted @ basis, full_matrices=False)
    directions = (basis @ turned.T)[:, :DIMENSIONS].astype(np.float32)
    return QualityModel(weights, directions, _unit(weighted @ directions), np.array([r[1] for r in rows], float), neighbours)


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely each whole text has label 1, from 0 to 1.

    Texts without words resemble nothing; they and, if nothing was learned,
    all texts get the share of label 1 among the labelled texts (0.5 without any).
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text.cast("string"))
