"""Language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.sampling import in_bounded_sample
from carelens.llm.text_arrays import character_blocks, text_bytes, text_slices

# Hash buckets of the n-grams; one more takes what is no n-gram.
BUCKETS = 1 << 15
# Longest n-gram, in characters.
LONGEST = 3
UNKNOWN = "und"
# Texts whose n-grams' mean log-probability is lower than usual by more than this are in no learned language. Related languages differ by 2 to 4.
FAR = 2.0

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_START = np.uint64(1 << 21)


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


@cache
def _lower_case() -> np.ndarray:
    return np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x10000)], np.uint64)


def _ngram_buckets(codes: np.ndarray, first: np.ndarray, inside: np.ndarray) -> list[np.ndarray]:
    """Buckets of the 1- to LONGEST-grams that start at each character and stay in one word."""
    chars = codes.astype(np.uint64)
    small = codes < 0x10000
    chars[small] = _lower_case()[codes[small]]
    chars[first] += _WORD_START
    code, valid, buckets = np.zeros(len(chars), np.uint64), inside, []
    joined = inside & ~first
    for n in range(1, LONGEST + 1):
        size = max(0, len(chars) - n + 1)
        code = (code[:size] + chars[n - 1 :]) * _STEP
        valid = valid[:size] & joined[n - 1 :] if n > 1 else valid
        code ^= code >> np.uint64(31)
        own = ((code * _STEP) >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int32)
        buckets.append(np.where(valid, own, BUCKETS))
    return buckets


@dataclass
class LanguageModel:
    """Log-probabilities of the n-gram buckets, one row per language, and their usual mean in texts of each."""

    languages: list[str]
    log_probs: np.ndarray
    usual: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood per text and language, and which texts have a letter."""
        totals, lettered = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for codes, first, inside, owner in character_blocks(*text_bytes(texts)):
            buckets = _ngram_buckets(codes, first, inside)
            lettered[owner[_letters()[codes]]] = True
            for k, row in enumerate(self.log_probs):
                gained = row[buckets[0]]
                for own in buckets[1:]:
                    gained[: len(own)] += row[own]
                totals[:, k] += np.bincount(owner, gained, len(texts))
        return totals, lettered


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2000) -> LanguageModel:
    """Learn from a bounded sample: ``texts_per_language`` texts of each non-null language.

    Only n-gram counts reach the driver: a fixed number for each language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    log_probs = np.zeros((len(languages), BUCKETS + 1))
    if not languages:
        return LanguageModel(languages, log_probs, np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            spoken = np.array([languages.index(lang) for lang in batch.column(1).to_pylist()], np.int64)
            for codes, first, inside, owner in character_blocks(*text_bytes(batch.column(0))):
                for own in _ngram_buckets(codes, first, inside):
                    places = spoken[owner[: len(own)]] * (BUCKETS + 1) + own
                    total += np.bincount(places, minlength=total.size).reshape(total.shape)
        lang, bucket = np.nonzero(total[:, :BUCKETS])
        yield pa.record_batch([pa.array(lang), pa.array(bucket), pa.array(total[lang, bucket])], ["lang", "bucket", "n"])

    samples = [(F.col("lang") == lang) & in_bounded_sample(known.where(F.col("lang") == lang), "id", texts_per_language) for lang in languages]
    counted = known.where(reduce(or_, samples)).select("text", "lang").mapInArrow(count, "lang long, bucket long, n long")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), BUCKETS))
    counts[found["lang"].to_numpy(np.int64), found["bucket"].to_numpy(np.int64)] = found["n"]
    total = counts.sum(1, keepdims=True)
    log_probs[:, :BUCKETS] = np.log((counts + 0.5) / (total + 0.5 * BUCKETS))
    # What each n-gram gets from all the others, as one of a new text would.
    unseen = np.log((np.maximum(counts - 1, 0) + 0.5) / (np.maximum(total - 1, 0) + 0.5 * BUCKETS))
    return LanguageModel(languages, log_probs, (counts * unseen).sum(1) / np.maximum(total[:, 0], 1))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    The score is the posterior probability of the predicted language, all
    languages being equally likely beforehand, with the overlapping n-gram
    orders averaged. A text that is null or has no letter gets ``und`` with
    score 0, as does every text if the model has learned no language. Equal
    scores go to the language that sorts first.
    """

    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        start = 0
        for part in text_slices(texts) if model.languages else ():
            totals, lettered = model.scores(part)
            own = slice(start, start := start + len(part))
            best[own] = np.where(lettered, totals.argmax(1), len(model.languages))
            odds = np.exp((totals - totals.max(1, keepdims=True)) / LONGEST)
            score[own] = np.where(lettered, 1 / odds.sum(1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return predict(text.cast("string"))


def in_learned_language(text: Column, model: LanguageModel) -> Column:
    """Whether each whole text has letters and n-grams about as likely as usual in one of the model's languages.

    Words with digits, such as codes and addresses, say nothing about the language.
    """
    excess = model.log_probs - model.usual[:, None] + FAR
    excess[:, BUCKETS] = 0
    fit = LanguageModel(model.languages, excess, model.usual)

    @F.arrow_udf("boolean")
    def fits(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *(fit.scores(part)[0].max(1, initial=-np.inf) >= 0 for part in text_slices(texts))]))

    text = F.coalesce(text.cast("string"), F.lit(""))
    return text.rlike(r"\p{L}") & fits(F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", " "))
