"""Arrow text columns as numpy arrays: bytes, words and word sequences as 64-bit codes.

Everything here works on one Arrow batch inside a Spark task. Words are the
runs of bytes other than space and ``\\t \\n \\v \\f \\r``; these separators are
single bytes in UTF-8, so words can be cut without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; longer texts are cut at separators, so the working memory stays bounded.
BLOCK_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all bits (a bijection)."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_SEPARATOR] = 0
    return codes


_BYTE_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The column in parts of about 4 * BLOCK_BYTES, or of one longer text, so that working memory stays small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + 4 * BLOCK_BYTES)))
        yield texts[start:stop]
        start = stop


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK_BYTES that end behind a separator (or where the data ends)."""
    start = 0
    while start < len(data):
        end = min(len(data), start + BLOCK_BYTES)
        while end < len(data):
            stops = np.flatnonzero(_SEPARATOR[data[start:end]])
            if len(stops):
                end = start + int(stops[-1]) + 1
                break
            end = min(len(data), end + BLOCK_BYTES)
        yield start, end
        start = end


def word_codes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word, and the offsets of each text's words in that array.

    Equal words get equal codes. ``fold_case`` takes A-Z as a-z.
    """
    codes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    for low, high in _blocks(data):
        part = data[low:high]
        inside = ~_SEPARATOR[part]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1]
        heads = firsts[np.searchsorted(firsts, low) : np.searchsorted(firsts, high)] - low
        begin[heads] = inside[heads]
        starts = np.flatnonzero(begin)
        if not len(starts):
            continue
        lengths = np.diff(starts, append=len(part))
        place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
        powers = np.full(int(lengths.max()), _STEP, np.uint64)
        powers[0] = 1
        values = _BYTE_CODES[fold_case][part[starts[0] :]] * np.cumprod(powers)[place]
        codes.append(mixed(np.add.reduceat(values, starts - starts[0])))
        begins.append(starts + low)
    return np.concatenate(codes), np.searchsorted(np.concatenate(begins), offsets)


def sequence_codes(words: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of ``width`` words, at the place of its first word."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = (total + words[i : len(words) - width + 1 + i]) * _STEP
        total ^= total >> np.uint64(29)
    return mixed(total + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct word shingles of each text, A-Z lower-cased.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    for part in text_slices(texts):
        words, bounds = word_codes(*text_bytes(part), fold_case=True)
        runs = sequence_codes(words, width)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= width:
                own = np.sort(runs[low : high - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                yield sequence_codes(words[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def character_blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Characters of the texts, block by block; no word is cut between blocks.

    Each block gives the code points, which of them begin a word, which of
    them belong to a word, and the place of the text that each belongs to.
    """
    lengths = np.diff(offsets)
    for low, high in _blocks(data):
        part = data[low:high]
        leads = (part & 0xC0) != 0x80
        codes = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        top = np.searchsorted(offsets, high)
        near = slice(max(0, np.searchsorted(offsets, low, "right") - 1), top)
        cut = np.minimum(offsets[near] + lengths[near], high) - np.maximum(offsets[near], low)
        owner = np.repeat(np.arange(near.start, near.stop), np.maximum(cut, 0))[leads]
        inside = ~(_SEPARATOR[np.minimum(codes, 255)] & (codes < 128))
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (owner[1:] != owner[:-1])
        yield codes, first, inside, owner


def _shape_codes() -> np.ndarray:
    kinds = np.arange(256, dtype=np.uint64)
    kinds[ord("a") : ord("z") + 1] = kinds[128:] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    return mixed((kinds + np.uint64(1)) * _STEP)


_SHAPE_CODES = _shape_codes()


def word_shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A code for the surface of every word: its runs of small letters, capitals, digits and single marks."""
    codes = [np.zeros(0, np.uint64)]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    for low, high in _blocks(data):
        part = data[low:high]
        inside = ~_SEPARATOR[part]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1]
        heads = firsts[np.searchsorted(firsts, low) : np.searchsorted(firsts, high)] - low
        begin[heads] = inside[heads]
        kinds = _SHAPE_CODES[part]
        turn = begin | inside
        turn[1:] &= begin[1:] | (kinds[1:] != kinds[:-1])
        runs = np.flatnonzero(turn)
        if not len(runs):
            continue
        starts = np.flatnonzero(begin[runs])
        place = np.arange(len(runs)) - np.repeat(starts, np.diff(starts, append=len(runs)))
        powers = np.full(int(place.max()) + 1, _STEP, np.uint64)
        powers[0] = 1
        codes.append(mixed(np.add.reduceat(kinds[runs] * np.cumprod(powers)[place], starts)))
    return np.concatenate(codes)
