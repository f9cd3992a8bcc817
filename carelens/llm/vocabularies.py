"""Vocabulary files of public tokenizers: encoders, and the bytes that each token stands for."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

from carelens.llm.byte_pairs import SPLIT_PATTERN

# How piece vocabularies write a space.
PIECE_SPACE = "▁"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabulary files write printable Latin-1 bytes as they are and shift all others past U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(shifted)}


@cache
def byte_level_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encoder of a byte-level vocabulary (``.json``), and the bytes of its tokens by id.

    Special tokens' strings in a text are ordinary text, and special tokens
    stand for no bytes. The ids must follow the order of the merges.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    special = {token["id"] for token in whole["added_tokens"]}
    letters, vocabulary = _byte_of_letter(), whole["model"]["vocab"]
    merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in whole["model"]["merges"]]
    if merges != sorted(merges):
        raise ValueError(f"the ids of {path} do not follow its merges")
    tokens = [b""] * (max(special.union(vocabulary.values())) + 1)
    for text, number in vocabulary.items():
        if number not in special:
            tokens[number] = bytes(letters[letter] for letter in text)
    ranks = {token: number for number, token in enumerate(tokens) if token}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, tokens


@cache
def piece_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encoder of a piece vocabulary (``.model``), which puts a space before the text, and the bytes of its pieces by id."""
    import sentencepiece

    loaded = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [loaded.id_to_piece(k) for k in range(loaded.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if loaded.is_byte(k) else p.replace(PIECE_SPACE, " ").encode() for k, p in enumerate(pieces)]
    return loaded.encode, tokens
