"""Token ids of whole texts from the ids of their words, each worked out once."""

from __future__ import annotations

from collections.abc import Callable

# Words remembered at once in a Python worker.
MOST_WORDS = 1 << 19


class WordMemo:
    """Encodes texts whose tokens never reach over a space that stands between two words.

    That holds for byte-level vocabularies whose split pattern lets a word
    take the one space before it. Such a space always starts a new match, so
    the text may be cut there. Texts with spaces at their ends or beside other
    white space, such as no-break spaces, are encoded whole, as runs of white
    space share tokens.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_words: Callable[[list[str]], list[bytes]]):
        """``encode`` takes a whole text; ``encode_words`` takes words, each with the space before it.

        Both give ids as little-endian unsigned 32-bit integers.
        """
        self.encode = encode
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        missing = [word for word in {word for words in split for word in words[1:]}.difference(self.known) if word and word == word.strip()]
        if missing:
            self.known.update(zip(missing, self.encode_words([f" {word}" for word in missing]), strict=True))
        found = []
        for text, words in zip(texts, split):
            if words[0] == words[0].strip() and (words[0] or len(words) == 1):
                try:
                    found.append(self.encode(words[0]) + b"".join(map(self.known.__getitem__, words[1:])))
                    continue
                except KeyError:
                    pass
            found.append(self.encode(text))
        return found
