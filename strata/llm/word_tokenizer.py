"""Token ids from a tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Words one worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordTokenizer:
    """Encodes texts word by word; exact for tokenizers that drop white space.

    The file's tokenizer must split at white space and lower-case its input,
    so a text's ids are those of its words put together.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        # Plain words may go straight to the merge table if that gives the same ids.
        probe = "The quick, brown-fox's 12 (jumps)!"
        self.plain = all(self._plain(word) == self._full(word) for word in probe.split())

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, word: str) -> bytes:
        found = []
        for piece in _ASCII_PIECES.findall(word.lower()):
            if piece not in self.pieces:
                if len(self.pieces) >= REMEMBERED_WORDS:
                    self.pieces.clear()
                ids = [token.id for token in self.tokenizer.model.tokenize(piece)]
                self.pieces[piece] = np.array(ids, dtype="<u4").tobytes()
            found.append(self.pieces[piece])
        return b"".join(found)

    def word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            # "<|" may begin a special token, which only the full tokenizer knows.
            plain = self.plain and word.isascii() and word.isprintable() and "<|" not in word
            found = self.words[word] = self._plain(word) if plain else self._full(word)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.word, text.replace("\n", " ").split(" ")))


@cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer, loaded once per worker."""
    return WordTokenizer(tokenizer_file)
