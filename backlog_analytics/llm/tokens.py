"""Token ids of whole texts from a public word-level BPE vocabulary, encoded once per distinct word.

The vocabulary lower-cases, drops white space and never merges across it, so a text's ids are the ids of its
space-separated parts in order. Each Python worker keeps the ids of the words it has met (up to ``WORDS_KEPT``);
only new words go through the tokenizer's merges.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

from tokenizers import Tokenizer

WORDS_KEPT = 800_000
LONGEST_KEPT = 64
SHORT = 9  # characters of a word whose spellings with capitals or punctuation are kept too


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """How byte-level BPE writes the bytes that have no visible Latin-1 character: 256 and up, in byte order."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a part of a text without spaces to its ids as unsigned 32-bit integers (native order)."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, part: str) -> bytes:
        if len(part) > LONGEST_KEPT:
            return self._ids(self.tokenizer.encode(part, add_special_tokens=False).ids)
        stem = part.rstrip(punctuation)
        if stem.isalpha() and (stem.isascii() or is_normalized("NFC", stem)):
            lower = stem.lower() if stem.isascii() else "".join(map(str.lower, stem))
            if lower != part and lower.isalpha():  # known up to case and the punctuation after it
                ids = self[lower] + self[part[len(stem):]] if len(stem) < len(part) else self[lower]
                if len(part) <= SHORT:
                    self[part] = ids
                return ids
            if lower == part:  # a single word for the vocabulary's splitter
                word = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
                return self._keep(part, [t.id for t in self.merges.tokenize(word)])
        return self._keep(part, self.tokenizer.encode(part, add_special_tokens=False).ids)

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _keep(self, part: str, ids: list[int]) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[part] = packed = self._ids(ids)
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This Python process's encoder for one vocabulary file."""
    return WordEncoder(path)
