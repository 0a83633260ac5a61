"""Word pieces of byte-level BPE, and a bounded memory of their token ids."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

# A contraction, or letters, numbers or other signs with a space before them, or white space.
ANY = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same over the first 256 characters, which the standard module does twice as fast.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                   rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files, mapped back to the byte.

    Printable Latin-1 characters stand for themselves and the other bytes
    take the characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


_LETTER_OF = {b: c for c, b in byte_letters().items()}


def is_latin(text: str) -> bool:
    """Whether a text has only the first 256 characters."""
    return text.isascii() or len(text.encode("latin-1", "ignore")) == len(text)


def split_words(text: str) -> list[str]:
    """Cut a text into the pieces that byte-level BPE encodes one by one."""
    return (LATIN if is_latin(text) else ANY).findall(text)


def piece_encoder(tokenizer: Tokenizer, kind: str) -> Callable[[str], bytes]:
    """Ids of a word piece by the model of a byte-level tokenizer, as integers of the little-endian numpy type ``kind``.

    This leaves out what the tokenizer does to whole texts: normalizing and splitting.
    """
    model, width = tokenizer.model, np.dtype(kind).itemsize

    def encode(piece: str) -> bytes:
        plain = piece.isascii() and piece.isalpha()  # such letters stand for themselves
        letters = piece if plain else "".join(map(_LETTER_OF.__getitem__, piece.encode()))
        return b"".join([t.id.to_bytes(width, "little") for t in model.tokenize(letters)])

    return encode


class Memo(dict):
    """Results of ``make(word)`` by word; emptied when it holds ``limit`` words."""

    def __init__(self, make: Callable[[str], object], limit: int = 1_000_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word: str):
        value = self.make(word)
        if len(word) <= 64:  # long words hardly ever come back
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value
