"""Token counts of texts under byte-level BPE, without making the tokens' ids.

The words of many texts are joined as one flat array of symbols, with the word
that each symbol belongs to beside it.  A step looks up the rank of every
neighbouring pair, finds the lowest rank of each word and merges that pair in
all words at once.  Words without a pair to merge leave the array; the symbols
they have left are their tokens.

All places of a word's lowest pair can merge together because a pair of rank r
is made of symbols that merges before r have made: no merge opens up a pair
that should have come first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwise.llm.pretokens import byte_letters, split_words

CHARS = 1 << 20  # characters of text whose words are merged together, unless one word is longer
KNOWN = 1_000_000  # words whose counts a task remembers
LONG = 64  # longer words hardly ever come back, so they are not remembered
BREAK = re.compile("(?<=[a-z]) (?=[a-z])")  # no word crosses the place before such a space


class Merges:
    """The merge list of a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        last = {a + b: rank for rank, (a, b) in enumerate(pairs)}
        if any(max(last.get(a, -1), last.get(b, -1)) > rank for rank, (a, b) in enumerate(pairs)):
            raise ValueError(f"{path}: a merge takes a symbol that only a later merge makes")
        self.special = {t["content"] for t in spec["added_tokens"]}
        self.size = max(vocab.values()) + 1
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.symbol[byte] = vocab[letter]
        #: Whether some token has the second byte behind the first.
        self.joined = np.zeros((256, 256), bool)
        letters = byte_letters()
        for token in vocab.keys() - self.special:
            data = [letters[c] for c in token]
            self.joined[data[:-1], data[1:]] = True
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = keys.argsort()
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; the number of merges where there is none."""
        keys = left * self.size + right
        at = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.keys))

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; the words are not empty."""
        data = [word.encode() for word in words]
        first = np.cumsum([0, *map(len, data[:-1])])
        data = np.frombuffer(b"".join(data), np.uint8)
        # Words are also cut where no token could join the bytes, which keeps long ones short.
        cut = ~self.joined[data, np.roll(data, -1)]
        cut = np.roll(cut, 1)
        cut[first] = True
        part = cut.cumsum() - 1
        return np.add.reduceat(self._merge(self.symbol[data], part), part[first])

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Symbols that each word has left when all pairs are merged; ``word`` is each symbol's word, from 0 on."""
        counts = np.zeros(word[-1] + 1, np.int64)
        none = len(self.keys)
        while len(symbols):
            # A pair stands at its left symbol; the last symbol of a word has none.
            ranks = np.full(len(symbols), none)
            pairs = np.flatnonzero(word[:-1] == word[1:])
            ranks[pairs] = self.rank(symbols[pairs], symbols[pairs + 1])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            counts[word[starts]] = sizes
            open_ = np.repeat(lowest < none, sizes)
            merge = open_ & (ranks == np.repeat(lowest, sizes))
            # Of places that overlap, as in a run of one symbol, every other one merges, from the left.
            place = np.arange(len(merge))
            run = place - np.maximum.accumulate(np.where(merge, -1, place))
            merge &= run % 2 == 1
            symbols[merge] = self.made[ranks[merge]]
            keep = open_
            keep[1:] &= ~merge[:-1]
            symbols, word = symbols[keep], word[keep]
        return counts

    def totals(self, texts: pd.Series) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        totals, batch, size = np.zeros(len(texts), np.int64), [], 0
        for at, text in enumerate(texts):
            for part in self._plain(text or "", totals, at):
                batch.append((at, split_words(part)))
                size += len(part)
                if size >= CHARS:
                    self._add(batch, totals)
                    batch, size = [], 0
        self._add(batch, totals)
        return totals

    def _plain(self, text: str, totals: np.ndarray, at: int) -> Iterator[str]:
        """Parts of a text between the names of special tokens, each of which counts as one token."""
        parts = [text]
        for name in self.special:
            totals[at] += sum(part.count(name) for part in parts)
            parts = [piece for part in parts for piece in part.split(name)]
        for part in parts:
            start = 0
            while len(part) - start > CHARS and (found := BREAK.search(part, start + CHARS)):
                yield part[start:found.start()]
                start = found.start()
            yield part[start:]

    def _add(self, batch: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        new = list(set().union(*(words for _, words in batch)) - self.known.keys())
        if new:
            self.known.update(zip(new, self.count(new).tolist()))
        for at, words in batch:
            totals[at] += sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONG:
                del self.known[word]
        if len(self.known) > KNOWN:
            self.known.clear()


@lru_cache(maxsize=4)
def load(path: str) -> Merges:
    """The vocabulary at ``path``, read once in each Python process."""
    return Merges(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text under the byte-level BPE vocabulary at ``path``.

    Names of special tokens within a text count as one token each.  A null or
    empty text has none.  Texts of any length are counted whole.
    """
    return F.pandas_udf(lambda texts: pd.Series(load(path).totals(texts)), "bigint")(text)
