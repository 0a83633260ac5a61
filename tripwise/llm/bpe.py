"""Streaming byte-level BPE: encode and decode in constant memory.

Encoding emits a token as soon as no later text can change it.  How much text
that takes is a property of the merge list, its sufficient lookahead, which is
computed from the list.  A change at some point of a text reaches further
left only when a merge joins the token before the changed part to it; the next
such merge must come later in the list, and its right side must begin with the
token just reached.  The longest chain of such merges bounds how far any
change can reach.  Text left of that bound is final, and encoding can start
anew behind any final token.

Decoding feeds the bytes of each token to an incremental UTF-8 decoder, which
holds back at most the first bytes of one character.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tripwise.llm.pretokens import Memo, byte_letters, split_words

CHUNK = 1 << 16  # characters


class Bpe:
    """A byte-level BPE vocabulary file, as encoder and decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in vocab.items():
            if text not in self.special:
                self.pieces[i] = bytes(letters[c] for c in text)
        for text, i in self.special.items():
            self.pieces[i] = text.encode()
        self.single = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        #: Rank of the merge and the token it makes, by the two tokens it joins.
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead()
        self.window = max(256, 4 * self.lookahead)
        self.memo = Memo(lambda word: self._merge(word.encode()))

    def _sufficient_lookahead(self) -> int:
        """Bytes behind a position after which nothing can change the tokens before it."""
        reach: dict[int, int] = {}  # by token: longest chain that ended by taking it in from the left
        first: dict[int, int] = {}  # by token: the token that it begins with
        longest = 0
        for (left, right), (_, made) in self.merges.items():
            before, start = 0, right
            while start is not None:
                before = max(before, reach.get(start, 0))
                start = first.get(start)
            chain = before + len(self.pieces[left])
            longest = max(longest, chain)
            reach[left] = max(reach.get(left, 0), chain)
            first.setdefault(made, left)
        return longest + max(map(len, self.pieces))

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Join the pair of lowest rank, the leftmost on ties, until none is left."""
        ids = [self.single[b] for b in data]
        none = (len(self.merges), 0)
        ranks = [self.merges.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best is none:
                break
            i = ranks.index(best)
            ids[i:i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.merges.get((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = self.merges.get((ids[i], ids[i + 1]), none)
        return tuple(ids)

    def _stable(self, word: str) -> tuple[list[int], str]:
        """Final tokens of a word that may go on, and the text behind them."""
        out: list[int] = []
        data = word.encode()
        at = 0
        while len(data) - at > self.window:
            part = data[at:at + self.window]
            ids, size, keep, cut = self._merge(part), 0, 0, 0
            for n, i in enumerate(ids, 1):
                size += len(self.pieces[i])
                if size > len(part) - self.lookahead:
                    break
                if data[at + size] & 0xC0 != 0x80:  # a character begins here
                    keep, cut = n, size
            if not cut:
                break
            out += ids[:keep]
            at += cut
        return out, data[at:].decode()

    def _encode_plain(self, text: str) -> Iterator[list[int]]:
        rest = ""
        for at in range(0, len(text), CHUNK):
            rest += text[at:at + CHUNK]
            words = split_words(rest)
            if at + CHUNK >= len(text):
                rest = ""
            elif len(words[-1]) > self.window:
                ids, rest = self._stable(words.pop())
                yield [i for word in words for i in self.memo[word]] + ids
                continue
            else:  # the last two words can still change, as in 'l before another l
                rest = "".join(words[-2:])
                del words[-2:]
            if words and len(words[-1]) > self.window:
                ids, last = self._stable(words.pop())
                yield [i for word in words for i in self.memo[word]] + ids
                words = [last]
            yield [i for ids in map(self.memo.__getitem__, words) for i in ids]

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """Token ids of a text, in lists of bounded length; a null text has none.

        The names of special tokens within the text become those tokens.
        """
        parts = [(text or "", None)]
        for name, i in self.special.items():
            cut = []
            for part, own in parts:
                if own is not None:
                    cut.append((part, own))
                    continue
                for n, piece in enumerate(part.split(name)):
                    cut += [(name, i)] * bool(n) + [(piece, None)]
            parts = cut
        for part, own in parts:
            if own is not None:
                yield [own]
            elif part:
                yield from self._encode_plain(part)

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of token ids, given and returned piece by piece.

        Bytes that are no UTF-8 become U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for some in ids:
            yield state.decode(b"".join(map(self.pieces.__getitem__, some)))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=4)
def load(path: str) -> Bpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return Bpe(path)
