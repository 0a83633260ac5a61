"""Find credentials in text: known forms, and strings that look random.

Known forms are found by pattern.  Other secrets are found by the Shannon
entropy of a window that slides over each long token: counts are updated for
the one character that enters and the one that leaves, so a token of any
length takes linear time.  The limit depends on the window's character class,
and an allow list suppresses harmless strings such as UUIDs and placeholders.
What is found grows to the ends of its run of letters and digits, so that no part
of a key is left over.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")  # each match of ASSIGN has one of them
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
LIMITS = {"hex": 3.1, "lower": 3.4, "upper": 3.3, "mixed": 3.7, "letters": 3.7}  # bits per character
CASE = 8  # letters of either case, and changes between both, in a window without decimals; joined words have fewer
ALLOWED = re.compile(r"example|sample|placeholder|changeme|your[_-]|xxxx|0123456789|abcdefgh", re.IGNORECASE)
#: Harmless parts of a token that stand alone: UUIDs, and placeholders between separators.
APART = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|your[_-]"
                   r"|(?:example|sample|placeholder|changeme|x{4,}|0123456789|abcdefgh)(?![A-Za-z0-9]))", re.IGNORECASE)
DIGIT = re.compile(r"[0-9]")
CAPITAL = re.compile(r"[A-Z]")
RUN, SIGNED_RUN = re.compile(r"[A-Za-z0-9]*"), re.compile(r"[A-Za-z0-9+/]*=*")

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def _case_changes(part: str) -> int:
    return sum(a.isupper() != b.isupper() for a, b in zip(part, part[1:]))


def random_spans(token: str) -> list[tuple[int, int]]:
    """Parts of a token in which every window has the entropy of a random string.

    A window is "hex" if it has only hexadecimal digits, with both letters and
    decimals, "mixed" if it has upper case, lower case and decimals, and "lower"
    or "upper" if it has only letters of that case and decimals, and "letters" if
    it has many letters of either case, well mixed, and nothing else; any other window is
    text.  Overlapping windows are joined.
    """
    def traits(c: str) -> tuple[int, int, int, int, int]:
        return (c.isdigit(), c.islower(), c.isupper(), c not in "0123456789abcdefABCDEF", not c.isalnum())

    counts: dict[str, int] = {}
    held = [0, 0, 0, 0, 0]
    total, found = 0.0, []
    for end, c in enumerate(token, 1):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        held = [h + t for h, t in zip(held, traits(c))]
        if end > WINDOW:
            old = token[end - 1 - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _TERMS[n - 1] - _TERMS[n]
            held = [h - t for h, t in zip(held, traits(old))]
        if end < WINDOW:
            continue
        digits, lower, upper, other, signs = held
        kind = None
        if digits and lower + upper:
            if not other:
                kind = "hex"
            elif lower and upper:
                kind = "mixed"
            elif not signs:
                kind = "lower" if lower else "upper"
        elif not signs and min(lower, upper, _case_changes(token[end - WINDOW:end])) >= CASE:
            kind = "letters"
        if kind and math.log2(WINDOW) - total / WINDOW >= LIMITS[kind]:
            start = end - WINDOW
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def whole_run(text: str, start: int, end: int, first: int, last: int) -> tuple[int, int]:
    """A span within ``first`` and ``last``, grown over the letters and digits beside it.

    A span with ``+`` or ``/`` also grows over these signs.
    """
    run = SIGNED_RUN if "+" in text[start:end] or "/" in text[start:end] else RUN
    before = run.match(text[first:start][::-1]).end()
    return start - before, run.match(text, end, last).end()


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret in a text, by start and then kind; null has none.

    Positions count code points and the end is exclusive.  Entropy spans that a
    known form already touches, and those on the allow list, are left out.  An
    allowed part that stands alone in a token does not hide the rest of it.
    """
    if not text:
        return []
    known = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        known += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    known += [(*m.span(), "hex") for m in HEX.finditer(text)]
    added = []
    for m in TOKEN.finditer(text):
        if not DIGIT.search(m.group()) and len(CAPITAL.findall(m.group())) < CASE:  # no window can be random
            continue
        at = m.start()
        for stop, after in [p.span() for p in APART.finditer(text, *m.span())] + [(m.end(), m.end())]:
            for start, end in random_spans(text[at:stop]):
                span = (*whole_run(text, at + start, at + end, at, stop), "entropy")
                if span not in added[-1:] and not ALLOWED.search(text, *span[:2]) and not any(
                        a < span[1] and span[0] < b for a, b, _ in known):
                    added.append(span)
            at = after
    return sorted(known + added, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column) -> Column:
    """Secrets of each text as an array of ``kind, start, end``; empty for a null text."""
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t)] for t in texts])

    return F.pandas_udf(spans, "array<struct<kind: string, start: int, end: int>>")(text)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with each secret replaced by ``mark``; overlapping secrets become one mark."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """Column form of ``redact``."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: redact(t, mark)), "string")(text)
