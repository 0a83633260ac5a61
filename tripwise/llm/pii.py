"""Personal data in text, found with column expressions only.

Regular expressions propose spans, checks on the value confirm them (part
sizes, digit counts, the Luhn sum, the mod-97 remainder), and words just before
a span adjust its score.  The patterns are written so that one pass over a text
of any length takes linear time: each can start only where a run of its
characters starts, and no repetition gives characters back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40  # characters before a span in which its words count
BLOCK = 512
EMPTY = "CAST(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    def total(digits: Column) -> Column:
        def add(so_far: Column, i: Column) -> Column:
            digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return so_far + digit - F.when(digit > 9, 9).otherwise(0)

        return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)

    return _once(_digits(value), total) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number leaves the remainder 1 of ISO 7064 (letters count from A = 10)."""
    def remainder(text: Column) -> Column:
        def add(so_far: Column, i: Column) -> Column:
            c = F.ascii(F.substring(text, i, F.lit(1)))
            return F.when(c < 58, so_far * 10 + c - 48).otherwise(so_far * 100 + c - 55) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)

    plain = F.replace(value, F.lit(" "), F.lit(""))
    return _once(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), remainder) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes, confirms and supports it.

    ``hint`` is a string that every text with such a span contains.  A span
    counts if its score, plus 0.4 behind one of the ``words``, reaches 0.5.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    words: str
    hint: str | None = None


_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

BASE = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
         lambda v: F.lit(True), 0.6, "mail|contact|write|address", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.5, "ip|host|server|client|address"),
    # Only whole runs of digits with single separators, of the right length.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
         luhn, 0.6, "card|visa|credit|debit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(8, 15), 0.5, "phone|call|tel|mobile|fax|contact", "+"),
)
#: Account numbers are confirmed by their checksum, national phone numbers only by the words before them.
MORE = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3}+)?(?![A-Za-z0-9])",
         mod97, 0.6, "iban|account|bank|transfer"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])",
         lambda v: F.lit(True), 0.2, "phone|call|tel|mobile|fax"),
)


def _running_sum(sizes: Column) -> Column:
    """Sums of an array's elements up to each one, in blocks, so that long arrays stay cheap."""
    def sums(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.struct(first.alias("at"), F.expr("CAST(array() AS array<int>)").alias("out")),
                           lambda s, n: F.struct((s.at + n).alias("at"), F.concat(s.out, F.array(s.at + n)).alias("out")),
                           lambda s: s.out)

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
        return _once(sums(totals, F.lit(0)), lambda ends: F.flatten(F.transform(
            blocks, lambda b, i: sums(b, F.when(i == 0, 0).otherwise(F.element_at(ends, F.greatest(i, F.lit(1))))))))

    return _once(sizes, lambda s: _once(
        F.transform(F.sequence(F.lit(1), F.size(s), F.lit(BLOCK)), lambda i: F.slice(s, i, F.lit(BLOCK))), joined))


def _spans(text: Column, kind: Kind) -> Column:
    def located(values: Column, gaps: Column) -> Column:
        sizes = F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.length(v))

        def build(ends: Column) -> Column:
            rows = F.transform(values, lambda v, i: F.struct(
                F.lit(kind.name).alias("kind"), (F.get(ends, i) - F.length(v)).alias("start"),
                F.get(ends, i).alias("end"),
                (F.lit(kind.score) + F.when(F.right(F.get(gaps, i), F.lit(CONTEXT)).rlike(
                    rf"(?i)\b(?:{kind.words})"), 0.4).otherwise(0.0)).alias("score"),
                v.alias("value")))
            kept = F.filter(rows, lambda r: (r.score >= 0.5) & kind.check(r.value))
            return F.transform(kept, lambda r: F.struct(r.kind.alias("kind"), r.start.alias("start"),
                                                        r.end.alias("end"), r.score.alias("score")))

        return _once(_running_sum(sizes), build)

    pattern = F.lit(kind.pattern)
    found = _once(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: _once(
        F.split(text, kind.pattern, -1), lambda gaps: located(values, gaps)))
    some = text.rlike(kind.pattern)
    if kind.hint:
        some = text.contains(kind.hint) & some
    return F.when(some, found).otherwise(F.expr(EMPTY))


def personal_data(text: Column, kinds: tuple[Kind, ...] = BASE + MORE) -> Column:
    """Spans of personal data as an array of ``kind, start, end, score``, by kind and then start.

    Positions count characters and the end is exclusive.  Spans of different
    kinds may overlap.  A null or empty text has none.
    """
    return F.concat(*(_spans(text, kind) for kind in kinds))
