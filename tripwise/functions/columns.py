"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three survey scores averaged into one rating.
score_columns = ("DGSTFN", "REVISIT_INTENTION", "RCMDTN_INTENTION")

# Java regex: the first run of non-white-space characters.  (?U) makes \S
# Unicode aware, so the ideographic space U+3000 and the no-break space
# U+00A0 also separate words.
_FIRST_WORD = r"(?U)\S+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def n_scores(*cols: str | Column) -> Column:
    """Number of non-null values among the given columns."""
    cols = cols or score_columns
    total = F.lit(0)
    for c in cols:
        total = total + F.when(_col(c).isNotNull(), 1).otherwise(0)
    return total.cast("int")


def composite_rating(*cols: str | Column) -> Column:
    """Mean of the non-null scores; null when every score is null.

    Nulls are skipped rather than counted as zero, and out-of-scale values
    are averaged as given.
    """
    cols = cols or score_columns
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return F.try_divide(total, n_scores(*cols).cast("double"))


def traveler_id(trip_id: str | Column) -> Column:
    """Second ``_``-separated token of a trip id; null without a ``_``.

    ``'e_e000123_2'`` gives ``'e000123'`` and ``'a_'`` the empty string.
    Nothing is trimmed.
    """
    return F.get(F.split(_col(trip_id), "_", -1), 1)


def province(address: str | Column) -> Column:
    """First white-space separated word of an address (null when blank)."""
    return F.regexp_substr(_col(address), F.lit(_FIRST_WORD))


def user_or_default(user: str | Column, default: str) -> Column:
    """A null or empty user id becomes ``default``; nothing is trimmed."""
    c = _col(user)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def clip_rating(estimate: str | Column, low: str | Column | float = 1.0,
                high: str | Column | float = 5.0) -> Column:
    """Clamp an estimate to the rating scale.

    ``greatest``/``least`` would turn a null estimate into the upper bound,
    so a null stays null explicitly.
    """
    e = _col(estimate)
    lo = _col(low) if isinstance(low, (str, Column)) else F.lit(float(low))
    hi = _col(high) if isinstance(high, (str, Column)) else F.lit(float(high))
    return F.when(e.isNull() | F.isnan(e), F.lit(None).cast("double")) \
        .otherwise(F.greatest(lo, F.least(hi, e)))


def dot(p: str | Column, q: str | Column) -> Column:
    """Dot product of two numeric arrays, in double precision.

    A null array contributes 0, which is how an unknown user or place is
    scored.
    """
    prod = F.zip_with(_col(p), _col(q),
                      lambda a, b: a.cast("double") * b.cast("double"))
    summed = F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.coalesce(summed, F.lit(0.0))


def hash_bucket(prefix: str, key: str | Column) -> Column:
    """First 8 hex digits of ``md5(prefix || key)`` as an unsigned integer.

    Deterministic and independent of partitioning, so splits and folds are
    reproducible on any cluster size.
    """
    text = F.concat(F.lit(prefix), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def round6(c: str | Column) -> Column:
    """Round to 6 decimals; used before comparing or ordering doubles."""
    return F.round(_col(c), 6)
