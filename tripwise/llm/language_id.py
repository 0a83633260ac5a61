"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
GAP = " " * (max(SIZES) - 1)
UNKNOWN = "und"
EVIDENCE = 100  # n-grams that a score counts at most
PARTS = 1 << 40  # steps in which the share of sampled rows is set
CHUNK = 1 << 20  # characters scored at once
FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str, count: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each size that begin in the first ``count`` characters of a text, and where they begin.

    Everything but letters counts as a space.  Grams of spaces alone are left out.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    hashed = np.zeros(len(codes), np.uint32)
    some = np.zeros(len(codes), bool)
    for i in range(min(len(SIZES), len(codes))):
        hashed = hashed[:len(codes) - i] * FACTORS[0] + codes[i:] * FACTORS[1] + FACTORS[2]
        some = some[:len(codes) - i] | letter[i:]
        at = np.flatnonzero(some[:count])
        yield (hashed[at] >> np.uint32(16)).astype(np.int64), at


def batches(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All grams of some texts, a bounded number at a time, with the text that each belongs to, in order.

    Texts are joined by spaces that no gram crosses, so each one's words begin
    and end with a space.  Long texts are cut, and grams across a cut are kept.
    """
    texts = [(text or "").lower() + GAP for text in texts]  # some characters have longer lower cases
    ends = np.cumsum([len(text) for text in texts])
    whole = GAP + "".join(texts)
    for at in range(0, len(whole), CHUNK):
        for found, starts in grams(whole[at:at + CHUNK + len(GAP)], CHUNK):
            # The gap before a text belongs to it.
            yield found, np.searchsorted(ends, starts + at, side="right")


@dataclass(frozen=True)
class Model:
    """Languages, their log priors, and log probabilities by language and bucket."""

    langs: tuple[str, ...]
    prior: np.ndarray
    weights: np.ndarray


def fit(docs: DataFrame, max_rows: int = 20_000, smoothing: float = 0.5) -> Model:
    """Learn from ``docs(doc_id, text, lang)``.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of
    doc_id.  Rows without a text or language teach nothing.  What reaches the
    driver is one count for each language and bucket.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, max_rows / max(1, labelled.count()))
    taken = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) < math.ceil(share * PARTS))

    def count(tables):
        sums, rows = {}, {}
        for batch in tables:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in sums:
                    sums[lang], rows[lang] = np.zeros(BUCKETS, np.int64), 0
                rows[lang] += 1
                for found, _ in batches([text]):
                    sums[lang] += np.bincount(found, minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(total[used], rows[lang])})

    sums = (taken.select("lang", "text").mapInPandas(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = tuple(sorted(sums["lang"].unique()))
    counts = np.zeros((len(langs), BUCKETS))
    prior = np.zeros(len(langs))
    for i, lang in enumerate(langs):
        own = sums[sums["lang"] == lang]
        prior[i] = own["n"][own["bucket"] == -1].sum()
        own = own[own["bucket"] >= 0]
        counts[i, own["bucket"]] = own["n"]
    counts += smoothing
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return Model(langs, np.log(prior / max(1.0, prior.sum())), weights)


def classify(model: Model, texts: Sequence[str | None]) -> list[tuple[str, float]]:
    """Most likely language of each whole text, and a score from 0 to 1.

    All n-grams of a text decide on its language.  The score is the language's
    probability if the text had only ``EVIDENCE`` n-grams like its own, so that it
    also falls for long texts of mixed language.  A text that is null or has no
    letter, and any text under a model that has learned nothing, is ``und`` with
    score 0.  Ties go to the first language by name.
    """
    totals, sizes = np.zeros((len(texts), len(model.langs))), np.zeros(len(texts), np.int64)
    for found, owner in batches(texts):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(first) and len(model.langs):
            # A sparse product: each text's counts times the weights of the buckets it has.
            totals[owner[first]] += np.add.reduceat(model.weights[:, found], first, axis=1, dtype=np.float64).T
        sizes += np.bincount(owner, minlength=len(texts))[:len(texts)]
    out = []
    for total, n in zip(totals + model.prior, sizes):
        if not n or not model.langs:
            out.append((UNKNOWN, 0.0))
            continue
        best = int(total.argmax())
        out.append((model.langs[best], float(1 / np.exp((total - total[best]) * min(1.0, EVIDENCE / n)).sum())))
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``detected``: the language and score of each row's ``text``.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets floats

    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(classify(shared.value, texts.tolist()), columns=["lang", "score"])

    return docs.withColumn("detected", detect("text"))
