"""Draw the documents of a corpus that look most like a target, by importance resampling.

The features of a text are its words or runs of words, hashed into a fixed
number of buckets.  A bucket's gain is the logarithm of how much more frequent it
is in the target than in the corpus, and a document's weight is the mean gain of
its features.  Random noise from the Gumbel distribution, added to the weights,
makes the highest scores a weighted sample without replacement.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tripwise.llm.pretokens import Memo
from tripwise.operators.splits import dense_index
from tripwise.session import stored

#: A word: digits, lower-case letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_features(text: Column, length: int = 1, buckets: int = 10_000) -> Column:
    """``(n_words, buckets)``: number of words, and the bucket of each run of 1 to ``length`` consecutive words.

    A-Z become lower case first.  A null text has no words.  A run is joined by
    single spaces, and its bucket is the CRC-32 of its UTF-8 bytes modulo
    ``buckets``; repeated runs repeat their bucket.
    """
    def features(texts: pd.Series) -> pd.DataFrame:
        split = Split(Regex(WORD), "removed", invert=True)
        bucket = Memo(lambda run: crc32(run.encode()) % buckets)
        counts, found = [], []
        for text in texts:
            # Bytes, unlike strings, have lower case for A-Z only.
            words = split.pre_tokenize_str((text or "").encode().lower().decode())
            counts.append(len(words))
            if length > 1:  # with single spaces between words, a run is what lies between two offsets
                text = " ".join(word for word, _ in words)
                words = split.pre_tokenize_str(text)
            own = [bucket[word] for word, _ in words]
            for more in range(1, length):
                own += [bucket[text[start:end]] for (_, (start, _)), (_, (_, end)) in zip(words, words[more:])]
            found.append(np.array(own, np.int32))
        return pd.DataFrame({"n_words": counts, "buckets": found})

    return F.pandas_udf(features, "n_words bigint, buckets array<int>")(text)


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket."""
    counts = np.zeros(buckets, np.int64)
    for r in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[r["bucket"]] = r["count"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down.

    Every bucket counts one feature more than it has.
    """
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, length: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for each row of ``docs(doc_id, text)``.

    ``percent`` % of the documents with at least ``least_words`` words are drawn;
    they have a rank, from 1 on, by highest score and smallest doc_id.  All other
    ranks are null.  ``target(text)`` holds texts of the kind wanted.  Weights
    and scores are in thousandths.

    A document without words has the weight 0.  The noise depends on seed and
    doc_id alone, so every run draws the same documents; a null doc_id counts as
    empty there and is ranked before others.  Repeated rows are ranked one by one.
    """
    def features(table: DataFrame, *own: str) -> DataFrame:
        return table.select(*own, word_features(F.col("text"), length, buckets).alias("f")).select(*own, "f.*")

    docs = stored(features(docs, "doc_id"))
    # The gains, one number for each bucket, go to every task.
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(_histogram(docs, buckets), _histogram(features(target), buckets)))

    def mean_gain(found: pd.Series) -> pd.Series:
        return pd.Series([int(gains.value[own].sum()) // len(own) if len(own) else 0 for own in found])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = docs.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"),
                         F.pandas_udf(mean_gain, "bigint")("buckets").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + noise).withColumn("short", F.col("n_words") < least_words)
    places = dense_index(scored, ["short", F.desc("score"), "doc_id"], out="place")
    chosen = docs.where(F.col("n_words") >= least_words).count() * percent // 100
    return places.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < chosen, F.col("place") + 1).alias("rank"))
