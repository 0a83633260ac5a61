"""SimHash near-duplicate detection with Golay-code keys.

A document's 64-bit fingerprint takes the majority of each bit over the
XXH64 hashes of its word shingles.  Fingerprints that differ in at most two
bits are linked, and links are followed to whole groups.

Candidates are found without comparing all pairs.  The fingerprint is cut
into three segments.  Two differing bits leave one segment without an error
and put at most one error into the segment after it (in the cyclic order 1,
2, 3), so a key made of one exact segment and a code index of the next one
finds every link.  The index comes from the perfect (23, 12) Golay code: each
fingerprint is stored under its nearest codeword and looked up under all
codewords within distance four, which always include the nearest codeword of
any word one bit away.
"""

from __future__ import annotations

from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.components import connected_components
from tripwise.session import stored

GENERATOR = 0b110001110101  # generator polynomial of the (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
BYTE_SUMS = np.uint64(0x0101010101010101)
MAX_BITS = 2
CROWD = 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text; 0 for a text without words.

    Letters A-Z are lower-cased and words are runs of anything but ASCII white
    space.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, count)
    # Eight bits are counted at once, one in each byte, over at most 255 rows.
    starts = np.arange(0, count, 255)
    totals = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & BYTE_SUMS, starts)
        totals[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * totals > count).ravel(), bitorder="little").view(np.uint64)[0])


@cache
def _error_patterns() -> np.ndarray:
    """The error of at most three bits that belongs to each of the 2,048 syndromes."""
    single = [1 << i for i in range(23)]
    patterns = np.array([0] + single + [a | b for a in single for b in single if a < b]
                        + [a | b | c for a in single for b in single for c in single if a < b < c])
    leaders = np.zeros(2048, np.int64)
    leaders[_syndromes(patterns)] = patterns
    return leaders


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def code_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4,095) of the codeword nearest to each 23-bit word."""
    return (words ^ _error_patterns()[_syndromes(words)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each fingerprint is stored (n x 3) and looked up (n x 72, with repeats)."""
    bits = prints.astype(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64)
             for at, size in SEGMENTS]
    flips = np.array([0] + [1 << i for i in range(23)])
    home, near = [], []
    for i in range(3):
        exact = (i << 34 | parts[i] << 12)[:, None]
        nearby = exact | code_index(parts[(i + 1) % 3][:, None] ^ flips)
        home.append(nearby[:, :1])
        near.append(nearby)
    return np.hstack(home), np.hstack(near)


def _keys(prints: pd.Series) -> pd.Series:
    home, near = golay_keys(prints.to_numpy(np.int64))
    return pd.Series([[{"key": k, "home": k in own} for k in set(keys)]
                      for own, keys in zip(home.tolist(), near.tolist())])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that join all ``prints(node, fingerprint)`` at most ``max_bits`` apart.

    Fingerprints must be distinct and ``max_bits`` at most two.  Pairs that
    share a key are joined and verified.  Where more than ``crowd``
    fingerprints share a key, their pairs are not listed: each is sent to the
    65 values within one bit of it, and fingerprints that meet at one value
    are linked to the smallest of them.  Two values meet that way exactly if
    they differ in at most two bits, so no link is lost and the number of rows
    stays in proportion to the fingerprints.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in at most two bits")
    listed = F.pandas_udf(_keys, "array<struct<key: bigint, home: boolean>>")
    keys = prints.select("node", "fingerprint", F.explode(listed("fingerprint")).alias("k")).select(
        "node", "fingerprint", "k.key", "k.home")
    shared = keys.groupBy("key").agg(F.count("*").alias("members"), F.max("home").alias("stored"))
    shared = stored(keys.join(shared.where("members > 1 AND stored"), "key"))
    few = shared.where(F.col("members") <= crowd)
    left = few.where("home").select("key", F.col("node").alias("a"), F.col("fingerprint").alias("x"))
    right = few.select("key", F.col("node").alias("b"), F.col("fingerprint").alias("y"))
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    pairs = left.join(right, "key").where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b")

    crowded = shared.where(F.col("members") > crowd).select("node", "fingerprint").distinct()
    if max_bits == 2:
        around = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    elif max_bits == 1:  # the value with one bit cleared, named by that bit
        around = F.expr("transform(sequence(0, 63), i -> xxhash64(i, fingerprint & ~shiftleft(1L, i)))")
    else:
        around = F.array("fingerprint")
    spots = crowded.select("node", F.explode(around).alias("spot"))
    centre = spots.groupBy("spot").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = spots.join(centre, "spot").where("node <> b").select(F.col("node").alias("a"), "b")
    return pairs.unionByName(met).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the smallest
    doc_id reachable over links, the document's own included.  A null text
    counts as empty; all texts without words have fingerprint 0 and are linked
    like any others.  Repeated rows stay repeated.  Other columns are ignored.
    """
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    marked = stored(docs.select("doc_id", simhash("text").alias("fingerprint")))
    groups = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = connected_components(near_links(groups, max_bits))
    classes = (groups.join(found, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
