"""Best-fit decreasing packing of tokenized documents into fixed-length sequences.

Pieces are placed longest first, each into the fullest sequence that still has
room for it.  Lengths are whole numbers up to the capacity, so sequences with
equal room are interchangeable: a segment tree over the possible remaining
capacities finds the tightest room in logarithmic time, and pieces of equal
length are placed many at a time.  The plan of the whole corpus therefore
needs only the number of pieces of each length, and its size is bounded by the
square of the capacity, however many documents there are.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.pretokens import Memo, piece_encoder, split_words
from tripwise.session import stored

CAPACITY = 1024
END = 2


class RoomTree:
    """Number of open sequences by remaining capacity, searched for the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.some = bytearray(2 * self.size)

    def mark(self, room: int, open_: bool) -> None:
        at = room + self.size
        self.some[at] = open_
        while at > 1:
            at //= 2
            self.some[at] = self.some[2 * at] or self.some[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length`` that some sequence has."""
        at = length + self.size
        if self.some[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.some[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at + (not self.some[2 * at])
                return at - self.size
            at //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length, best fit, longest first.

    Pieces are numbered by falling length.  Each row fills sequences from
    ``sequence`` on with the pieces from ``first`` on, ``each`` in every
    sequence, behind ``offset``, up to the ``first`` of the next row.
    """
    tree, rooms = RoomTree(capacity), defaultdict(list)
    rows, piece, used = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.tightest(length)
            start, n = (used, left) if room is None else rooms[room].pop()
            old = capacity if room is None else room
            # What is left of the tightest room is the tightest again while a piece still fits.
            each = min(left, old // length)
            take = min(n, left // each)
            if room is None:
                used += take
            elif take < n:
                rooms[room].append((start + take, n - take))
            elif not rooms[room]:
                tree.mark(room, False)
            rows.append((piece, start, each, length, capacity - old))
            piece, left = piece + take * each, left - take * each
            if old > each * length:
                rooms[old - each * length].append((start, take))
                tree.mark(old - each * length, True)
    return pd.DataFrame(rows, columns=["first", "sequence", "each", "length", "offset"], dtype=np.int64)


def follow_plan(plan: pd.DataFrame, piece: np.ndarray) -> pd.DataFrame:
    """``sequence_id`` and ``offset`` of pieces, given by their number in the plan."""
    at = np.searchsorted(plan["first"].to_numpy(), piece, side="right") - 1
    first, sequence, each, length, offset = plan.to_numpy()[at].T
    return pd.DataFrame({"sequence_id": sequence + (piece - first) // each,
                         "offset": offset + (piece - first) % each * length})


@lru_cache(maxsize=4)
def _token_bytes(path: str) -> tuple[Memo, dict[str, bytes], re.Pattern | None]:
    """Ids of each word and each special token as 32-bit integers, and a pattern of the latter."""
    tokenizer = Tokenizer.from_file(path)
    special = {t.content: np.array([i], "<u4").tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    return Memo(piece_encoder(tokenizer, "<u4")), special, names


def token_bytes(text: str | None, path: str) -> bytes:
    """Ids that the byte-level BPE tokenizer at ``path`` gives a text, as 32-bit integers."""
    memo, special, names = _token_bytes(path)
    parts = names.split(text or "") if names else [text or ""]
    return b"".join(special[p] if p in special else b"".join(map(memo.__getitem__, split_words(p))) for p in parts)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of ``docs(doc_id, text)``.

    Each document is its ids and the id ``end``.  Only documents over
    ``capacity`` are cut; of their pieces, the first takes what the full ones leave.
    """
    mark = np.array([end], "<u4").tobytes()

    def pieces(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_bytes(text, tokenizer) + mark
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Lengths must lie between 1 and ``capacity``.  Equal pieces are taken in the
    order of doc_id and piece, so the result does not depend on partitions.
    Other columns stay, but for older ones of the two names added.  An empty
    table gives an empty table.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    spark = pieces.sparkSession
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))  # at most capacity squared rows

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = stored(pieces.repartitionByRange(parts, F.desc("length"), "doc_id", "piece")
                     .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
                     .select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("place")))
    # The high bits of the place number the partition, the low 33 bits the row within it.
    held = sorted(ordered.groupBy(F.shiftright("place", 33).alias("part")).count().collect())
    before = dict(zip([r["part"] for r in held], np.cumsum([0] + [r["count"] for r in held]).tolist()))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(place: pd.Series) -> pd.DataFrame:
        part, row = np.divmod(place.to_numpy(np.int64), 1 << 33)
        row += pd.Series(part).map(before).to_numpy(np.int64)
        return follow_plan(plan.value, row)

    return ordered.withColumn("at", placed("place")).select("own.*", "at.sequence_id", "at.offset")
