"""Token ids as compressed files: a static range asymmetric numeral system.

One frequency table serves all files.  Tokens are written in blocks that can
be decoded alone and in parallel.  Within a block, ``LANES`` coder states take
turns, so that one vector operation codes one token of every lane.  A block
has checkpoints, from which decoding can start in its middle, and a checksum.

The store is a folder: ``blocks`` has a row for each block, in files sorted by
position, and ``table`` has the frequency of each id.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.pretokens import LETTERS, NUMBERS, SPACES, Memo, is_latin, piece_encoder
from tripwise.session import stored

LANES = 1024
PRECISION = 20  # bits of the frequency total
LOW = np.uint64(1 << 31)  # smallest coder state; states stay below 2**63
BLOCK = 1 << 20  # tokens
CHECKPOINT = 1 << 18  # tokens between checkpoints, a multiple of LANES
END = 1


def scale(counts: np.ndarray, precision: int = PRECISION) -> np.ndarray:
    """Frequencies that sum to ``2 ** precision``, at least 1 for each id that occurs."""
    total, goal = int(counts.sum()), 1 << precision
    if not total:
        return counts.astype(np.int64)
    if np.count_nonzero(counts) > goal:
        raise ValueError("more different ids than the precision can hold")
    freq = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * goal / total).astype(np.int64), 0)
    order = np.argsort(-freq, kind="stable")
    rest = goal - int(freq.sum())
    if rest > 0:
        freq[order[0]] += rest
    for i in order:  # too much was given to rare ids: take it from the frequent ones
        if rest >= 0:
            break
        take = min(-rest, int(freq[i]) // 2)
        freq[i] -= take
        rest += take
    return freq


class Coder:
    """Encoder and decoder for one frequency table."""

    def __init__(self, freq: np.ndarray, precision: int = PRECISION):
        self.bits = np.uint64(precision)
        self.freq = freq.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Words and checkpoints of a block.

        Coding runs from the last token to the first, so that decoding runs
        forward.  A checkpoint is the number of words still to read and the
        state of every lane; the first one is the start of the block.
        """
        steps = -(-len(ids) // LANES)
        words, marks, written = [], [], 0
        state = np.full(LANES, LOW, np.uint64)
        for step in range(steps - 1, -1, -1):
            row = ids[step * LANES:(step + 1) * LANES]
            freq, own = self.freq[row], state[:len(row)]
            full = own >= (freq << (np.uint64(63) - self.bits))
            if full.any():
                out = own[full]
                words.append((out & np.uint64(0xFFFFFFFF)).astype("<u4")[::-1])
                written += len(out)
                own[full] = out >> np.uint64(32)
            high = own // freq
            state[:len(row)] = (high << self.bits) + (own - high * freq) + self.start[row]
            if step * LANES % CHECKPOINT == 0:
                marks.append(np.concatenate([[np.uint64(written)], state]))
        packed = np.concatenate(words)[::-1] if words else np.zeros(0, "<u4")
        return packed.tobytes(), np.array(marks[::-1], "<u8").tobytes()

    def decode(self, words: bytes, marks: bytes, count: int, checkpoint: int = 0) -> np.ndarray:
        """The ids of a block of ``count`` tokens, from a checkpoint on."""
        packed = np.frombuffer(words, "<u4").astype(np.uint64)
        mark = np.frombuffer(marks, "<u8").reshape(-1, LANES + 1)[checkpoint]
        at, state = len(packed) - int(mark[0]), mark[1:].copy()
        first = checkpoint * CHECKPOINT
        out = np.empty(count - first, np.uint32)
        mask = np.uint64((1 << int(self.bits)) - 1)
        for begin in range(0, len(out), LANES):
            own = state[:min(LANES, len(out) - begin)]
            slot = own & mask
            row = self.symbol[slot]
            out[begin:begin + len(own)] = row
            own[:] = self.freq[row] * (own >> self.bits) + slot - self.start[row]
            short = np.flatnonzero(own < LOW)
            if len(short):
                own[short] = own[short] << np.uint64(32) | packed[at:at + len(short)]
                at += len(short)
        return out


#: How the tokenizer splits a lower-case word, over the first 256 characters.
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")


@lru_cache(maxsize=4)
def _word_encoder(path: str, width: int) -> Callable[[str], bytes]:
    """Gives the ids of a word.  A Latin word is put together from its pieces, which are far fewer than the words."""
    tokenizer = Tokenizer.from_file(path)
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
    pieces = Memo(piece_encoder(tokenizer, f"<u{width}"))

    def encode(word: str) -> bytes:
        if is_latin(word) and not special.search(word):
            if word.isascii() and word.isalpha():
                return pieces[word.lower()]
            return b"".join(map(pieces.__getitem__, PIECES.findall(word.lower())))
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, f"<u{width}").tobytes()

    return encode


def encode_words(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    """What ``encode`` makes of each text's words, joined.  Each different word is encoded once for all texts."""
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    different = words.flatten().dictionary_encode()
    found = pa.array(map(encode, different.dictionary.to_pylist()), pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, found.take(different.indices)), b"")


def tokenize(docs: DataFrame, tokenizer: str, end: int = END, width: int = 2) -> DataFrame:
    """``(doc_id, ids)`` of ``docs(doc_id, text)``; ids are integers of ``width`` bytes with ``end`` behind them.

    The tokenizer must be byte-level with word ends: it lower-cases, splits like
    ``PIECES``, drops white space and never joins text across it.  A null text
    counts as empty.
    """
    mark = np.array([end], f"<u{width}").tobytes()

    def ids(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(encode_words(texts, _word_encoder(tokenizer, width)), mark, b"")

    return docs.select("doc_id", F.arrow_udf(ids, "binary")("text").alias("ids"))


def write_tokens(tokens: DataFrame, path: str, width: int = 2) -> None:
    """Write ``tokens(doc_id, ids)``, as ``tokenize`` gives them, to a new store in the order of doc_id."""
    spark = tokens.sparkSession
    tokens = stored(tokens, compression="zstd")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch["ids"]), f"<u{width}"), minlength=len(total))
            own[:len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = tokens.select("ids").mapInPandas(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # a row for each entry of the vocabulary at most
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    total[counts["id"]] = counts["n"]
    freq = scale(total)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(freq)), "freq": freq}),
                          "id bigint, freq bigint").coalesce(1).write.parquet(f"{path}/table")
    table = spark.sparkContext.broadcast(freq)

    def blocks(batches):
        coder = Coder(table.value)
        number, first, docs, parts, size = 0, 0, [], [], 0

        def block():
            ids = np.frombuffer(b"".join(parts), f"<u{width}")
            words, marks = coder.encode(ids)
            return pd.DataFrame({
                "block": [number], "first": [first], "n_tokens": [len(ids)], "doc_ids": [[d for d, _ in docs]],
                "lengths": [[n for _, n in docs]], "words": [words], "checkpoints": [marks],
                "checksum": [zlib.crc32(words)]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                docs.append((doc_id, len(ids) // width))
                parts.append(ids)
                size += len(ids) // width
                if size >= BLOCK:
                    yield block()
                    number, first, docs, parts, size = number + 1, first + size, [], [], 0
        if docs:
            yield block()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, "block int, first bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
                          "words binary, checkpoints binary, checksum bigint")
     .withColumn("part", F.spark_partition_id())
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of a store; ``start`` counts the ids of all documents before.

    The ids are 32-bit integers.  A block whose checksum differs raises an error.
    """
    table = spark.read.parquet(f"{path}/table").toPandas().sort_values("id")
    freq = spark.sparkContext.broadcast(table["freq"].to_numpy(np.int64))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0] + [r["n"] for r in sizes]).tolist()))

    def decode(batches):
        coder = Coder(freq.value)
        for batch in batches:
            for b in batch.itertuples():
                if zlib.crc32(b.words) != b.checksum:
                    raise ValueError(f"block {b.block} of part {b.part} is damaged")
                ids = coder.decode(b.words, b.checkpoints, b.n_tokens).astype("<u4").tobytes()
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                yield pd.DataFrame({"doc_id": b.doc_ids, "start": starts + (before[b.part] + b.first),
                                    "ids": [ids[4 * s:4 * e] for s, e in zip(starts, ends)]})

    return blocks.mapInPandas(decode, "doc_id bigint, start bigint, ids binary")
