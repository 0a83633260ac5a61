"""Token counts, hard negatives and importance resampling on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm import hard_negatives, queries, resampling, token_counts

# Made up: white space, runs of one letter, several scripts and the name of a special token.
TEXTS = [None, "", " ", "a", "aaaaaaa" * 50, "it's  the\n\n end ", "naïve café — 日本語 😀", "x<|endoftext|><|endoftext|> y",
         "Zq" * 3000, "the cat sat " * 900, "1234567 89.5%", "\x00\t\x1f", "the cat sat " * 900]


def test_token_counts_equal_the_library(spark, monkeypatch):
    path = queries.vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = np.random.default_rng(4)
    texts = TEXTS + ["".join(rng.choice(list("aab 'lté\n1.<日"), 40)) for _ in range(500)]
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in found] == want
    assert docs.where("false").select(token_counts.token_count(F.col("text"), path)).count() == 0
    merges = token_counts.Merges(path)
    monkeypatch.setattr(token_counts, "CHARS", 100)  # long texts are cut between words
    monkeypatch.setattr(token_counts, "KNOWN", 10)
    assert merges.totals(pd.Series(texts)).tolist() == want


def test_document_token_counts(spark, data_root):
    rows = queries.document_token_counts(spark, f"{data_root}/odd").collect()
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for d in docs:
        n = len(tokenizer.encode(d["text"] or "", add_special_tokens=False).ids)
        want[d["doc_id"], len((d["text"] or "").encode()), n, n > 1024] += 1
    assert Counter(map(tuple, rows)) == want


def _brute_force(rows, anchors, k=5):
    """Hard negatives by comparing every anchor with every row."""
    rows = {i: (np.floor(np.float64(v) * 256).astype(int), label) for i, v, label in rows
            if i is not None and v and label is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for a in anchors:
        if a not in rows:
            continue
        vector, own = rows[a]
        scores = sorted((-int(v @ vector), i, label) for i, (v, label) in rows.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == own][:k]:
            fits = [s for s in scores if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def _vectors():
    rng = np.random.default_rng(8)
    middle = rng.standard_normal((8, 12)) / 3
    points = (middle[rng.integers(8, size=900)] + rng.standard_normal((900, 12)) / 20).round(4)
    points[100:140] = points[100]  # copies under several labels
    points[5] = 0
    rows = [(i, p.tolist(), 0 if i % 3 else i % 11) for i, p in enumerate(points)]
    odd = [None, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0]]
    return rows + [(1000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(1100, points[7].tolist(), None)]


@pytest.mark.parametrize("anchors, cells", [(2_048, 1 << 22), (7, 600)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchors, cells):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CELLS", cells)
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    rows = _vectors()
    table = spark.createDataFrame(rows + rows[200:210], "vec_id bigint, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(table.withColumn("rank", F.lit("x")), table.where("vec_id % 10 = 0")).collect()
    want = _brute_force([r for r in rows if not r[1] or len(r[1]) == 12], range(0, 1101, 10))
    assert len(found) == len(want) > 1_000 and set(map(tuple, found)) == want


def test_hard_negatives_of_odd_tables(spark, data_root):
    table = spark.createDataFrame(_vectors(), "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table.where("false"), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.where("false")).count() == 0
    vectors = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    changed = [(r["vec_id"], r["embedding"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"])
               for r in vectors if r["label"] is not None]
    found = queries.hard_negative_embeddings(spark, f"{data_root}/sf0.001").collect()
    assert set(map(tuple, found)) == _brute_force(changed, [r["vec_id"] for r in vectors if r["vec_id"] % 100 == 0])


def test_bounds_leave_out_vectors_of_far_clusters():
    rng = np.random.default_rng(2)
    middle = np.eye(6)[rng.integers(6, size=3_000)] * 1_000
    points = (middle + rng.integers(-9, 9, (3_000, 6))).astype(int)
    table = pd.DataFrame({"vec_id": range(3_000), "label": 0, "vector": list(points)})
    asked = hard_negatives.spanning_tree(table[:300].assign(block=0))
    asked = asked.assign(windows=[[990_000.0, np.inf]] * 300)
    computed = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            computed.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    plain = hard_negatives.matrix
    try:
        hard_negatives.matrix = lambda column: plain(column).view(Counted)
        assert len(list(hard_negatives.compare_block(asked, table, 5, True))) > 250
    finally:
        hard_negatives.matrix = plain
    assert sum(computed) < 0.3 * 300 * 3_000


def _expected(docs, target, length, percent=10, least=20, buckets=10_000):
    """Importance resampling of small tables, word by word."""
    def features(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i:i + n]) for n in range(1, length + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, own in found for b in own), Counter(b for text in target for b in features(text)[1])
    gain = defaultdict(int, {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets)
                                                           / ((s[b] + 1) * (t.total() + buckets)))) for b in s})
    rows = []
    for i, words, own in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain.__getitem__, own)) // len(own) if own else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((words, i, len(own), weight, score))
    long = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1]))
    drawn = {r[1]: n for n, r in enumerate(long[:percent * len(long) // 100], 1)}
    return {(*r[1:], drawn.get(r[1])) for r in rows}


@pytest.mark.parametrize("length", [1, 3])
def test_resampling_equals_a_plain_computation(spark, length):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(300)] + ["Café", "日本", "X9"]
    texts = [" , ".join(rng.choice(words[:100 + i], i % 60)) for i in range(200)] + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("score", F.lit(1))
    target = [" ".join(rng.choice(words[:50], 40)) for _ in range(5)] + [None]
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), length=length)
    assert set(map(tuple, rows.collect())) == _expected(enumerate(texts), target, length)
    empty = resampling.resample(docs.where("false"), docs.select("text").where("false"))
    assert empty.count() == 0 and [f.name for f in empty.schema] == ["doc_id", "n_features", "weight", "score", "rank"]


def test_resampled_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    target = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()]
    rows = queries.resampled_documents(spark, f"{data_root}/sf0.001").collect()
    assert set(map(tuple, rows)) == _expected(docs, target, 1) and any(r["rank"] for r in rows)
