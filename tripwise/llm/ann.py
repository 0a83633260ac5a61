"""Approximate nearest neighbours over balanced posting lists.

Every vector is stored in the list of its nearest centroid and, near a
boundary, in further lists.  A search walks a graph over the centroids, which
fits in memory, and reads the lists whose centroid is at most ``ratio`` times
as far as the nearest one.  The ratio is measured on a sample: the smallest one
that reaches the recall asked for.  Where these lists hold too few vectors,
further ones are read in order of distance.  Long lists are split into shards of
bounded size, and the searches that read a list into parts, so neither a frequent
vector nor a frequent query makes one large task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.vectors import matrix, usable
from tripwise.session import stored

SAMPLE = 20_000  # vectors that centroids and ratio are learned from
PARTS = 1 << 40  # steps in which the share of sampled rows is set
LISTS = 4_096  # centroids at most
COPIES = 4  # lists that hold one vector at most
CLOSURE = 1.15  # further lists are at most this much farther than the nearest
SHARD = 4_000  # vectors of a list that one task reads
ASKED = 20_000  # searches that read them there
LINKS = 16  # neighbours of a centroid in the graph


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass(frozen=True)
class Index:
    """Centroids, the graph that links each to its nearest others, and the search ratio."""

    centroids: np.ndarray
    graph: np.ndarray
    ratio: float = CLOSURE

    def search(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distance of each vector to the centroids within ``ratio``; infinite for all others.

        The walk expands the nearest centroid seen and not yet expanded, until
        that one lies beyond the ratio.
        """
        rows = np.arange(len(vectors))
        seen = np.full((len(vectors), len(self.centroids)), np.inf)
        seen[:, 0] = distances(vectors, self.centroids[:1])[:, 0]
        waiting = seen.copy()
        while len(rows):
            best = waiting[rows].argmin(axis=1)
            go = waiting[rows, best] <= ratio * seen[rows].min(axis=1)
            go &= np.isfinite(waiting[rows, best])
            rows, best = rows[go], best[go]
            waiting[rows, best] = np.inf
            near = self.graph[best]
            fresh = np.isinf(seen[rows[:, None], near])
            at, column = np.nonzero(fresh)
            row, centroid = rows[at], near[at, column]
            found = np.sqrt(((vectors[row] - self.centroids[centroid]) ** 2).sum(axis=1))
            seen[row, centroid] = waiting[row, centroid] = found
        return np.where(seen <= ratio * seen.min(axis=1, keepdims=True), seen, np.inf)

    def probes(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """Lists to read for each vector: those within the ratio, and the next ones until they hold ``least`` vectors.

        ``sizes`` counts each vector once, in the list of its nearest centroid.
        """
        out = []
        for vector, row in zip(vectors, np.isfinite(self.search(vectors, self.ratio))):
            if sizes[row].sum() < least:
                order = distances(vector[None], self.centroids)[0].argsort(kind="stable")
                order = np.concatenate([order[row[order]], order[~row[order]]])
                row[order[:np.searchsorted(sizes[order].cumsum(), least) + 1]] = True
            out.append(np.flatnonzero(row))
        return out

    def homes(self, vectors: np.ndarray) -> list[list[int]]:
        """Lists that hold each vector.

        A further list is left out if its centroid is nearer to a list already
        chosen than to the vector, since searches that read one read the other.
        """
        found = self.search(vectors, CLOSURE)
        between = distances(self.centroids, self.centroids)
        out = []
        for row in found:
            chosen: list[int] = []
            for c in np.argsort(row, kind="stable")[:4 * COPIES]:
                if not np.isfinite(row[c]) or len(chosen) == COPIES:
                    break
                if all(between[c, other] >= row[c] for other in chosen):
                    chosen.append(int(c))
            out.append(chosen)
        return out


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """K-means that adds to the distance of a centroid as its list outgrows the others."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    load = np.ones(lists)
    for _ in range(rounds):
        away = distances(sample, centroids)
        own = (away * (0.9 + 0.1 * load)).argmin(axis=1)
        count = np.bincount(own, minlength=lists)
        load = np.clip(count * lists / len(sample), 0.5, 4)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def fit(vectors: DataFrame, k: int = 10, recall: float = 0.98) -> Index | None:
    """Learn an index from at most ``SAMPLE`` rows of ``vectors(vec_id, embedding)``; None if there are none."""
    n = vectors.count()
    share = math.ceil(min(1.0, SAMPLE / max(1, n)) * PARTS)
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(PARTS)) < share).select("embedding")
    sample = rows.limit(2 * SAMPLE).toPandas()["embedding"]
    if not len(sample):
        sample = vectors.select("embedding").limit(1).toPandas()["embedding"]
    if not len(sample):
        return None
    points = np.unique(matrix(sample), axis=0)
    lists = min(LISTS, max(1, n // 400), max(1, len(points) // 5))
    centroids = balanced_centroids(points, lists)
    near = distances(centroids, centroids).argsort(axis=1)[:, 1:LINKS + 1]
    ring = (np.arange(lists)[:, None] + 1) % lists  # keeps the graph connected
    index = Index(centroids, np.hstack([near, ring]))

    queries = points[np.random.default_rng(13).permutation(len(points))[:200]]
    away = distances(queries, points)
    true = away.argsort(axis=1)[:, 1:k + 1]
    held = np.zeros((len(points), lists), bool)
    wanted = np.unique(true)
    for point, homes in zip(wanted, index.homes(points[wanted])):
        held[point, homes] = True
    to_lists = distances(queries, centroids)
    to_lists /= np.maximum(to_lists.min(axis=1, keepdims=True), 1e-12)
    # The ratio at which the first list that holds a neighbour is read.
    needed = np.where(held[true], to_lists[:, None, :], np.inf).min(axis=2).ravel()
    ratio = float(np.quantile(needed, recall, method="higher")) if len(needed) else CLOSURE
    return Index(centroids, index.graph, max(ratio, 1.0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``.  The score is the Euclidean
    distance, computed from the original vectors; ties go to the smaller
    vec_id.  A row is no neighbour of a query with its own vec_id.  Vectors
    that are null, zero or not finite, or of another length than the first
    sampled one, take no part.
    """
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    vectors = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    queries = queries.select("vec_id", "embedding").where(usable(F.col("embedding")))
    spark = vectors.sparkSession
    first = vectors.select(F.size("embedding").alias("n")).groupBy("n").count().orderBy(F.desc("count"), "n").first()
    if first is None:
        return spark.createDataFrame([], schema)
    vectors, queries = (t.where(F.size("embedding") == first["n"]) for t in (vectors, queries))
    index = spark.sparkContext.broadcast(fit(vectors, k, recall))  # at most LISTS centroids

    def homes(embeddings: pd.Series) -> pd.Series:
        return pd.Series(index.value.homes(matrix(embeddings)))

    def probes(embeddings: pd.Series) -> pd.Series:
        return pd.Series(index.value.probes(matrix(embeddings), sizes, k + 1))  # one may be the query itself

    postings = stored(vectors.select("vec_id", "embedding", F.posexplode(
        F.pandas_udf(homes, "array<int>")("embedding")).alias("place", "list")))
    sizes = np.zeros(len(index.value.centroids), np.int64)
    for r in postings.where("place = 0").groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    shards = postings.groupBy("list").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    held = postings.join(shards, "list").select(
        "list", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int").alias("shard"))
    asked = stored(queries.select("vec_id", "embedding", F.explode(
        F.pandas_udf(probes, "array<int>")("embedding")).alias("list")))
    parts = asked.groupBy("list").agg(F.ceil(F.count("*") / ASKED).cast("int").alias("parts"))
    # Every shard of a list meets every part of its searches.
    held = held.join(parts, "list").select(
        "list", "vec_id", "embedding", "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    asked = (asked.join(parts, "list").join(shards, "list")
             .select("list", "vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                     F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part")))

    def scan(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(wanted):
            points, ids = matrix(own["embedding"]), own["vec_id"].to_numpy()
            for at in range(0, len(wanted), 256):
                some = wanted.iloc[at:at + 256]
                asks = matrix(some["embedding"])
                away = distances(asks, points)
                away[some["vec_id"].to_numpy()[:, None] == ids] = np.inf
                last = np.partition(away, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for q, ask, row, limit in zip(some["vec_id"], asks, away, last):
                    close = np.flatnonzero((row <= limit + 1e-6) & np.isfinite(row))
                    score = np.sqrt(((points[close] - ask) ** 2).sum(axis=1))
                    best = np.lexsort((ids[close], score))[:k]
                    out.append(pd.DataFrame({"query_id": q, "vec_id": ids[close][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (held.groupBy("list", "shard", "part").cogroup(asked.groupBy("list", "shard", "part"))
             .applyInPandas(scan, "query_id bigint, vec_id bigint, score double"))
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = once.selectExpr("query_id", "vec_id", "score",
                             "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
