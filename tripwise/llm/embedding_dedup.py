"""Near-duplicate embeddings by randomised-rotation binary codes.

Every vector is rotated at random several times and keeps the signs of its
coordinates as a binary code.  Turned back, the code is a direction near the
vector; the angle between them is stored beside the code as its correction.
Angles obey the triangle inequality, so two codes and their corrections bound
the angle of the vectors from below.  Pairs that the bound rules out are
dropped; only vectors of the other pairs are fetched and computed exactly.

Pairs are found without loss: vectors belong to the block of their nearest
pivot, and a vector meets another block unless its angle to that pivot exceeds
the block's radius by more than the threshold's angle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.vectors import matrix, usable
from tripwise.operators.components import connected_components
from tripwise.session import stored

CODE_BITS = 512  # at least, and four for each dimension
SEED = 7
LIST_ROWS = 50_000  # vectors of a block at most
CELLS = 4_000_000  # pairs computed at once
ROUNDING = 1e-5


@cache
def rotations(dim: int) -> np.ndarray:
    """Random orthogonal matrices side by side, a column for each bit of a code."""
    rng = np.random.default_rng(SEED)
    return np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(max(4, -(-CODE_BITS // dim)))])


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed codes of unit vectors, and the angle of each vector to the direction of its code."""
    codes = np.packbits(vectors @ rotations(vectors.shape[1]) > 0, axis=1)
    return codes, _angles((decode(codes, vectors.shape[1]) * vectors).sum(axis=1))


def decode(codes: np.ndarray, dim: int) -> np.ndarray:
    """Unit vectors in the direction of packed codes."""
    turned = rotations(dim)
    out = np.empty((len(codes), dim))
    for some in _slices(np.arange(len(codes)), turned.shape[1]):
        signs = np.unpackbits(codes[some], axis=1, count=turned.shape[1]) * 2.0 - 1
        out[some] = _unit(signs @ turned.T)
    return out


def possible_pairs(directions: np.ndarray, slack: np.ndarray, left: np.ndarray, right: np.ndarray,
                   threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some rows of ``left`` at a time, and which of ``right`` may reach the threshold with each.

    A pair is possible if its codes are at most as far apart as both slacks and
    the threshold's angle together.  The cosine of that sum is a product of
    two factors for each side, so it is part of the same matrix product.
    """
    angle = math.acos(threshold)
    wide = slack > (math.pi - angle) / 2  # the sum could exceed a half turn
    one = np.column_stack([directions, -np.cos(slack + angle), np.sin(slack + angle)]).astype(np.float32)
    two = np.column_stack([directions, np.cos(slack), np.sin(slack)]).astype(np.float32)[right].T
    for some in _slices(left, len(right)):
        yield some, (one[some] @ two >= -ROUNDING) | wide[some][:, None] | wide[right]


def _slices(rows: np.ndarray, columns: int) -> Iterator[np.ndarray]:
    step = max(1, CELLS // max(1, columns))
    for at in range(0, len(rows), step):
        yield rows[at:at + step]


def _sides(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list's two blocks; a block that meets itself is on both sides."""
    return (np.flatnonzero(rows["block"] == rows["low"]), np.flatnonzero(rows["block"] == rows["high"]))


def open_vectors(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Those rows of a list, with ``code`` and ``slack``, whose codes leave at least one pair open."""
    left, right = _sides(rows)
    needed = np.zeros(len(rows), bool)
    if len(left) and len(right):
        codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        directions = decode(codes, int(rows["dim"].iloc[0]))
        for some, near in possible_pairs(directions, rows["slack"].to_numpy(), left, right, threshold):
            near &= some[:, None] != right
            needed[some] |= near.any(axis=1)
            needed[right] |= near.any(axis=0)
    return rows.loc[needed, ["low", "high", "block", "node"]]


def compare_list(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a list of vectors, computed exactly: ``(node, links, root)``."""
    left, right = _sides(rows)
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy(np.float64)
    exact = _unit(matrix(rows["embedding"]))
    links, root = np.zeros(len(rows)), np.arange(len(rows))
    same = rows["low"].iloc[0] == rows["high"].iloc[0]
    for some in _slices(left, len(right)):
        near = exact[some] @ exact[right].T >= threshold
        if same:
            near &= some[:, None] < right
        links[some] += near @ copies[right]
        links[right] += copies[some] @ near
        a, b = np.nonzero(near)
        a, b = some[a], right[b]
        while len(a):
            a, b = root[a], root[b]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(root, b, a)
            while (root != root[root]).any():
                root = root[root]
    found = links > 0
    return pd.DataFrame({"node": node[found], "links": links[found].astype(np.int64), "root": node[root[found]]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Vectors of the same label and length are linked if their cosine is at least
    ``threshold``; every such pair is found.  Copies are collapsed first and
    counted as links.  A row whose label or vector is null, or whose vector is
    zero or not finite, has no links and is its own component.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    valid = vectors.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    unique = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))

    def codes(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "slack": 0.0}, index=column.index)
        for _, own in column.groupby(column.map(len)):
            packed, slack = encode(_unit(matrix(own)))
            out.loc[own.index, "code"] = pd.Series([r.tobytes() for r in packed], own.index)
            out.loc[own.index, "slack"] = slack
        return out

    unique = stored(unique.withColumn("dim", F.size("embedding")).withColumn(
        "own", F.pandas_udf(codes, "code binary, slack double")("embedding")).select("*", "own.*").drop("own"))
    group = ["label", "dim"]
    largest = unique.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    rows = min(LIST_ROWS, max(1_000, largest // 4))
    # About one pivot for each block, and at least one for each label and length.
    first = unique.groupBy(group).agg(F.min_by("embedding", "node").alias("embedding"))
    sampled = unique.where(F.pmod(F.xxhash64("node"), F.lit(rows)) == 0).select(*group, "embedding")
    pivots, count = {}, 0
    for key, own in first.unionByName(sampled).toPandas().groupby(group):
        pivots[key] = count, _unit(matrix(own["embedding"]))
        count += len(own)
    pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def to_pivots(label: pd.Series, embedding: pd.Series) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Positions of some vectors, the number of their first pivot and their angles to all their pivots."""
        for key, at in label.groupby([label.to_numpy(), embedding.map(len).to_numpy()]).indices.items():
            start, own = pivots.value[key]
            for some in _slices(at, len(own)):
                yield some, start, _angles(_unit(matrix(embedding.iloc[some])) @ own.T)

    def nearest(label: pd.Series, embedding: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"pivot": 0, "angle": 0.0}, index=label.index)
        for at, start, angles in to_pivots(label, embedding):
            out.iloc[at, 0], out.iloc[at, 1] = start + angles.argmin(axis=1), angles.min(axis=1)
        return out

    homes = unique.select(F.pandas_udf(nearest, "pivot int, angle double")("label", "embedding").alias("home"))
    radius, parts = np.full(count, -math.inf), np.zeros(count, np.int64)
    for r in homes.groupBy("home.pivot").agg(F.max("home.angle").alias("radius"), F.count("*").alias("n")).collect():
        radius[r["pivot"]], parts[r["pivot"]] = r["radius"], -(-r["n"] // rows)
    starts = np.cumsum(parts) - parts  # blocks of a pivot, which share its vectors evenly
    reach = radius + math.acos(threshold) + ROUNDING

    def meetings(label: pd.Series, embedding: pd.Series, node: pd.Series) -> pd.DataFrame:
        own, met = np.zeros(len(label), np.int64), np.empty(len(label), object)
        for at, start, angles in to_pivots(label, embedding):
            home = start + angles.argmin(axis=1)
            own[at] = starts[home] + node.to_numpy()[at] % parts[home]
            for i, near in zip(at, angles <= reach[start:start + angles.shape[1]]):
                met[i] = np.concatenate([np.arange(starts[p], starts[p] + parts[p])
                                         for p in start + np.flatnonzero(near)])
        return pd.DataFrame({"block": own, "met": met})

    met = F.pandas_udf(meetings, "block bigint, met array<bigint>")("label", "embedding", "node")
    lists = (unique.select("node", "dim", "code", "slack", met.alias("m"))
             .select("node", "dim", "code", "slack", "m.block", F.explode("m.met").alias("other"))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    needed = lists.groupBy("low", "high").applyInPandas(
        lambda own: open_vectors(own, threshold), "low bigint, high bigint, block bigint, node bigint")
    found = stored(needed.join(unique.select("node", "copies", "embedding"), "node").groupBy("low", "high")
                   .applyInPandas(lambda own: compare_list(own, threshold), "node bigint, links bigint, root bigint"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = (unique.select("label", "embedding", "node", "copies")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(classes, "node", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return (vectors.join(totals, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
