"""Hard negatives for contrastive training: near vectors of another label.

An anchor's positives are the vectors of its own label with the highest scores,
its hard negatives those of other labels that score nearly as high as a positive.

Anchors are compared with all vectors in blocks.  The anchors of a block form a
minimum spanning tree.  A vector's score with an anchor differs from its score
with the anchor's parent by at most the length of the edge between the two times
the length of the vector.  Only vectors that may fall into a window still open
at the anchor are computed again; for all others the bound is handed down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.vectors import matrix
from tripwise.operators.splits import dense_index
from tripwise.session import stored

ANCHORS = 2_048  # anchors of a block
CELLS = 1 << 22  # components of the vectors that meet a block in one task, at most
ROWS = 2_048  # vectors of them that are compared at once
LARGEST = 1 << 20  # components beyond are cut to this, so that every score is exact in a double


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    limit = F.lit(float(LARGEST))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(
        F.greatest(-limit, F.least(limit, x.cast("double") * scale))).cast("int")))


def spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """Order the anchors of a block so that each stands behind its parent, the nearest one before it.

    Adds ``place``, ``parent`` (a place) and ``edge``, the distance to the parent.
    """
    anchors = anchors.sort_values("vec_id")
    points = matrix(anchors["vector"])
    left = np.ones(len(points), bool)
    edge, parent, order, at = np.full(len(points), np.inf), np.zeros(len(points), np.int64), [], 0
    for place in range(len(points)):
        order.append(at)
        left[at] = False
        away = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = left & (away < edge)
        edge[closer], parent[closer] = away[closer], place
        at = np.where(left, edge, np.inf).argmin()
    # The edge is a bound, so it may not be rounded down.
    return anchors.assign(parent=parent, edge=edge * (1 + 1e-9)).iloc[order].assign(place=range(len(order)))


def compare_block(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, same: bool) -> Iterator[tuple]:
    """The ``count`` best of ``rows`` in each window of each anchor: ``(anchor_id, window, vec_ids, scores)``.

    ``windows`` lists the lowest and the highest score of each; ``same`` tells whether rows
    need the anchor's label or another one.
    """
    anchors = anchors.sort_values("place")
    asks, points = matrix(anchors["vector"]), matrix(rows["vector"])
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    lengths = np.sqrt((points ** 2).sum(axis=1)) * (1 + 1e-9)
    own = list(zip(anchors["vec_id"], anchors["label"], anchors["parent"], anchors["edge"]))
    windows = [np.asarray(w).reshape(-1, 2) for w in anchors["windows"]]
    lowest = [w[:, 0].copy() for w in windows]  # rises as better rows are found
    best = [[(ids[:0], lengths[:0])] * len(w) for w in windows]
    for at in range(0, len(points), ROWS):
        part = slice(at, at + ROWS)
        score = np.zeros((len(asks), len(points[part])))
        spread = np.zeros_like(score)  # how far the true score may be from it
        for place, (anchor, label, parent, edge) in enumerate(own):
            if place:
                score[place] = score[parent]
                spread[place] = spread[parent] + edge * lengths[part]
                low, high = score[place] - spread[place], score[place] + spread[place]
                near = np.zeros(len(low), bool)
                for least, (_, most) in zip(lowest[place], windows[place]):
                    near |= (high >= least) & (low <= most)
                near &= (labels[part] == label) == same
                near = np.flatnonzero(near)
            else:
                near = np.arange(len(points[part]))
            found = points[part][near] @ asks[place]
            score[place, near], spread[place, near] = found, 0
            fits = ((labels[part][near] == label) == same) & (ids[part][near] != anchor)
            found, names = found[fits], ids[part][near[fits]]
            for n, (least, (_, most)) in enumerate(zip(lowest[place], windows[place])):
                inside = (found >= least) & (found <= most)
                if inside.any():
                    names_, found_ = (np.concatenate(both) for both in zip(best[place][n], (names[inside], found[inside])))
                    top = np.lexsort((names_, -found_))[:count]
                    best[place][n] = names_[top], found_[top]
                    if len(top) == count:
                        lowest[place][n] = found_[top[-1]]
    for (anchor, *_), found in zip(own, best):
        for n, (names, scores) in enumerate(found):
            if len(names):
                yield anchor, n, names, scores.astype(np.int64)


def _best(anchors: DataFrame, rows: DataFrame, count: int, same: bool) -> DataFrame:
    """Compare the blocks of ``anchors`` with those of ``rows``, which meet by ``block`` and ``part``."""
    def compare(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = compare_block(asked, own, count, same) if len(asked) and len(own) else ()
        parts = [pd.DataFrame({"anchor_id": a, "window": n, "vec_id": i, "score": s}) for a, n, i, s in found]
        return pd.concat(parts) if parts else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})

    rows = rows.toDF(*rows.columns)  # both sides come from the same tables, so one gets columns of its own
    found = (anchors.groupBy("block", "part").cogroup(rows.groupBy("block", "part"))
             .applyInPandas(compare, "anchor_id bigint, window int, vec_id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` by anchor and positive.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``, and
    ``anchors`` those vec_ids that are asked for.  Components are multiplied
    by ``scale`` and rounded down; a score is the inner product of two such
    vectors.  An anchor's positives are the ``positives`` rows of its label with
    the highest scores.  The negatives of a positive are the ``negatives``
    highest rows of other labels that score at least ``percent`` % of its score
    and at most as much.  Ties go to the smaller vec_id.

    Rows take no part if id, label or vector is null, or a component null or not
    finite, or if the vector has another length than most.  Of rows
    that repeat a vec_id, the one with the smallest label and vector counts.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("vector"))
    rows = stored(rows.dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r"))
                  .select("vec_id", "r.*"))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    rows = rows.where(F.size("vector") == size["n"])
    total = rows.count()
    most = max(1, min(CELLS // max(1, size["n"]), max(1_000, total // 200)))  # rows that meet a block in one task

    # Anchors of one label whose largest component is the same stand together.
    asked = rows.join(anchors.select("vec_id"), "vec_id", "left_semi").withColumn(
        "corner", F.array_position("vector", F.array_max("vector")))
    asked = dense_index(asked, ["label", "corner", "vec_id"]).withColumn("block", F.floor(F.col("idx") / ANCHORS))
    tree = ("vec_id bigint, label " + rows.schema["label"].dataType.simpleString()
            + ", vector array<int>, block bigint, place bigint, parent bigint, edge double")
    asked = stored(asked.select("vec_id", "label", "vector", "block").groupBy("block").applyInPandas(
        lambda own: spanning_tree(own)[["vec_id", "label", "vector", "block", "place", "parent", "edge"]], tree))

    # Rows meet the blocks that hold their label, in as many parts as they fill.
    labels = asked.select("label", "block").distinct()
    sizes = (labels.join(rows.groupBy("label").count(), "label").groupBy("block")
             .agg(F.ceil(F.sum("count") / most).alias("parts")))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    everything = F.array(F.lit(float("-inf")), F.lit(float("inf"))).alias("windows")
    found = _best(asked.join(sizes, "block").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                                    everything),
                  rows.join(labels.join(sizes, "block"), "label").select("*", part), positives, True)
    found = stored(found.select(F.col("anchor_id"), F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")))

    # Then all rows meet all blocks, with a window of scores for each positive.
    blocks = asked.agg(F.max("block")).first()[0]
    parts = -(-total // most)
    least = F.ceil(F.col("positive_score") * percent / 100).cast("double")
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct(
        "window", F.array(least, F.col("positive_score").cast("double")).alias("w")))).alias("w"))
    near = _best(asked.join(windows.select("vec_id", F.flatten("w.w").alias("windows")), "vec_id")
                 .select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")),
                 rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks or 0).cast("long"))).alias("block"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")), negatives, False)
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
