"""Scoring with a biased factor model and ranking the best unseen places.

An estimate is ``mu + b_u + b_i + p_u . q_i`` clipped to the rating scale.
A user or place missing from the model adds no bias and no product, so a
cold user is ranked on place bias alone.

Ranking all unseen places for every traveller is the expensive step: at
scale it is millions of travellers times every place of their region.  The
pairs are never materialized as rows.  Users and places are packed into
blocks per region; every (user block, place block) pair of a region meets in
one ``cogroup`` task, which scores the block with one matrix product, masks
visited places, and keeps a local top k per user.  A final window per user
merges the local lists.

Where a region has several place blocks, they are ordered by how high their
places can score.  Every user meets the first block; the k-th best score found
there rules out most of the others, since the largest bias and the longest factors
of a block limit what it can offer to a user.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import clip_rating, dot, round6
from tripwise.operators.splits import dense_index
from tripwise.session import ensure_checkpoint_dir, stored

USER_BLOCK = 1_024  # users per scoring block, at least
MOST_USERS = 100_000  # and at most
ITEM_BLOCK = 4_096  # places per scoring block
CELLS = 1 << 18  # scores that a task computes at once; they fit the processor's cache
GROUP = 32  # scores of which only the highest is compared at first


def model_scale(model: DataFrame) -> DataFrame:
    """The per-region constants an estimate needs (one row per region)."""
    return model.select("region_id", "mu", "rating_min", "rating_max")


def score_pairs(pairs: DataFrame, model: DataFrame, users: DataFrame,
                items: DataFrame, out: str = "score") -> DataFrame:
    """Add the clipped estimate for each (region_id, userID, itemID) row.

    Rows of regions without a model are dropped.  The model table has one
    row per region, so broadcasting it is bounded; the user and place terms
    are left-joined on their keys and adaptive execution picks the strategy.
    """
    u = users.select("region_id", "userID", F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = items.select("region_id", "itemID", F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    est = (F.col("mu") + F.coalesce(F.col("_bu"), F.lit(0.0)) + F.coalesce(F.col("_bi"), F.lit(0.0))
           + dot("_pu", "_qi"))
    return (pairs.join(F.broadcast(model_scale(model)), "region_id")
            .join(u, ["region_id", "userID"], "left")
            .join(i, ["region_id", "itemID"], "left")
            .withColumn(out, clip_rating(est, F.col("rating_min"), F.col("rating_max")))
            .drop("_bu", "_pu", "_bi", "_qi", "mu", "rating_min", "rating_max"))


def predict_ratings(rated: DataFrame, model: DataFrame, users: DataFrame,
                    items: DataFrame) -> DataFrame:
    """Score rated visits beside their true rating.

    ``rated`` has row_id, region_id, userID, itemID, rating (and optionally
    holdout).  Output: row_id, region_id, userID, itemID, true_rating,
    predicted_rating[, holdout].
    """
    extra = ["holdout"] if "holdout" in rated.columns else []
    scored = score_pairs(rated, model, users, items, out="predicted_rating")
    return scored.select("row_id", "region_id", "userID", "itemID",
                         F.col("rating").alias("true_rating"), "predicted_rating", *extra)


def top_k(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``keys`` in ``order``, numbered from 1.

    ``row_number() <= k`` is planned as a partial and a final group limit, so
    only k rows per key and partition reach the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def _block_counts(df: DataFrame, size: int | None) -> Column:
    """Blocks per region as a literal map expression.

    Without a ``size``, blocks grow with the table, so that their number suits
    the cluster and not the table, until they hold ``MOST_USERS`` rows.  The
    summary has one row per region, so collecting it is bounded; as a literal it
    also keeps both sides of the block join free of shared lineage.
    """
    rows = df.groupBy("region_id").agg(F.count(F.lit(1)).alias("n")).collect()
    if size is None:
        wanted = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        size = min(MOST_USERS, max(USER_BLOCK, math.ceil(sum(r["n"] for r in rows) / wanted)))
    pairs = []
    for r in rows:
        pairs += [F.lit(r["region_id"]), F.lit(max(1, math.ceil(r["n"] / size)))]
    if not pairs:
        return F.lit(1)
    return F.coalesce(F.create_map(*pairs)[F.col("region_id")], F.lit(1))


def assign_blocks(users: DataFrame, items: DataFrame, user_key: str, item_key: str,
                  user_block: int | None = None, item_block: int = ITEM_BLOCK):
    """Tag both sides with a (user block, place block) pair per region.

    Users are hashed into blocks of their region and places into
    ceil(places / item_block); each user row is repeated for every place block
    of its region and each place row for every user block, so joining on
    (region_id, _ub, _ib) pairs every user with every place of its region while
    no key holds more than one block of each.  A user's ``seen`` list is split
    too: each copy of the row has the visited places of its own block.  Both
    inputs are checkpointed first: they are read to size the blocks and again
    to build them.
    """
    ensure_checkpoint_dir(users.sparkSession)
    users = users.checkpoint(eager=True)
    items = items.checkpoint(eager=True)
    nub = _block_counts(users, user_block)
    nib = _block_counts(items, item_block)
    users = (users.withColumn("_ub", F.pmod(F.xxhash64(user_key), nub).cast("int"))
             .withColumn("_blocks", nib)
             .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("seen", F.filter("seen", lambda place: F.pmod(
                 F.xxhash64(place), F.col("_blocks")) == F.col("_ib")))
             .drop("_blocks"))
    items = (items.withColumn("_ib", F.pmod(F.xxhash64(item_key), nib).cast("int"))
             .withColumn("_ub", F.explode(F.sequence(F.lit(0), nub - 1))))
    return users, items


def round_half_up(values: np.ndarray) -> np.ndarray:
    """Round to 6 decimals as Spark does, which looks at a number's decimal digits."""
    scaled = values * 1e6
    out = np.rint(scaled) / 1e6
    for at in zip(*np.nonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-5)):
        out[at] = float(Decimal(repr(float(values[at]))).quantize(Decimal("0.000001"), ROUND_HALF_UP))
    return out


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Lists as rows of a matrix of at least ``width`` columns, filled up with zeros; a null is a row of zeros."""
    known = [(row, v) for row, v in enumerate(vectors) if v is not None]
    sizes = {len(v) for _, v in known}
    out = np.zeros((len(vectors), max(sizes | {width})), dtype=np.float64)
    for size in sizes:
        rows, same = zip(*((row, v) for row, v in known if len(v) == size))
        out[list(rows), :size] = np.stack(same)
    return out


def best_columns(scores: np.ndarray, k: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and clipped scores of each row's ``k`` highest scores, best first.

    Scores count clipped to the scale and rounded to 6 decimals, and ties go to the first
    column; -inf never counts.  The k-th highest of the maxima of groups of columns is a
    lower limit for the k-th best score, so only the few groups that reach it are looked into.
    """
    count, width = scores.shape
    size = max(1, min(GROUP, width // k))
    if width % size:
        scores = np.pad(scores, ((0, 0), (0, -width % size)), constant_values=-np.inf)
    scores = scores.reshape(count, -1, size)
    top = scores.max(axis=2)
    if np.isnan(top).any():  # a model may hold numbers that are none
        scores = np.where(np.isnan(scores), -np.inf, scores)
        top = scores.max(axis=2)
    top = np.where(top > -np.inf, np.clip(top, low, high), -np.inf)
    groups = top.shape[1]
    limit = np.partition(top, groups - k, axis=1)[:, groups - k] if groups >= k else np.full(count, -np.inf)
    # Nothing is better than the first k scores at the end of the scale.
    ended = top >= high
    rows, group = np.nonzero((top >= limit[:, None] - 2e-6) & (top > -np.inf) & (np.cumsum(ended, axis=1) - ended < k))
    found = scores[rows, group]
    at, inside = np.nonzero((found > -np.inf) & (np.maximum(found, low) >= limit[rows, None] - 2e-6))
    found = np.clip(found[at, inside], low, high)
    rows, columns = rows[at], group[at] * size + inside
    order = np.lexsort((-round_half_up(found), rows))  # stable, so columns stay in order
    rows = rows[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, np.arange(count))[rows] < k
    return rows[first], columns[order][first], found[order][first]


def _score_block(k: int, reach: float | None = None):
    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({c: pd.Series(dtype="object" if c != "score" else "float64")
                                 for c in ("region_id", "userID", "itemID", "score")})
        # Columns are in itemID order, which breaks ties.
        items = items.sort_values("_item", kind="stable")
        item_ids = items["_item"].to_numpy(dtype=object)
        position = {item: j for j, item in enumerate(item_ids)}
        mu, lo, hi = (float(items[name].iloc[0]) for name in ("_mu", "_lo", "_hi"))
        bu = users["bias"].fillna(0.0).to_numpy(dtype=np.float64)
        bi = items["_item_bias"].fillna(0.0).to_numpy(dtype=np.float64)
        q = _matrix(items["_item_factors"])
        points = None if reach is None else _matrix(items["_item_point"])
        found = []
        step = max(1, CELLS // len(items))
        for at in range(0, len(users), step):
            some = users.iloc[at:at + step]
            est = mu + bu[at:at + step, None] + bi[None, :]
            # Factors that no place has add nothing.
            est += _matrix(some["factors"], q.shape[1])[:, :q.shape[1]] @ q.T
            visited = [(row, position[place]) for row, seen in enumerate(some["seen"]) if seen is not None
                       for place in seen if place in position]
            if visited:
                est[tuple(np.transpose(visited))] = -np.inf
            if reach is not None:  # squared distance of two vectors of length 1
                est[2 - 2 * _matrix(some["start"]) @ points.T > reach ** 2] = -np.inf
            rows, columns, best = best_columns(est, k, lo, hi)
            found.append((rows + at, columns, best))
        rows, columns, scores = map(np.concatenate, zip(*found))
        return pd.DataFrame({
            "region_id": users["region_id"].to_numpy(dtype=object)[rows],
            "userID": users["userID"].to_numpy(dtype=object)[rows],
            "itemID": item_ids[columns],
            "score": scores,
        })
    return score


def local_top(users: DataFrame, items: DataFrame, blocks: Column, k: int, reach: float | None = None) -> DataFrame:
    """Each user's best ``k`` places of every place block that the user's rows name in ``_ib``.

    ``blocks`` is the number of user blocks that a place meets.  With ``reach``, only places
    whose ``point`` is at most that far from the user's ``start`` count; both are
    vectors of length 1.
    """
    own, other = ([], []) if reach is None else (["start"], [F.col("point").alias("_item_point")])
    # Both sides may descend from the same scans (ratings, model terms);
    # fresh names keep the columns of the two cogroup sides apart.
    items = items.withColumn("_ub_i", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.col("region_id").alias("_region"), "_ub_i", F.col("_ib").alias("_ib_i"), F.col("itemID").alias("_item"),
        F.col("bias").alias("_item_bias"), F.col("factors").alias("_item_factors"), F.col("mu").alias("_mu"),
        F.col("rating_min").alias("_lo"), F.col("rating_max").alias("_hi"), *other)
    return (users.select("region_id", "_ub", "_ib", "userID", "bias", "factors", "seen", *own)
            .groupBy("region_id", "_ub", "_ib").cogroup(items.groupBy("_region", "_ub_i", "_ib_i"))
            .applyInPandas(_score_block(k, reach), "region_id string, userID string, itemID string, score double"))


def open_blocks(users: DataFrame, items: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``(region_id, userID, _ib)``: further place blocks that may hold one of a user's best ``k`` places.

    ``found`` has the best places of block 0.  A score is at most the mean, both
    biases and the product of both factors' lengths.
    """
    length = F.sqrt(dot("factors", "factors"))
    limits = items.where("_ib > 0").groupBy("region_id", "_ib", "mu", "rating_max").agg(
        F.max(F.coalesce("bias", F.lit(0.0))).alias("b"), F.max(length).alias("l"))
    # One row for each region, with a few numbers for every block.
    limits = limits.groupBy(F.col("region_id").alias("_region")).agg(
        F.collect_list(F.struct("_ib", "mu", "rating_max", "b", "l")).alias("_limits"))
    reached = found.groupBy("region_id", "userID").agg(F.count("*").alias("_n"), F.min(round6("score")).alias("_kth"))
    own, size = F.coalesce(F.col("bias"), F.lit(0.0)), length
    return (users.withColumns({"_own": own, "_size": size}).join(reached, ["region_id", "userID"], "left")
            .join(F.broadcast(limits), F.col("region_id") == F.col("_region"))
            .select("region_id", "userID", F.explode(F.filter("_limits", lambda x: (F.coalesce("_n", F.lit(0)) < k) | (
                F.least(x.rating_max, x.mu + F.col("_own") + x.b + F.col("_size") * x.l) >= F.col("_kth") - 1e-5)))
                .alias("_l"))
            .select("region_id", "userID", F.col("_l._ib").alias("_ib")))


def top_k_unseen(targets: DataFrame, catalog: DataFrame, model: DataFrame,
                 users: DataFrame, items: DataFrame, k: int = 5,
                 user_block: int | None = None, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Best ``k`` unseen catalogue places per target user, blocked.

    ``targets``: region_id, userID, seen (array of visited itemIDs, may be
    null or empty).  ``catalog``: region_id, itemID, the candidates.
    Only regions with a model row are ranked.  Order: score rounded to 6
    decimals descending, then itemID ascending.  Output: region_id, userID,
    rank, itemID, score.
    """
    ensure_checkpoint_dir(targets.sparkSession)
    scale = F.broadcast(model_scale(model))
    u = (targets.join(scale.select("region_id"), "region_id")
         .join(users.select("region_id", "userID", "bias", "factors"), ["region_id", "userID"], "left")
         .checkpoint(eager=True))
    i = (catalog.select("region_id", "itemID").distinct().join(scale, "region_id")
         .join(items.select("region_id", "itemID", "bias", "factors"), ["region_id", "itemID"], "left")
         .checkpoint(eager=True))
    blocks = _block_counts(u, user_block)
    u = u.withColumn("_ub", F.pmod(F.xxhash64("userID"), blocks).cast("int"))
    largest = i.groupBy("region_id").count().agg(F.max("count")).first()[0] or 0
    if largest <= item_block:
        local = local_top(u.withColumn("_ib", F.lit(0)), i.withColumn("_ib", F.lit(0)), blocks, k)
    else:
        length = F.sqrt(dot("factors", "factors"))
        usual = u.agg(F.avg(length)).first()[0] or 0.0
        best = F.desc(F.coalesce("bias", F.lit(0.0)) + usual * length)
        i = stored(dense_index(i, ["region_id", best, "itemID"], ["region_id"])
                   .withColumn("_ib", F.floor(F.col("idx") / item_block).cast("int")))
        seen = stored(u.select("region_id", "userID", F.explode("seen").alias("itemID"))
                      .join(i.select("region_id", "itemID", "_ib"), ["region_id", "itemID"])
                      .groupBy("region_id", "userID", "_ib").agg(F.collect_list("itemID").alias("seen")))
        u, keys = u.drop("seen"), ["region_id", "userID", "_ib"]
        first = stored(local_top(u.withColumn("_ib", F.lit(0)).join(seen, keys, "left"), i, blocks, k))
        more = u.join(open_blocks(u, i, first, k), ["region_id", "userID"]).join(seen, keys, "left")
        local = first.unionByName(local_top(more, i.where("_ib > 0"), blocks, k))
    ranked = top_k(local, ["region_id", "userID"],
                   [F.desc(round6("score")), F.asc("itemID")], k)
    return ranked.select("region_id", "userID", "rank", "itemID", "score")


def ranked_lists(ranked: DataFrame, keys, item_col: str = "itemID",
                 rank_col: str = "rank", out: str = "recommendation") -> DataFrame:
    """Fold ranked rows into one ordered list per key; duplicates are kept."""
    return (ranked.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(rank_col, item_col))).alias("_l"))
            .select(*keys, F.transform("_l", lambda s: s[item_col]).alias(out)))
