"""Day trips: the best unvisited place of every traveller and good ones nearby, along the shortest way."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import round6
from tripwise.operators.geography import RADIUS, cube, metres_between, on_sphere
from tripwise.operators.scoring import ITEM_BLOCK, local_top, model_scale, top_k, top_k_unseen
from tripwise.session import stored

USERS = 10_000  # travellers that a task scores


def shortest_path(x: pd.Series, y: pd.Series) -> pd.DataFrame:
    """The shortest way from the first stop through all others: their order and each leg's km.

    Every order is tried, in dictionary order; ties in whole metres go to the first.
    """
    sizes = x.map(len).to_numpy()
    order, km = np.empty(len(x), object), np.empty(len(x), object)
    for size in np.unique(sizes):
        some = np.flatnonzero(sizes == size)
        lon, lat = (np.stack([np.asarray(v, float) for v in values.iloc[some]]) for values in (x, y))
        ways = np.array([(0, *rest) for rest in itertools.permutations(range(1, size))])
        far = metres_between(lon[:, :, None], lat[:, :, None], lon[:, None, :], lat[:, None, :])
        legs = far[:, ways[:, :-1], ways[:, 1:]]
        best = np.floor(legs.sum(axis=2) + 0.5).argmin(axis=1)
        for row, way, leg in zip(some, ways[best], legs[np.arange(len(some)), best]):
            order[row], km[row] = way.tolist(), [0.0, *(leg / 1000)]
    return pd.DataFrame({"order": order, "km": km})


def _nearby(first: DataFrame, placed: DataFrame, targets: DataFrame, model: DataFrame, users: DataFrame,
            items: DataFrame, k: int, reach: float) -> DataFrame:
    """Each traveller's best ``k`` unvisited places within ``reach`` (of the globe's radius) of their first one.

    Travellers are scored with all others who start in the same cube of space, against
    the places of that cube and those around it.  Both are cut into blocks.
    """
    parts = int(2 / reach)  # cubes are at least as wide as the reach
    key = ["region_id", "cube"]
    start = first.join(placed.select("region_id", "itemID", F.col("point").alias("start")), ["region_id", "itemID"])
    start = stored(start.select("region_id", "userID", F.col("itemID").alias("first"), "start", cube("start", parts).alias("cube")))
    shifts = [F.array(*map(F.lit, shift)) for shift in itertools.product((-1, 0, 1), repeat=3)]
    around = F.explode(F.transform(F.array(*shifts), lambda d: F.zip_with(cube("point", parts), d, lambda a, b: a + b)))
    used = start.groupBy(*key).agg(F.ceil(F.count("*") / USERS).cast("int").alias("users"))
    near = stored(placed.select("region_id", "itemID", "point", around.alias("cube")).join(used, key))
    sizes = near.groupBy(*key).agg(F.ceil(F.count("*") / ITEM_BLOCK).cast("int").alias("places"),
                                   F.first("users").alias("users"))
    # Blocks of one cube are told apart by a number; cubes by their place along each axis.
    block = F.concat_ws(",", F.col("cube").cast("array<string>"), F.col("b").cast("string"))
    people = (start.join(sizes, key).join(targets, ["region_id", "userID"])
              .join(users.select("region_id", "userID", "bias", "factors"), ["region_id", "userID"], "left")
              .withColumns({"_ub": F.pmod(F.xxhash64("userID"), "users").cast("int"),
                            "seen": F.array_append(F.coalesce("seen", F.array().cast("array<string>")), F.col("first")),
                            "b": F.explode(F.sequence(F.lit(0), F.col("places") - 1))})
              .withColumn("_ib", block))
    places = (near.join(sizes.drop("users"), key).join(F.broadcast(model_scale(model)), "region_id")
              .join(items.select("region_id", "itemID", "bias", "factors"), ["region_id", "itemID"], "left")
              .withColumn("b", F.pmod(F.xxhash64("itemID"), "places")).withColumn("_ib", block))
    return top_k(local_top(people, places, F.col("users"), k, reach), ["region_id", "userID"],
                 [F.desc(round6("score")), F.asc("itemID")], k)


def plan_day_trips(targets: DataFrame, places: DataFrame, model: DataFrame, users: DataFrame, items: DataFrame,
                   stops: int = 5, km: float = 20.0) -> DataFrame:
    """One trip for each traveller, from their best unvisited place through the next best ones nearby.

    ``targets``: region_id, userID, seen.  ``places``: region_id, itemID and position x, y.
    A trip has up to ``stops`` places, all at most ``km`` from the first.  Output:
    region_id, userID, stop, itemID, score, km (from the previous stop).
    """
    placed = stored(places.withColumn("point", on_sphere("x", "y")))
    first = stored(top_k_unseen(targets, placed, model, users, items, 1))
    reach = 2 * math.sin(km * 1000 / RADIUS / 2)
    more = _nearby(first, placed, targets, model, users, items, stops - 1, reach)
    chosen = first.withColumn("rank", F.lit(0)).unionByName(more).join(placed.drop("point"), ["region_id", "itemID"])
    trips = chosen.groupBy("region_id", "userID").agg(
        F.array_sort(F.collect_list(F.struct("rank", "itemID", "score", "x", "y"))).alias("places"))
    way = F.pandas_udf(shortest_path, "order array<int>, km array<double>")("places.x", "places.y")
    return (trips.withColumn("way", way)
            .select("region_id", "userID", "places", F.posexplode(F.arrays_zip("way.order", "way.km")).alias("at", "leg"))
            .withColumn("place", F.get("places", F.col("leg.order")))
            .select("region_id", "userID", (F.col("at") + 1).alias("stop"), "place.itemID", "place.score", "leg.km"))
