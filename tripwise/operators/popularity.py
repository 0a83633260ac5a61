"""How often recommendation lists hold the places travellers went on to visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.splits import dense_index, in_holdout


def travellers_with_targets(ratings: DataFrame) -> DataFrame:
    """``(region_id, userID, seen, targets)``: known places, and places only visited in the holdout.

    Travellers without a target are left out.
    """
    held = F.col("rating").isNotNull() & in_holdout()
    visits = (ratings.where("userID IS NOT NULL").groupBy("region_id", "userID", "itemID")
              .agg(F.min(held).alias("target")))
    return (visits.groupBy("region_id", "userID")
            .agg(F.collect_list(F.when(~F.col("target"), F.col("itemID"))).alias("seen"),
                 F.collect_list(F.when(F.col("target"), F.col("itemID"))).alias("targets"))
            .where(F.size("targets") > 0))


def most_visited_unseen(travellers: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places with most training visits that each traveller doesn't know.

    All travellers of a region share one order of places, so no pair is
    scored: a list is the first ``k`` positions that the traveller's own
    places leave free.  Ties go to the smaller itemID.  Output: region_id,
    userID, itemID.
    """
    visits = ratings.groupBy("region_id", "itemID").agg(
        F.count(F.when(F.col("rating").isNotNull() & F.col("userID").isNotNull() & ~in_holdout(), 1)).alias("n"))
    order = dense_index(visits, ["region_id", F.desc("n"), "itemID"], ["region_id"], "place").select(
        "region_id", "itemID", "place")
    taken = (travellers.select("region_id", "userID", F.explode("seen").alias("itemID"))
             .join(order, ["region_id", "itemID"])
             .groupBy("region_id", "userID").agg(F.collect_list("place").alias("taken")))
    free = F.expr(f"slice(array_except(sequence(0L, size(taken) + {k - 1}L), taken), 1, {k})")
    return (travellers.select("region_id", "userID").join(taken, ["region_id", "userID"], "left")
            .withColumn("taken", F.coalesce("taken", F.array().cast("array<bigint>")))
            .select("region_id", "userID", F.explode(free).alias("place"))
            .join(order, ["region_id", "place"]).select("region_id", "userID", "itemID"))


def list_quality(travellers: DataFrame, lists: DataFrame) -> DataFrame:
    """``(region_id, recommender, users, hit_share, recall, places)`` of ``lists``.

    ``lists`` has recommender, region_id, userID and itemID.  A traveller
    without a list counts as one without a hit.
    """
    people = travellers.select("region_id", "userID", "targets")
    hits = (lists.join(people, ["region_id", "userID"])
            .groupBy("recommender", "region_id", "userID")
            .agg(F.count(F.when(F.expr("array_contains(targets, itemID)"), 1)).alias("hits"),
                 F.first(F.size("targets")).alias("wanted"))
            .groupBy("recommender", "region_id")
            .agg(F.count(F.when(F.col("hits") > 0, 1)).alias("hit_users"),
                 F.sum(F.col("hits") / F.col("wanted")).alias("recalls")))
    places = lists.groupBy("recommender", "region_id").agg(F.count_distinct("itemID").alias("places"))
    rows = (people.groupBy("region_id").agg(F.count("*").alias("users"))
            .withColumn("recommender", F.explode(F.array(F.lit("model"), F.lit("popular")))))
    return (rows.join(hits, ["recommender", "region_id"], "left").join(places, ["recommender", "region_id"], "left")
            .select("region_id", "recommender", "users",
                    (F.coalesce("hit_users", F.lit(0)) / F.col("users")).alias("hit_share"),
                    (F.coalesce("recalls", F.lit(0.0)) / F.col("users")).alias("recall"),
                    F.coalesce("places", F.lit(0)).cast("long").alias("places")))
