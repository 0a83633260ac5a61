"""Per-place and per-traveller summaries of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_catalog(ratings: DataFrame) -> DataFrame:
    """Distinct places per region with row, rated-row and traveller counts.

    Rows with a null rating or user still make a place known.
    """
    return ratings.groupBy("region_id", "itemID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.count_distinct("userID").alias("n_users"))


def approx_travellers_per_place(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct travellers per place.

    Sketches merge in the partial aggregation, so the hot place costs no
    more than any other; ``rsd`` is the target relative standard deviation.
    """
    return ratings.groupBy("region_id", "itemID").agg(
        F.approx_count_distinct("userID", rsd).cast("double").alias("travellers_est"))


def item_provinces(ratings: DataFrame) -> DataFrame:
    """Distinct (place, province) pairs; a null province is a value too."""
    return ratings.groupBy("region_id", "itemID", "SIDO").agg(
        F.count(F.lit(1)).alias("n_rows"))


def last_province_per_item(ratings: DataFrame) -> DataFrame:
    """Province of each place's row with the largest ``row_id``, even if null."""
    return ratings.groupBy("region_id", "itemID").agg(
        F.max_by("SIDO", "row_id").alias("SIDO"),
        F.max("row_id").alias("last_row_id"))


def majority_province(df: DataFrame, keys, order_col: str, order_desc: bool = False,
                      province_col: str = "SIDO") -> DataFrame:
    """Commonest non-null province per group of ``keys``.

    Ties go to the province whose best ``order_col`` value (smallest, or
    largest when ``order_desc``) comes first, then to the smaller province.
    Groups whose rows all have a null province get none.  Columns:
    ``keys``, ``majority``, ``majority_rows``.
    """
    keys = list(keys)
    best = F.max(order_col) if order_desc else F.min(order_col)
    per_province = (df.where(F.col(province_col).isNotNull())
                    .groupBy(*keys, province_col)
                    .agg(F.count(F.lit(1)).alias("n"), best.alias("first")))
    tie = (-F.col("first")) if order_desc else F.col("first")
    return per_province.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(province_col).alias("majority"), F.col("n").alias("majority_rows")),
                 F.struct(-F.col("n"), tie, F.col(province_col))).alias("m")
    ).select(*keys, "m.majority", "m.majority_rows")


def majority_province_per_user(ratings: DataFrame) -> DataFrame:
    """Each traveller's most visited province (null when all are null)."""
    users = ratings.where(F.col("userID").isNotNull()).select("region_id", "userID").distinct()
    major = majority_province(ratings.where(F.col("userID").isNotNull()),
                              ["region_id", "userID"], "row_id")
    return (users.join(major, ["region_id", "userID"], "left")
            .select("region_id", "userID", F.col("majority").alias("SIDO"),
                    F.coalesce(F.col("majority_rows"), F.lit(0)).cast("long").alias("n_rows")))


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """User-by-place matrix in long form; repeat visits are averaged."""
    return (ratings.where(F.col("userID").isNotNull() & F.col("rating").isNotNull())
            .groupBy("region_id", "userID", "itemID")
            .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_visits")))


def user_items(ratings: DataFrame) -> DataFrame:
    """Distinct (region, user, place) visited pairs; unrated visits count."""
    return (ratings.where(F.col("userID").isNotNull())
            .select("region_id", "userID", "itemID").distinct())


def user_seen_lists(ratings: DataFrame) -> DataFrame:
    """Each traveller's distinct visited places as one array.

    A traveller's list is bounded by their own visits, so this is safe to
    carry beside the user when generating candidates.
    """
    return (user_items(ratings).groupBy("region_id", "userID")
            .agg(F.collect_list("itemID").alias("seen")))


def unseen_pairs(ratings: DataFrame, catalog: DataFrame | None = None,
                 user_block: int | None = None, item_block: int | None = None) -> DataFrame:
    """Every (traveller, place) of a region the traveller has not visited.

    Users and places meet block by block (see ``assign_blocks``), so no
    task holds more than one user block and one place block, however large
    a region is.  Each user row carries its own visited list, so the
    anti-join is a filter on the rows produced; the pairs are never shuffled.
    """
    from tripwise.operators.scoring import ITEM_BLOCK, assign_blocks

    catalog = catalog if catalog is not None else ratings.select("region_id", "itemID").distinct()
    users, items = assign_blocks(user_seen_lists(ratings), catalog.select("region_id", "itemID"),
                                 "userID", "itemID", user_block, item_block or ITEM_BLOCK)
    items = items.select(F.col("region_id").alias("_r"), F.col("_ub").alias("_ub_i"),
                         F.col("_ib").alias("_ib_i"), "itemID")
    joined = users.join(items, (users["region_id"] == items["_r"]) & (users["_ub"] == items["_ub_i"])
                        & (users["_ib"] == items["_ib_i"]))
    return (joined.where(~F.array_contains(F.col("seen"), F.col("itemID")))
            .select("region_id", "userID", "itemID"))
