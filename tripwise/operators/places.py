"""Which places belong together: names of one place, places of similar taste, and places on one way."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import dot, round6
from tripwise.operators.components import connected_components
from tripwise.operators.prepare import filter_visit_types
from tripwise.operators.scoring import top_k, top_k_unseen
from tripwise.session import stored

SPACE = r"(?U)\s+"  # white space of any script


def unify_names(visits: DataFrame) -> DataFrame:
    """Give all names of one tourist place the commonest of them.

    Two names of a region belong together if they differ only in white space
    or Unicode form, or if both occur at one address; chains of such names are
    one place.  Every name is tied to the smallest one that shares its spelling
    or address, so a busy address costs a row for each name, not for each pair.
    Null and blank names are left out, null and blank addresses tie nothing.
    Output: region_id, VISIT_AREA_NM, place, name_rows, place_rows, n_names.
    """
    composed = F.pandas_udf(lambda texts: texts.map(lambda t: t and unicodedata.normalize("NFC", t)), "string")
    used = (filter_visit_types(visits).where(F.col("VISIT_AREA_NM").rlike(r"(?U)\S"))
            .groupBy("region_id", "VISIT_AREA_NM", "LOTNO_ADDR").agg(F.count("*").alias("n")))
    used = stored(used)
    names = stored(used.groupBy("region_id", "VISIT_AREA_NM").agg(F.sum("n").alias("name_rows"))
                   .withColumn("node", F.monotonically_increasing_id()))
    spelling = names.select("region_id", "node", F.lit("name").alias("by"),
                            F.regexp_replace(composed("VISIT_AREA_NM"), SPACE, "").alias("key"))
    address = (used.where("LOTNO_ADDR IS NOT NULL").join(names, ["region_id", "VISIT_AREA_NM"])
               .select("region_id", "node", F.lit("address").alias("by"),
                       F.trim(F.regexp_replace(composed("LOTNO_ADDR"), SPACE, " ")).alias("key"))
               .where("key <> ''"))
    keys = stored(spelling.unionByName(address))
    first = keys.groupBy("region_id", "by", "key").agg(F.min("node").alias("first"))
    links = keys.join(first, ["region_id", "by", "key"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    grouped = (names.join(connected_components(links), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    places = grouped.groupBy("component").agg(
        F.min_by("VISIT_AREA_NM", F.struct(-F.col("name_rows"), "VISIT_AREA_NM")).alias("place"),
        F.sum("name_rows").alias("place_rows"), F.count("*").alias("n_names"))
    return grouped.join(places, "component").select(
        "region_id", "VISIT_AREA_NM", "place", "name_rows", "place_rows", "n_names")


def unit_factors(items: DataFrame) -> DataFrame:
    """``(region_id, itemID, factors)`` at length 1; places without any factor but zero are left out."""
    length = F.sqrt(dot("factors", "factors"))
    return items.withColumn("length", length).where("length > 0").select(
        "region_id", "itemID", F.transform("factors", lambda x: x.cast("double") / F.col("length")).alias("factors"))


def similar_places(items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places of the same region whose factors point most nearly the same way.

    ``items``: region_id, itemID, factors.  Places without any factor but zero
    are left out.  Unit vectors are scored like travellers and places, block by
    block.  Output: region_id, item_id, rank, similar_id, similarity.
    """
    unit = unit_factors(items).withColumn("bias", F.lit(0.0))
    scale = unit.select("region_id").distinct().select(
        "region_id", F.lit(0.0).alias("mu"), F.lit(-1.0).alias("rating_min"), F.lit(1.0).alias("rating_max"))
    asking = unit.withColumnRenamed("itemID", "userID")
    found = top_k_unseen(asking.select("region_id", "userID", F.array("userID").alias("seen")),
                         unit, scale, asking, unit, k)
    return found.select("region_id", F.col("userID").alias("item_id"), "rank",
                        F.col("itemID").alias("similar_id"), F.col("score").alias("similarity"))


def explain_by_liked_places(recommended: DataFrame, rated: DataFrame, items: DataFrame) -> DataFrame:
    """For each recommended place the most similar one that the traveller liked.

    ``recommended``: region_id, userID, itemID.  ``rated``: the travellers' rated
    visits.  A place is liked if its mean rating is at least the traveller's mean
    over all their rated visits in the region.  Similarity is the cosine of the
    places' factors and must be above 0; ties go to the smallest name.  Output:
    region_id, userID, itemID, because, similarity; the last two are null where no
    liked place is similar.
    """
    user, place = ["region_id", "userID"], ["region_id", "itemID"]
    unit = stored(unit_factors(items))
    by_place = rated.groupBy(*user, "itemID").agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
    usual = by_place.groupBy(*user).agg((F.sum("s") / F.sum("n")).alias("usual"))
    # At most one row for each place a traveller went to, met by the few places recommended to them.
    liked = (by_place.join(usual, user).where(round6(F.col("s") / F.col("n")) >= round6("usual")).join(unit, place)
             .select(*user, F.col("itemID").alias("because"), F.col("factors").alias("liked")))
    asked = recommended.select(*user, "itemID").distinct().join(unit, place)
    near = asked.join(liked, user).withColumn("similarity", dot("factors", "liked")).where(round6("similarity") > 0)
    best = top_k(near.select(*user, "itemID", "because", "similarity"), [*user, "itemID"],
                 [F.desc(round6("similarity")), F.asc("because")], 1)
    return recommended.join(best, [*user, "itemID"], "left").select(*user, "itemID", "because", "similarity")


def next_stops(visits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places where travellers most often go next on the same day.

    ``visits``: row_id, region_id, userID, itemID, day, position.  Successive
    visits of one place are one stop.  ``share`` is a move's part of all moves
    from the place.  Output: region_id, itemID, rank, next_id, moves, share.
    """
    day = Window.partitionBy("region_id", "userID", "day").orderBy("position", "row_id")
    moves = (visits.where("userID IS NOT NULL").withColumn("next_id", F.lead("itemID").over(day))
             .where("next_id <> itemID").groupBy("region_id", "itemID", "next_id").agg(F.count("*").alias("moves")))
    total = moves.groupBy("region_id", "itemID").agg(F.sum("moves").alias("total"))
    ranked = top_k(moves, ["region_id", "itemID"], [F.desc("moves"), F.asc("next_id")], k)
    return ranked.join(total, ["region_id", "itemID"]).select(
        "region_id", "itemID", "rank", "next_id", "moves", (F.col("moves") / F.col("total")).alias("share"))
