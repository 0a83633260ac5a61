"""Recommendation requests: validation and answers for a whole request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import user_or_default
from tripwise.operators.catalog import user_seen_lists
from tripwise.operators.scoring import ranked_lists, top_k_unseen

# Region labels the service accepts, and the region letter each stands for.
REGION_LABELS = {"E_capital": "E", "F_east": "F", "G_west": "G", "H_jeju": "H"}
# The user answered when a request names none.
DEFAULT_USER = "e000004"


def region_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(REGION_LABELS.items()), "region string, region_id string")


def resolve_requests(requests: DataFrame, model_regions: DataFrame, rating_regions: DataFrame,
                     default_user: str = DEFAULT_USER) -> DataFrame:
    """Map labels to regions, default the user and decide the error.

    Labels match exactly (case and spaces count).  Errors, in order:
    'Invalid region'; 'Model for region X not found.'; 'Data for region X
    not found.'.  The label and region tables have a handful of rows, so
    they are broadcast.
    """
    spark = requests.sparkSession
    labels = F.broadcast(region_labels(spark))
    models = F.broadcast(model_regions.select("region_id").distinct()
                         .withColumn("_has_model", F.lit(True)))
    data = F.broadcast(rating_regions.select("region_id").distinct()
                       .withColumn("_has_data", F.lit(True)))
    out = (requests.join(labels, "region", "left")
           .join(models, "region_id", "left")
           .join(data, "region_id", "left"))
    error = (F.when(F.col("region_id").isNull(), F.lit("Invalid region"))
             .when(F.col("_has_model").isNull(),
                   F.concat(F.lit("Model for region "), F.col("region_id"), F.lit(" not found.")))
             .when(F.col("_has_data").isNull(),
                   F.concat(F.lit("Data for region "), F.col("region_id"), F.lit(" not found."))))
    return out.select("request_id", "region", "region_id",
                      user_or_default("user_id", default_user).alias("user"),
                      error.alias("error"))


def user_history(resolved: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct visited places of each requested (region, user)."""
    pairs = (resolved.where(F.col("region_id").isNotNull())
             .select("region_id", F.col("user").alias("userID")).distinct())
    visited = ratings.select("region_id", "userID", "itemID").distinct()
    return (visited.join(pairs, ["region_id", "userID"], "left_semi")
            .select("region_id", F.col("userID").alias("user"), "itemID"))


def answer_requests(resolved: DataFrame, ratings: DataFrame, model: DataFrame,
                    users: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The best ``k`` unseen places for every valid request, else its error.

    Each distinct (region, user) is ranked once, however often it asks; the
    answers are then joined back by key.  Output: request_id,
    recommendations (null with an error, empty when nothing is left), error.
    """
    ok = resolved.where(F.col("error").isNull())
    targets = ok.select("region_id", F.col("user").alias("userID")).distinct()
    seen = user_seen_lists(ratings.join(targets, ["region_id", "userID"], "left_semi"))
    targets = targets.join(seen, ["region_id", "userID"], "left")
    catalog = ratings.select("region_id", "itemID").distinct()
    ranked = top_k_unseen(targets, catalog, model, users, items, k)
    lists = ranked_lists(ranked, ["region_id", "userID"], out="recommendations")
    answered = (resolved.join(lists.withColumnRenamed("userID", "user"), ["region_id", "user"], "left")
                .withColumn("recommendations",
                            F.when(F.col("error").isNotNull(), F.lit(None).cast("array<string>"))
                            .otherwise(F.coalesce(F.col("recommendations"),
                                                  F.array().cast("array<string>")))))
    return answered.select("request_id", "recommendations", "error")
