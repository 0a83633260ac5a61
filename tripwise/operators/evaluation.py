"""Holdout evaluation: labels, province-majority relabelling and metrics.

All per-traveller steps are windows or aggregates partitioned by
(region_id, userID): a group is one traveller's holdout visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import round6
from tripwise.operators.catalog import majority_province
from tripwise.operators.scoring import top_k
from tripwise.operators.splits import dense_index

U = ("region_id", "userID")


def rating_means(holdout_predictions: DataFrame) -> DataFrame:
    """Mean true and mean predicted rating per region."""
    return holdout_predictions.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("true_rating").alias("mean_true"),
        F.avg("predicted_rating").alias("mean_predicted"))


def rating_errors(holdout_predictions: DataFrame, keys=("region_id",)) -> DataFrame:
    """RMSE and MAE of ``predicted_rating`` against ``true_rating`` per key."""
    e = F.col("predicted_rating") - F.col("true_rating")
    return holdout_predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))


def holdout_labels(holdout_predictions: DataFrame, last_province: DataFrame) -> DataFrame:
    """Flag holdout rows liked (true) and predicted liked (estimate).

    ``true_rec`` is 1 when the rounded true rating is strictly above the
    rounded regional mean; ``est_rec`` likewise for the prediction.  The
    per-region means are one row per region, so broadcasting them is bounded.
    """
    means = F.broadcast(rating_means(holdout_predictions).select("region_id", "mean_true",
                                                                 "mean_predicted"))
    prov = last_province.select("region_id", "itemID", "SIDO")
    return (holdout_predictions.join(means, "region_id")
            .join(prov, ["region_id", "itemID"], "left")
            .withColumn("true_rec", F.when(round6("true_rating") > round6("mean_true"), 1)
                        .otherwise(0))
            .withColumn("est_rec", F.when(round6("predicted_rating") > round6("mean_predicted"), 1)
                        .otherwise(0))
            .select("row_id", "region_id", "userID", "itemID", "true_rating", "predicted_rating",
                    "SIDO", "true_rec", "est_rec"))


def relabel_by_majority(labels: DataFrame, flag: str, out: str) -> DataFrame:
    """Keep ``flag`` only on rows in the traveller's majority province.

    The majority is taken over the user's ``flag = 1`` rows with a non-null
    province; ties go to the smallest row_id, then the smaller province.
    Rows with a null province, and every row of a user whose flagged rows
    all lack a province, get 0.
    """
    flagged = labels.where(F.col(flag) == 1)
    major = majority_province(flagged, U, "row_id").select(*U, "majority")
    return (labels.join(major, list(U), "left")
            .withColumn(out, F.when((F.col(flag) == 1) & (F.col("SIDO") == F.col("majority")), 1)
                        .otherwise(0))
            .drop("majority"))


def relabel_truth_by_majority(labels: DataFrame) -> DataFrame:
    return relabel_by_majority(labels, "true_rec", "true_rec_major")


def relabel_estimate_by_majority(labels: DataFrame) -> DataFrame:
    return relabel_by_majority(labels, "est_rec", "pred_rec")


def evaluation_order(relabelled: DataFrame) -> DataFrame:
    """Rank each user's holdout rows: liked first, then by prediction, then row_id.

    Ranks come from a range-partitioned sort (``dense_index``) rather than a
    window, so a traveller with a very large share of the rows is spread
    over many tasks.
    """
    keys = relabelled.select(
        "row_id", *U, (-F.col("true_rec_major")).alias("_k1"),
        (-round6("predicted_rating")).alias("_k2"))
    ranked = dense_index(keys, [*U, "_k1", "_k2", "row_id"], list(U), out="_idx")
    ranks = ranked.select("row_id", (F.col("_idx") + 1).cast("int").alias("rank"))
    return relabelled.join(ranks, "row_id")


def recommended_count_at_k(relabelled: DataFrame, k: int = 5) -> DataFrame:
    """Predicted-liked rows among each user's first ``k`` in evaluation order.

    Only the first ``k`` rows per user are ranked (a group limit, applied
    before the shuffle); the row count is a plain aggregate.
    """
    first = top_k(relabelled, U, [F.desc("true_rec_major"), F.desc(round6("predicted_rating")),
                                  F.asc("row_id")], k)
    hits = first.groupBy(*U).agg(F.sum("est_rec").cast("int").alias("n_recommended"))
    rows = relabelled.groupBy(*U).agg(F.count(F.lit(1)).alias("n_rows"))
    return (rows.join(hits, list(U), "left")
            .select(*U, F.coalesce(F.col("n_recommended"), F.lit(0)).cast("int").alias("n_recommended"),
                    "n_rows"))


def relevant_user_share(relabelled: DataFrame) -> DataFrame:
    """Share of holdout users with any ``true_rec_major = 1`` row, per region."""
    per_user = relabelled.groupBy(*U).agg(F.max("true_rec_major").alias("rel"))
    return per_user.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("users"), F.avg("rel").cast("double").alias("share"))


def recall_at_k(relabelled: DataFrame, k: int = 5) -> DataFrame:
    """Mean per-user recall of liked rows among the top ``k`` predicted.

    Rows are ranked by rounded prediction descending, then row_id; a hit is
    a top-k row with ``est_rec = 1`` and ``true_rec_major = 1``; a user with
    no relevant row scores 0.  Every holdout user counts equally.
    """
    first = top_k(relabelled, U, [F.desc(round6("predicted_rating")), F.asc("row_id")], k)
    hits = first.groupBy(*U).agg(
        F.sum(F.when((F.col("est_rec") == 1) & (F.col("true_rec_major") == 1), 1).otherwise(0))
        .alias("hits"))
    per_user = (relabelled.groupBy(*U).agg(F.sum("true_rec_major").alias("relevant"))
                .join(hits, list(U), "left")
                .withColumn("hits", F.coalesce(F.col("hits"), F.lit(0))))
    recall = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("relevant").cast("double")),
                        F.lit(0.0))
    return per_user.groupBy("region_id").agg(F.count(F.lit(1)).alias("users"),
                                             F.avg(recall).alias("recall"))


def holdout_top_k(labels: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` predicted-liked holdout rows per user (places already visited)."""
    liked = labels.where(F.col("est_rec") == 1)
    ranked = top_k(liked, U, [F.desc(round6("predicted_rating")), F.asc("row_id")], k)
    return ranked.select("region_id", "userID", "rank", "row_id", "itemID", "predicted_rating")


def prediction_matrix(predictions: DataFrame) -> DataFrame:
    """Predictions for rated (user, place) pairs in long form."""
    return predictions.groupBy("region_id", "userID", "itemID").agg(
        F.first("predicted_rating").alias("predicted_rating"),
        F.avg("true_rating").alias("true_mean"),
        F.count(F.lit(1)).alias("n_visits"))
