"""Holdout evaluation of the stored regional models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import evaluation as ev
from tripwise.operators.catalog import last_province_per_item
from tripwise.operators.scoring import predict_ratings as predict_op
from tripwise.operators.popularity import list_quality, most_visited_unseen, travellers_with_targets
from tripwise.operators.scoring import ranked_lists, top_k_unseen
from tripwise.plans import inputs
from tripwise.session import ensure_checkpoint_dir, job_dir, stored as keep
from tripwise.sources import store


def evaluate_predictions(ratings: DataFrame, model: DataFrame, users: DataFrame,
                         items: DataFrame) -> DataFrame:
    """Holdout predictions of the modelled regions."""
    from tripwise.operators.splits import holdout_split

    split = holdout_split(ratings)
    return predict_op(split.where(F.col("holdout")), model, users, items)


def labels_for(ratings: DataFrame, model: DataFrame, users: DataFrame,
               items: DataFrame) -> DataFrame:
    return ev.holdout_labels(evaluate_predictions(ratings, model, users, items),
                             last_province_per_item(ratings))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_for(inputs.ratings(spark, data_dir), *inputs.model(spark, data_dir))


def _holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_predictions(inputs.ratings(spark, data_dir), *inputs.model(spark, data_dir))


def holdout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout visits labelled liked and predicted liked."""
    return _labels(spark, data_dir)


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean true and predicted holdout rating per modelled region."""
    return ev.rating_means(_holdout_predictions(spark, data_dir))


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and MAE of the stored model per region."""
    return ev.rating_errors(_holdout_predictions(spark, data_dir))


def relabel_truth_by_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked holdout visits kept only in the traveller's majority province."""
    out = ev.relabel_truth_by_majority(_labels(spark, data_dir))
    return out.select("row_id", "region_id", "userID", "SIDO", "true_rec", "true_rec_major")


def relabel_estimate_by_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same province rule applied to predicted-liked holdout visits."""
    out = ev.relabel_estimate_by_majority(_labels(spark, data_dir))
    return out.select("row_id", "region_id", "userID", "SIDO", "est_rec", "pred_rec")


def _relabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.relabel_truth_by_majority(_labels(spark, data_dir))


def evaluation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each traveller's holdout visits ranked liked first, then by prediction."""
    return ev.evaluation_order(_relabelled(spark, data_dir)).select(
        "row_id", "region_id", "userID", "rank")


def recommended_count_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-liked visits among each traveller's first five in evaluation order."""
    return ev.recommended_count_at_k(_relabelled(spark, data_dir), 5)


def holdout_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-predicted predicted-liked holdout visits per traveller."""
    return ev.holdout_top_k(_labels(spark, data_dir), 5)


def relevant_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of holdout travellers with a liked visit after the province rule."""
    return ev.relevant_user_share(_relabelled(spark, data_dir))


def recall_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-traveller recall at 5 of liked holdout visits."""
    return ev.recall_at_k(_relabelled(spark, data_dir), 5)


def evaluation_report(labels: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per region: errors, means, relevant share, recall@5, listed users.

    ``labels`` (one row per scored holdout visit) feeds every branch;
    callers checkpoint it so the scoring runs once.
    """
    relabelled = ev.relabel_truth_by_majority(labels)
    errors = ev.rating_errors(labels).select("region_id", "rmse", "mae")
    means = ev.rating_means(labels).select("region_id", "mean_true", "mean_predicted")
    share = ev.relevant_user_share(relabelled).select("region_id", "share")
    recall = ev.recall_at_k(relabelled, 5).select("region_id", "recall")
    listed = lists.groupBy("region_id").agg(F.count(F.lit(1)).alias("listed_users"))
    return (errors.join(means, "region_id").join(share, "region_id").join(recall, "region_id")
            .join(listed, "region_id", "left")
            .withColumn("listed_users", F.coalesce(F.col("listed_users"), F.lit(0)).cast("long")))


def evaluate_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the holdout, store one list of up to five liked places per traveller.

    Also stores the per-region report (recall at 5, relevant share, errors)
    beside the lists.
    """
    out_dir = out_dir or job_dir(spark, "evaluate_holdout", data_dir)
    ensure_checkpoint_dir(spark)
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    predictions = evaluate_predictions(ratings, model, users, items)
    labels = ev.holdout_labels(predictions, last_province_per_item(ratings)).checkpoint(eager=True)
    lists = ranked_lists(ev.holdout_top_k(labels, 5), ["region_id", "userID"])
    store.write_partitioned(lists, f"{out_dir}/lists", whole=True)
    stored = store.read_partitioned(spark, f"{out_dir}/lists")
    store.write_partitioned(evaluation_report(labels, stored), f"{out_dir}/report", whole=True)
    return stored.select("region_id", "userID", "recommendation")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation report of every modelled region."""
    ensure_checkpoint_dir(spark)
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    predictions = evaluate_predictions(ratings, model, users, items)
    labels = ev.holdout_labels(predictions, last_province_per_item(ratings)).checkpoint(eager=True)
    lists = ranked_lists(ev.holdout_top_k(labels, 5), ["region_id", "userID"])
    return evaluation_report(labels, lists).select(
        "region_id", "rmse", "mae", "mean_true", "mean_predicted", "share", "recall", "listed_users")


def compare_with_popularity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Whether each region's model finds the places travellers went to, beside a list of the most visited ones."""
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    travellers = keep(travellers_with_targets(ratings)
                      .join(F.broadcast(model.select("region_id")), "region_id", "left_semi"))
    catalog = ratings.select("region_id", "itemID").distinct()
    scored = top_k_unseen(travellers.drop("targets"), catalog, model, users, items, k)
    popular = most_visited_unseen(travellers, ratings, k)
    lists = keep(scored.select(F.lit("model").alias("recommender"), "region_id", "userID", "itemID")
                 .unionByName(popular.withColumn("recommender", F.lit("popular"))))
    return list_quality(travellers, lists)
