"""Jobs that score and rank with the stored regional models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import clip_rating, round6
from tripwise.operators import catalog as cat
from tripwise.operators import requests as req
from tripwise.operators import scoring, trips
from tripwise.operators.evaluation import prediction_matrix as prediction_matrix_op
from tripwise.operators.geography import median_positions
from tripwise.operators.newcomers import fit_new_travellers
from tripwise.operators.places import explain_by_liked_places, similar_places as similar_places_op
from tripwise.operators.splits import rated_rows
from tripwise.plans import inputs
from tripwise.session import job_dir, stored
from tripwise.sources import store
from tripwise.sources.tables import read_visits

# Province the narrowed ranking keeps candidates in.
PROVINCE = "경기"


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated visit of a modelled region scored by its stored model."""
    model, users, items = inputs.model(spark, data_dir)
    return scoring.predict_ratings(inputs.split(spark, data_dir), model, users, items)


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of rated (user, place) pairs in long form."""
    return prediction_matrix_op(predict_ratings(spark, data_dir))


def _top_unseen(spark: SparkSession, data_dir: str, catalog: DataFrame | None = None,
                k: int = 5, model_tables=None) -> DataFrame:
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = model_tables or inputs.model(spark, data_dir)
    targets = cat.user_seen_lists(ratings)
    catalog = catalog if catalog is not None else ratings.select("region_id", "itemID").distinct()
    return scoring.top_k_unseen(targets, catalog, model, users, items, k)


def top5_unseen_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scored unvisited places of every traveller."""
    return _top_unseen(spark, data_dir)


def top5_unseen_in_province(spark: SparkSession, data_dir: str,
                            province: str = PROVINCE) -> DataFrame:
    """The five best unvisited places per traveller among places in ``province``."""
    ratings = inputs.ratings(spark, data_dir)
    in_province = (ratings.where(F.col("SIDO") == F.lit(province))
                   .select("region_id", "itemID").distinct())
    return _top_unseen(spark, data_dir, catalog=in_province)


def attach_provinces_to(ranked: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every province of each ranked place: a place in two provinces gives two rows."""
    provinces = cat.item_provinces(ratings).select("region_id", "itemID", "SIDO")
    return ranked.join(provinces, ["region_id", "itemID"], "inner")


def attach_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 rows with every province their place appears in."""
    ranked = top5_unseen_per_user(spark, data_dir)
    out = attach_provinces_to(ranked, inputs.ratings(spark, data_dir))
    return out.select("region_id", "userID", "rank", "itemID", "SIDO")


def narrow_to_majority(with_provinces: DataFrame) -> DataFrame:
    """Keep each user's rows in their majority province (all rows if none).

    The majority is the non-null province with most rows; ties go to the
    best rank, then the smaller province.  Removed places are not replaced.
    """
    major = cat.majority_province(with_provinces, ["region_id", "userID"], "rank")
    return (with_provinces.join(major.select("region_id", "userID", "majority"),
                                ["region_id", "userID"], "left")
            .where(F.col("majority").isNull() | (F.col("SIDO") == F.col("majority")))
            .drop("majority"))


def recommend_all(ratings: DataFrame, model: DataFrame, users: DataFrame, items: DataFrame,
                  k: int = 5) -> DataFrame:
    """Top ``k`` unseen places of every traveller, narrowed to their majority province."""
    targets = cat.user_seen_lists(ratings)
    catalog = ratings.select("region_id", "itemID").distinct()
    # At most k rows for each traveller, used twice below but scored once.
    ranked = stored(scoring.top_k_unseen(targets, catalog, model, users, items, k))
    narrowed = narrow_to_majority(attach_provinces_to(ranked, ratings))
    return narrowed.select("region_id", "userID", "rank", "itemID", "SIDO", "score")


def recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations for every traveller, stored partitioned by region."""
    out_dir = out_dir or f"{job_dir(spark, 'recommend_all_users', data_dir)}/recommendations"
    model, users, items = inputs.model(spark, data_dir)
    recs = recommend_all(inputs.ratings(spark, data_dir), model, users, items)
    store.write_partitioned(recs, out_dir, whole=True)
    return store.read_partitioned(spark, out_dir).select(
        "region_id", "userID", "rank", "itemID", "SIDO", "score")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation with its reason: the most similar place that the traveller liked."""
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    recs = recommend_all(ratings, model, users, items)
    return explain_by_liked_places(recs, rated_rows(ratings), items)


def cold_start_top5(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """What each modelled region recommends to a traveller it has never seen."""
    ratings = inputs.ratings(spark, data_dir)
    model, _, items = inputs.model(spark, data_dir)
    catalog = ratings.select("region_id", "itemID").distinct()
    scored = (catalog.join(F.broadcast(scoring.model_scale(model)), "region_id")
              .join(items.select("region_id", "itemID", "bias"), ["region_id", "itemID"], "left")
              .withColumn("score", clip_rating(F.col("mu") + F.coalesce(F.col("bias"), F.lit(0.0)),
                                               F.col("rating_min"), F.col("rating_max"))))
    ranked = scoring.top_k(scored, ["region_id"], [F.desc(round6("score")), F.asc("itemID")], k)
    return ranked.select("region_id", "rank", "itemID", "score")


def recommend_new_travellers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The best unvisited places of travellers who rated places since their model was fitted."""
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    fitted = stored(fit_new_travellers(rated_rows(ratings), model, users, items))
    seen = cat.user_seen_lists(ratings.join(fitted, ["region_id", "userID"], "left_semi"))
    catalog = ratings.select("region_id", "itemID").distinct()
    return scoring.top_k_unseen(seen, catalog, model, fitted, items, k)


def similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five places of similar taste for every place that a regional model knows."""
    return similar_places_op(inputs.model(spark, data_dir)[2])


def plan_day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A day trip for every traveller: their best unvisited place and up to four good ones nearby."""
    ratings = inputs.ratings(spark, data_dir)
    positions = median_positions(ratings.join(read_visits(spark, data_dir, ("row_id", "X_COORD", "Y_COORD")), "row_id"))
    return trips.plan_day_trips(cat.user_seen_lists(ratings), positions, *inputs.model(spark, data_dir))


def _resolved(spark: SparkSession, data_dir: str, ratings: DataFrame) -> DataFrame:
    model, _, _ = inputs.model(spark, data_dir)
    return req.resolve_requests(inputs.requests(spark, data_dir), model,
                                ratings.select("region_id"))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's region, user and error."""
    resolved = _resolved(spark, data_dir, inputs.ratings(spark, data_dir))
    return resolved.select("request_id", "region_id", "user", "error")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places each requesting traveller has already visited in the requested region."""
    ratings = inputs.ratings(spark, data_dir)
    return req.user_history(_resolved(spark, data_dir, ratings), ratings)


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    resolved = _resolved(spark, data_dir, ratings)
    return req.answer_requests(resolved, ratings, model, users, items)


def answer_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the whole request table; the answers are stored keyed by request_id."""
    out_dir = out_dir or f"{job_dir(spark, 'answer_requests', data_dir)}/answers"
    answers(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct users per region label and outcome."""
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    resolved = _resolved(spark, data_dir, ratings)
    answered = req.answer_requests(resolved, ratings, model, users, items)
    outcome = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(F.size("recommendations") > 0, F.lit("ok"))
               .otherwise(F.lit("empty")))
    return (answered.join(resolved.select("request_id", "region", "user"), "request_id")
            .withColumn("outcome", outcome)
            .groupBy("region", "outcome")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("user").alias("n_users")))


def cold_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelled region: places and travellers the model lacks, and unused model entries."""
    ratings = inputs.ratings(spark, data_dir)
    model, users, items = inputs.model(spark, data_dir)
    regions = model.select("region_id").distinct()
    catalog = ratings.select("region_id", "itemID").distinct()
    travellers = ratings.where(F.col("userID").isNotNull()).select("region_id", "userID").distinct()
    mi = items.select("region_id", "itemID").withColumn("_m", F.lit(1))
    mu = users.select("region_id", "userID").withColumn("_m", F.lit(1))
    item_side = (catalog.withColumn("_c", F.lit(1)).join(mi, ["region_id", "itemID"], "full")
                 .groupBy("region_id").agg(
                     F.count("_c").alias("items"),
                     F.sum(F.when(F.col("_c").isNotNull() & F.col("_m").isNull(), 1).otherwise(0))
                     .alias("cold_items"),
                     F.sum(F.when(F.col("_c").isNull(), 1).otherwise(0)).alias("model_only_items")))
    user_side = (travellers.withColumn("_c", F.lit(1)).join(mu, ["region_id", "userID"], "full")
                 .groupBy("region_id").agg(
                     F.count("_c").alias("users"),
                     F.sum(F.when(F.col("_c").isNotNull() & F.col("_m").isNull(), 1).otherwise(0))
                     .alias("cold_users"),
                     F.sum(F.when(F.col("_c").isNull(), 1).otherwise(0)).alias("model_only_users")))
    out = regions.join(item_side, "region_id", "left").join(user_side, "region_id", "left")
    cols = ["items", "cold_items", "model_only_items", "users", "cold_users", "model_only_users"]
    return out.select("region_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in cols])
