"""Jobs that fit, validate and tune models from the raw visit log."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import catalog as cat
from tripwise.operators import scoring
from tripwise.operators.backtest import backtest
from tripwise.operators.evaluation import rating_errors
from tripwise.operators.model import (BIAS_ONLY_REG, NOTEBOOK_SETTINGS, FactorSettings,
                                      fit_biases, fit_factor_model as fit_model, model_tables,
                                      score_with_terms)
from tripwise.operators.splits import assign_folds, holdout_split, rated_rows
from tripwise.operators.tuning import (NOTEBOOK_GRID, TRAINER_GRID, cross_validate_settings,
                                       grid_search, settings_table)
from tripwise.plans import inputs
from tripwise.plans.serving import recommend_all
from tripwise.session import job_dir, stored
from tripwise.sources import store
from tripwise.sources.tables import read_table, read_visits, table_path

BIAS_ONLY = FactorSettings(0, 0, 0.0, BIAS_ONLY_REG, BIAS_ONLY_REG, BIAS_ONLY_REG)


def _model_rows(glob: DataFrame, terms: DataFrame, with_factors: bool) -> DataFrame:
    g = glob.select("region_id", F.lit("global").alias("kind"), F.lit("").alias("id"),
                    F.col("mu").alias("bias"))
    t = terms.select("region_id", "kind", "id", "bias")
    if with_factors:
        g = g.withColumn("factors", F.array().cast("array<float>"))
        t = terms.select("region_id", "kind", "id", "bias", "factors")
    return g.unionByName(t)


def fit_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and ridge-regularized user and place biases per region."""
    glob, terms = fit_biases(inputs.training(spark, data_dir))
    return _model_rows(glob, terms, with_factors=False)


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the training mean and of the bias-only model."""
    split = inputs.split(spark, data_dir)
    glob, terms = fit_biases(split.where(~F.col("holdout")))
    hold = split.where(F.col("holdout"))
    scored = (score_with_terms(hold, glob, terms)
              .join(glob.select("region_id", "mu"), "region_id"))
    e_mean = F.col("mu") - F.col("rating")
    e_bias = F.col("predicted_rating") - F.col("rating")
    return scored.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(e_mean * e_mean)).alias("rmse_mean"), F.avg(F.abs(e_mean)).alias("mae_mean"),
        F.sqrt(F.avg(e_bias * e_bias)).alias("rmse_bias"), F.avg(F.abs(e_bias)).alias("mae_bias"))


def bias_model_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five unvisited places per traveller under the bias-only model."""
    ratings = inputs.ratings(spark, data_dir)
    glob, terms = fit_biases(holdout_split(ratings).where(~F.col("holdout")))
    model, users, items = model_tables(
        glob, terms.withColumn("factors", F.lit(None).cast("array<float>")), BIAS_ONLY)
    targets = cat.user_seen_lists(ratings)
    catalog = ratings.select("region_id", "itemID").distinct()
    return scoring.top_k_unseen(targets, catalog, model, users, items, 5)


def fit_factor_model(spark: SparkSession, data_dir: str,
                     settings: FactorSettings = NOTEBOOK_SETTINGS) -> DataFrame:
    """The biased factor model per region with fixed settings."""
    glob, terms = fit_model(inputs.training(spark, data_dir), settings)
    return _model_rows(glob, terms, with_factors=True)


def cross_validate(spark: SparkSession, data_dir: str,
                   settings: FactorSettings = NOTEBOOK_SETTINGS, k: int = 10) -> DataFrame:
    """Ten-fold cross-validated errors of the fixed settings, per region and fold."""
    rated = assign_folds(rated_rows(inputs.ratings(spark, data_dir)), ks=(k,))
    folds = cross_validate_settings(rated, [settings], f"fold_{k}", k)
    return folds.select("region_id", "fold", "n_test", "rmse", "mae")


def backtest_by_quarter(spark: SparkSession, data_dir: str,
                        settings: FactorSettings = NOTEBOOK_SETTINGS) -> DataFrame:
    """Errors in each quarter of models trained on the visits before it, refitted and not."""
    day = F.col("VISIT_START_YMD")
    quarters = read_visits(spark, data_dir, ("row_id", "VISIT_START_YMD")).select(
        "row_id", (F.year(day) * 4 + F.quarter(day) - 1).alias("fold"))
    tested = backtest(rated_rows(inputs.ratings(spark, data_dir)).join(quarters, "row_id"), settings)
    first_day = F.make_date(F.floor(F.col("fold") / 4).cast("int"), F.col("fold") % 4 * 3 + 1, F.lit(1))
    return tested.select("region_id", first_day.alias("quarter"), *tested.columns[2:])


def _grid(spark: SparkSession, rated: DataFrame, grid, k: int) -> DataFrame:
    rated = assign_folds(rated, ks=(k,))
    result = grid_search(rated, grid, f"fold_{k}", k)
    return result.join(F.broadcast(settings_table(spark, grid)), "setting")


def grid_search_trainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short grid of 16 settings, 3-fold cross-validated on all rated visits."""
    rated = rated_rows(inputs.ratings(spark, data_dir))
    out = _grid(spark, rated, TRAINER_GRID, 3)
    return out.select("region_id", "n_factors", "n_epochs", "lr_all", "reg_all", "mean_rmse",
                      "mean_mae", "best")


def grid_search_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide grid of 96 settings, 5-fold cross-validated."""
    rated = rated_rows(inputs.ratings(spark, data_dir))
    out = _grid(spark, rated, NOTEBOOK_GRID, 5)
    return out.select("region_id", "n_factors", "n_epochs", "lr_all", "reg_all", "reg_bu", "reg_bi",
                      "mean_rmse", "mean_mae", "best")


def train_regions(spark: SparkSession, ratings: DataFrame, out_dir: str, grid=TRAINER_GRID,
                  k: int = 3) -> DataFrame:
    """Prepare, tune and train the regions present in ``ratings``.

    Stores the ratings, tunes over ``grid`` by k-fold cross-validation on
    all rated rows, fits the best setting of each region on its training
    split and stores the model.  Only these regions' stored partitions are
    replaced.  Returns one summary row per region.
    """
    regions = [r[0] for r in ratings.select("region_id").distinct().collect()]
    store.write_ratings(ratings, f"{out_dir}/ratings", regions)
    # The split is kept for this run, since a later run may replace the stored files.
    split = stored(holdout_split(store.read_ratings(spark, f"{out_dir}/ratings", regions)))
    tuned = _grid(spark, split.drop("holdout"), grid, k).where("best").checkpoint(eager=True)
    chosen = {r["region_id"]: (r["setting"], r["mean_rmse"]) for r in tuned.collect()}
    train = split.where(~F.col("holdout"))
    summaries = [(region, grid[best], cv_rmse) for region, (best, cv_rmse) in sorted(chosen.items())]
    # Regions with the same setting are fitted together.
    for settings in dict.fromkeys(settings for _, settings, _ in summaries):
        same = [region for region, own, _ in summaries if own == settings]
        glob, terms = fit_model(train.where(F.col("region_id").isin(same)), settings)
        store.write_model(*model_tables(glob, terms, settings), f"{out_dir}/model", same)
    model, users, items = store.read_model(spark, f"{out_dir}/model", regions)
    hold = split.where(F.col("holdout"))
    errors = rating_errors(scoring.predict_ratings(hold, model, users, items))
    counts = split.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.sum((~F.col("holdout")).cast("long")).alias("n_train"),
        F.sum(F.col("holdout").cast("long")).alias("n_holdout"))
    chosen_rows = spark.createDataFrame(
        [(r, s.n_factors, s.n_epochs, s.lr_all, s.reg_all, float(cv)) for r, s, cv in summaries],
        "region_id string, n_factors int, n_epochs int, lr_all double, reg_all double, "
        "cv_rmse double")
    return (counts.join(chosen_rows, "region_id")
            .join(errors.select("region_id", F.col("rmse").alias("holdout_rmse")), "region_id", "left")
            .select("region_id", "n_rated", "n_train", "n_holdout", "n_factors", "n_epochs",
                    "lr_all", "reg_all", "cv_rmse", "holdout_rmse"))


def train_region_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        grid=TRAINER_GRID) -> DataFrame:
    """Prepare, store, tune, fit and store the model of every region."""
    out_dir = out_dir or job_dir(spark, "train_region_models", data_dir)
    summary = train_regions(spark, inputs.ratings(spark, data_dir), out_dir, grid)
    return summary.checkpoint(eager=True)


def retrain_one_region(spark: SparkSession, data_dir: str, region: str = "F",
                       out_dir: str | None = None, grid=TRAINER_GRID) -> DataFrame:
    """Train again for ``region`` alone.

    ``out_dir`` may hold the models that ``train_region_models`` stored; only
    the partitions of ``region`` are replaced there.
    """
    out_dir = out_dir or job_dir(spark, "retrain_one_region", data_dir)
    ratings = inputs.ratings(spark, data_dir)
    summary = train_regions(spark, ratings.where(F.col("region_id") == region), out_dir, grid)
    return summary.checkpoint(eager=True)


def _release(stored_rows: DataFrame, candidate: DataFrame, promoted: list[str]) -> DataFrame:
    """A table's rows with those of promoted regions replaced by the candidate's."""
    kept = stored_rows.where(~F.col("region_id").isin(promoted)) if promoted else stored_rows
    new = candidate.where(F.col("region_id").isin(promoted)) if promoted else candidate.where("false")
    return kept.unionByName(new.select([F.col(f.name).cast(f.dataType) for f in stored_rows.schema.fields]))


def promote_better_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          settings: FactorSettings = NOTEBOOK_SETTINGS) -> DataFrame:
    """Fit new regional models and publish each that beats the current one on the same holdout.

    A release is a new folder in ``out_dir`` with the tables ``svd_users``,
    ``svd_items`` and, written last, ``svd_model``.  It holds the new rows of
    promoted regions and the current rows of all others, so a reader of the
    latest complete release never sees half a model, and jobs can read their
    model from it.  The current models are those of the latest release in
    ``out_dir``, or of ``data_dir`` where there is none yet; without ``out_dir``
    every run publishes to a folder of its own.
    """
    out_dir = out_dir or f"{job_dir(spark, 'promote_better_models', data_dir)}/{uuid.uuid4().hex}"
    current = inputs.latest_release(spark, out_dir) or data_dir
    split = stored(inputs.split(spark, data_dir))
    glob, terms = fit_model(split.where("NOT holdout"), settings)
    candidate = model_tables(glob, terms, settings)
    held = split.where("holdout")
    new, old = (rating_errors(scoring.predict_ratings(held, *tables)).select("region_id", F.col("rmse").alias(name))
                for tables, name in ((candidate, "candidate_rmse"), (inputs.model(spark, current), "current_rmse")))
    known = read_table(spark, current, "svd_model").select("region_id", F.lit(True).alias("known"))
    counts = (split.groupBy("region_id").agg(F.count(F.when(F.col("holdout"), 1)).alias("n_holdout"))
              .join(F.broadcast(glob.select("region_id")), "region_id", "left_semi"))
    report = stored(counts.join(old, "region_id", "left").join(new, "region_id", "left")
                    .join(known, "region_id", "left")
                    .select("region_id", "n_holdout", "current_rmse", "candidate_rmse",
                            (F.col("known").isNull() | F.coalesce(F.expr("candidate_rmse < current_rmse"), F.lit(False)))
                            .alias("promoted")))
    promoted = [r["region_id"] for r in report.where("promoted").select("region_id").collect()]

    model, users, items = candidate
    now = datetime.now(timezone.utc)
    release = f"{out_dir}/{now:%Y%m%dT%H%M%S%f}"
    for name, rows in (("svd_users", users.withColumnRenamed("userID", "user_id")),
                       ("svd_items", items.withColumnRenamed("itemID", "item_id")),
                       ("svd_model", model.withColumn("trained_at", F.lit(now)))):
        _release(read_table(spark, current, name), rows, promoted).write.parquet(table_path(release, name))
    return report


def train_and_recommend_all(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            settings: FactorSettings = NOTEBOOK_SETTINGS) -> DataFrame:
    """Fit every region's model from the raw log and recommend for every traveller."""
    out_dir = out_dir or job_dir(spark, "train_and_recommend_all", data_dir)
    ratings = inputs.ratings(spark, data_dir)
    glob, terms = fit_model(holdout_split(ratings).where(~F.col("holdout")), settings)
    model, users, items = model_tables(glob, terms, settings)
    store.write_model(model, users, items, f"{out_dir}/model", whole=True)
    model, users, items = store.read_model(spark, f"{out_dir}/model")
    recs = recommend_all(ratings, model, users, items)
    store.write_partitioned(recs, f"{out_dir}/recommendations", whole=True)
    return store.read_partitioned(spark, f"{out_dir}/recommendations").select(
        "region_id", "userID", "rank", "itemID", "SIDO", "score")


def regional_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          grid=NOTEBOOK_GRID, settings: FactorSettings = NOTEBOOK_SETTINGS,
                          cv_folds: int = 10, tune_folds: int = 5) -> DataFrame:
    """The whole run for every region, as one report row per region.

    Prepares and stores the ratings; tunes over ``grid`` by ``tune_folds``-fold
    cross-validation; fits ``settings`` on the training split and stores the
    model; cross-validates ``settings`` over ``cv_folds`` folds; evaluates the
    holdout (lists stored per region) and stores recommendations for every
    traveller.  Columns: region_id, the best grid setting and its mean RMSE,
    the fixed settings' fold RMSE/MAE (mean and population standard
    deviation), holdout RMSE/MAE, relevant share, recall at 5, listed and
    recommended travellers.
    """
    from tripwise.operators import evaluation as ev
    from tripwise.operators.catalog import last_province_per_item
    from tripwise.plans.evaluation import evaluation_report

    out_dir = out_dir or job_dir(spark, "regional_model_report", data_dir)
    ratings = inputs.ratings(spark, data_dir)
    store.write_ratings(ratings, f"{out_dir}/ratings", whole=True)
    ratings = store.read_ratings(spark, f"{out_dir}/ratings")
    rated = rated_rows(ratings)
    tuned = (_grid(spark, rated, grid, tune_folds).where("best")
             .select("region_id", F.col("n_factors").alias("best_n_factors"),
                     F.col("n_epochs").alias("best_n_epochs"), F.col("lr_all").alias("best_lr_all"),
                     F.col("reg_all").alias("best_reg_all"), F.col("reg_bu").alias("best_reg_bu"),
                     F.col("reg_bi").alias("best_reg_bi"), F.col("mean_rmse").alias("best_cv_rmse"))
             .checkpoint(eager=True))
    split = holdout_split(ratings)
    glob, terms = fit_model(split.where(~F.col("holdout")), settings)
    model, users, items = model_tables(glob, terms, settings)
    store.write_model(model, users, items, f"{out_dir}/model", whole=True)
    model, users, items = store.read_model(spark, f"{out_dir}/model")
    folded = assign_folds(rated, ks=(cv_folds,))
    cv = (cross_validate_settings(folded, [settings], f"fold_{cv_folds}", cv_folds)
          .groupBy("region_id").agg(F.avg("rmse").alias("cv_rmse"), F.stddev_pop("rmse").alias("cv_rmse_std"),
                                    F.avg("mae").alias("cv_mae"), F.stddev_pop("mae").alias("cv_mae_std"))
          .checkpoint(eager=True))
    predictions = scoring.predict_ratings(split.where(F.col("holdout")), model, users, items)
    labels = ev.holdout_labels(predictions, last_province_per_item(ratings)).checkpoint(eager=True)
    lists = scoring.ranked_lists(ev.holdout_top_k(labels, 5), ["region_id", "userID"])
    store.write_partitioned(lists, f"{out_dir}/holdout_lists", whole=True)
    lists = store.read_partitioned(spark, f"{out_dir}/holdout_lists")
    report = evaluation_report(labels, lists).checkpoint(eager=True)
    store.write_partitioned(recommend_all(ratings, model, users, items), f"{out_dir}/recommendations",
                            whole=True)
    recommended = (store.read_partitioned(spark, f"{out_dir}/recommendations")
                   .groupBy("region_id").agg(F.count_distinct("userID").alias("recommended_users")))
    return (tuned.join(cv, "region_id", "full")
            .join(report.select("region_id", F.col("rmse").alias("holdout_rmse"),
                                F.col("mae").alias("holdout_mae"), "share", "recall", "listed_users"),
                  "region_id", "full")
            .join(recommended, "region_id", "left"))
