"""Jobs over the raw visit log: cleaning, reconciliation and the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import composite_rating as rating_expr
from tripwise.functions import n_scores, province as province_expr, score_columns
from tripwise.functions import traveler_id as traveler_expr
from tripwise.operators import prepare as prep
from tripwise.operators.splits import holdout_split
from tripwise.plans import inputs
from tripwise.session import job_dir
from tripwise.sources import store
from tripwise.sources.tables import VISIT_SCHEMA, conform, read_table, read_visits


def filter_visit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits to tourist sites (type codes 1 to 8)."""
    visits = read_visits(spark, data_dir, ("row_id", "region_id", "VISIT_AREA_TYPE_CD"))
    return prep.filter_visit_types(visits)


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist-site visits whose name occurs at least twice in the region."""
    visits = read_visits(spark, data_dir, ("row_id", "region_id", "VISIT_AREA_NM",
                                           "VISIT_AREA_TYPE_CD"))
    kept = prep.filter_min_support(prep.filter_visit_types(visits))
    return kept.select("row_id", "region_id", "VISIT_AREA_NM", "name_rows")


def composite_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit's rating: the mean of its non-null survey scores."""
    visits = read_visits(spark, data_dir, ("row_id",) + score_columns)
    return visits.select("row_id", rating_expr().alias("rating"), n_scores().alias("n_scores"))


def traveler_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit's traveller id (second token of its trip id)."""
    visits = read_visits(spark, data_dir, ("row_id", "TRAVEL_ID"))
    return visits.select("row_id", traveler_expr("TRAVEL_ID").alias("userID"))


def province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit's province (first word of its lot-number address)."""
    visits = read_visits(spark, data_dir, ("row_id", "LOTNO_ADDR"))
    return visits.select("row_id", province_expr("LOTNO_ADDR").alias("SIDO"))


def _supported(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.filter_min_support(prep.filter_visit_types(read_visits(spark, data_dir)))


def modal_name_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest place name at each address."""
    return prep.modal_name_per_address(_supported(spark, data_dir))


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose name reconciliation replaces with their address's modal name."""
    canonical = prep.canonicalize_names(_supported(spark, data_dir))
    return canonical.where("renamed").select("row_id", "region_id", "VISIT_AREA_NM", "itemID")


def shared_address_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used at addresses that carry several names, for review."""
    return prep.shared_address_names(_supported(spark, data_dir))


def preparation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region counts of what each preparation step keeps, renames and nulls."""
    visits = read_visits(spark, data_dir)
    typed = prep.filter_visit_types(visits)
    canonical = prep.canonicalize_names(prep.filter_min_support(typed))
    ratings = canonical.select(
        "row_id", "region_id", traveler_expr("TRAVEL_ID").alias("userID"), "itemID",
        rating_expr().alias("rating"), province_expr("LOTNO_ADDR").alias("SIDO"), "renamed")
    split = holdout_split(ratings)
    per_region_visits = visits.groupBy("region_id").agg(F.count(F.lit(1)).alias("visits"))
    tourist = typed.groupBy("region_id").agg(F.count(F.lit(1)).alias("tourist_rows"))
    rated = ratings.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.sum(F.col("renamed").cast("long")).alias("renamed_rows"),
        F.sum(F.col("rating").isNull().cast("long")).alias("null_ratings"),
        F.sum(F.col("userID").isNull().cast("long")).alias("null_users"),
        F.count_distinct("userID").alias("users"),
        F.count_distinct("itemID").alias("items"))
    held = split.groupBy("region_id").agg(F.sum(F.col("holdout").cast("long")).alias("holdout_rows"))
    zero = F.lit(0).cast("long")
    out = (per_region_visits.join(tourist, "region_id", "left").join(rated, "region_id", "left")
           .join(held, "region_id", "left"))
    cols = ["tourist_rows", "rating_rows", "renamed_rows", "null_ratings", "null_users", "users",
            "items", "holdout_rows"]
    return out.select("region_id", "visits",
                      *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in cols])


def prepare_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    regions=None) -> DataFrame:
    """Prepare the ratings of ``regions`` (all by default) and store them.

    Only the processed regions' partitions of the stored table are replaced.
    Returns the stored table as read back.
    """
    out_dir = out_dir or f"{job_dir(spark, 'prepare_ratings', data_dir)}/ratings"
    visits = read_visits(spark, data_dir)
    if regions:
        visits = visits.where(F.col("region_id").isin(list(regions)))
    store.write_ratings(prep.prepare_ratings(visits), out_dir, regions, whole=not regions)
    return store.read_ratings(spark, out_dir, regions)


def ratings_csv_round_trip(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Export ratings as headed UTF-8 CSV per region and read them back by name."""
    out_dir = out_dir or f"{job_dir(spark, 'ratings_csv_round_trip', data_dir)}/ratings_csv"
    store.write_ratings_csv(inputs.ratings(spark, data_dir), out_dir, whole=True)
    return store.read_ratings_csv(spark, out_dir)


def refresh_region_ratings(spark: SparkSession, data_dir: str, region: str = "G",
                           stale_before: str = "2023-07-01",
                           out_dir: str | None = None) -> DataFrame:
    """Rebuild one region of an existing ratings table from the full log.

    The table is first written from the visits dated before ``stale_before``
    (the state before the log was re-delivered); then ``region`` alone is
    prepared again from every visit and its partition replaced.
    """
    out_dir = out_dir or f"{job_dir(spark, 'refresh_region_ratings', data_dir)}/ratings"
    visits = read_visits(spark, data_dir, None)
    stale = visits.where(F.col("VISIT_START_YMD") < F.lit(stale_before).cast("date"))
    store.write_ratings(prep.prepare_ratings(stale), out_dir, whole=True)
    fresh = visits.where(F.col("region_id") == region)
    store.write_ratings(prep.prepare_ratings(fresh), out_dir, [region])
    return store.read_ratings(spark, out_dir)


# Problems a visit row can have, in the order they are checked.
PROBLEMS = ("no_traveller", "no_place", "no_type", "no_score", "score_out_of_range")


def visit_problem(rating_low: float = 1.0, rating_high: float = 5.0):
    """The first problem of a visit row, or null when it is valid."""
    user = traveler_expr("TRAVEL_ID")
    scores = [F.col(c) for c in score_columns]
    out_of_range = F.lit(False)
    for s in scores:
        out_of_range = out_of_range | F.coalesce((s < rating_low) | (s > rating_high), F.lit(False))
    return (F.when(user.isNull() | (user == ""), F.lit("no_traveller"))
            .when(F.col("VISIT_AREA_NM").isNull()
                  | (F.regexp_replace("VISIT_AREA_NM", r"(?U)\s", "") == ""), F.lit("no_place"))
            .when(F.col("VISIT_AREA_TYPE_CD").isNull(), F.lit("no_type"))
            .when(F.coalesce(*scores).isNull(), F.lit("no_score"))
            .when(out_of_range, F.lit("score_out_of_range")))


def ingest_visits(visits: DataFrame, valid_dir: str, quarantine_dir: str) -> DataFrame:
    """Tag rows with their first problem; store valid rows and the quarantine.

    Both outputs are region-partitioned and replaced on a rerun.  Returns
    row_id, region_id, problem for every input row.
    """
    tagged = visits.withColumn("problem", visit_problem())
    store.write_partitioned(tagged.where(F.col("problem").isNull()).drop("problem"), valid_dir, whole=True)
    store.write_partitioned(tagged.where(F.col("problem").isNotNull()), quarantine_dir, whole=True)
    return tagged.select("row_id", "region_id", "problem")


def ingest_visit_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the visit log with its declared schema and split off a quarantine."""
    out_dir = out_dir or job_dir(spark, "ingest_visit_log", data_dir)
    visits = conform(read_table(spark, data_dir, "visit_area_info"), VISIT_SCHEMA)
    tagged = ingest_visits(visits, f"{out_dir}/visits", f"{out_dir}/quarantine")
    return tagged


def ingest_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per region and ingest outcome ('valid' or the first problem found).

    A monitoring view of the quarantine: how much of each region's log is
    usable, and why the rest is not.
    """
    visits = conform(read_table(spark, data_dir, "visit_area_info"), VISIT_SCHEMA)
    outcome = F.coalesce(visit_problem(), F.lit("valid"))
    return (visits.groupBy("region_id", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
