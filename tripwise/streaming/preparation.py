"""The ratings table of a growing visit log, updated by what each micro-batch changes.

A new visit can change earlier ratings in two ways: a name seen for the second
time lets in the first visit too, and an address can get another modal name.  Rows per
(region, address, name) are kept beside the ratings, so both are found from counts.
Only the ratings concerned are written again.

Every batch writes to folders of its own, from what earlier batches wrote, so a
batch that is run again replaces its own output and changes nothing else.  The
newest row of each visit counts.  Every ``MERGE_EVERY`` batches the tables are written
whole; readers start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import composite_rating, province, traveler_id
from tripwise.operators.prepare import filter_visit_types
from tripwise.session import stored

MERGE_EVERY = 50  # must stay the same for the life of a table
MIN_ROWS = 2  # visits that a name needs
NAME, ADDRESS = ["region_id", "VISIT_AREA_NM"], ["region_id", "LOTNO_ADDR"]
COUNTS = "region_id string, LOTNO_ADDR string, VISIT_AREA_NM string, name_rows bigint"
VISITS = ("row_id bigint, region_id string, userID string, rating double, SIDO string, "
          "VISIT_AREA_NM string, LOTNO_ADDR string")
RATINGS = f"{VISITS}, itemID string"


def _whole_since(batch_id: int) -> int:
    """The last batch up to this one that wrote the tables whole."""
    return batch_id // MERGE_EVERY * MERGE_EVERY


def _before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """A table as the batches before this one left it, changed rows repeated."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    return (table.where(F.col("batch").between(_whole_since(batch_id - 1), batch_id - 1))
            .select(*(column.split()[0] for column in schema.split(", "))))


def _count_names(visits: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows per (region, address, name) ``before`` and ``after`` the new visits."""
    new = visits.groupBy(*ADDRESS, "VISIT_AREA_NM").agg(F.count("*").alias("after"))
    return (earlier.withColumnsRenamed({"name_rows": "before"}).withColumn("after", F.col("before"))
            .unionByName(new.withColumn("before", F.lit(0).cast("bigint")))
            .groupBy(*ADDRESS, "VISIT_AREA_NM").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))


def _modal_names(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Each address's commonest supported name, and whether that replaces another one."""
    def commonest(rows: str, counted):
        return F.min(F.when(counted, F.struct(-F.col(rows), "VISIT_AREA_NM")))["VISIT_AREA_NM"]

    modal = (counts.where("LOTNO_ADDR IS NOT NULL").join(names, NAME).groupBy(*ADDRESS)
             .agg(commonest("after", F.lit(True)).alias("itemID"),
                  commonest("before", ~F.col("is_new") & (F.col("before") > 0)).alias("old")))
    return modal.select(*ADDRESS, "itemID", F.coalesce(F.col("old") != F.col("itemID"), F.lit(False)).alias("replaced"))


def update_ratings(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write what the visits of a micro-batch add to the ratings and change in them."""
    spark, whole = batch.sparkSession, _whole_since(batch_id) == batch_id
    visits = stored(filter_visit_types(batch).where("VISIT_AREA_NM IS NOT NULL").select(
        "row_id", "region_id", traveler_id("TRAVEL_ID").alias("userID"), composite_rating().alias("rating"),
        province("LOTNO_ADDR").alias("SIDO"), "VISIT_AREA_NM", "LOTNO_ADDR"))
    earlier = _before(spark, f"{out_dir}/counts", COUNTS, batch_id)
    waiting = _before(spark, f"{out_dir}/waiting", VISITS, batch_id)
    ratings = _before(spark, f"{out_dir}/ratings", RATINGS, batch_id).drop("itemID")

    counts = stored(_count_names(visits, earlier))
    names = stored(counts.groupBy(*NAME).agg(F.sum("before").alias("b"), F.sum("after").alias("a"))
                   .where(F.col("a") >= MIN_ROWS).select(*NAME, (F.col("b") < MIN_ROWS).alias("is_new")))
    modal = stored(_modal_names(counts, names))

    let_in = visits.join(names, NAME, "left_semi").unionByName(waiting.join(names.where("is_new"), NAME, "left_semi"))
    renamed = ratings if whole else ratings.join(modal.where("replaced"), ADDRESS, "left_semi")
    changed = (let_in.unionByName(renamed.dropDuplicates(["row_id"])).join(modal.drop("replaced"), ADDRESS, "left")
               .withColumn("itemID", F.coalesce("itemID", "VISIT_AREA_NM")))
    left = (visits.unionByName(waiting) if whole else visits).join(names, NAME, "left_anti")
    kept = counts if whole else counts.where("after > before").withColumn("after", F.col("after") - F.col("before"))

    def write(rows: DataFrame, table: str, *by: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
         .parquet(f"{out_dir}/{table}/batch={batch_id}"))

    write(changed, "ratings", "region_id")
    write(left, "waiting")
    write(kept.select(*ADDRESS, "VISIT_AREA_NM", F.col("after").alias("name_rows")), "counts")


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ratings after the last batch: the newest row of each visit."""
    rows = spark.read.schema(f"{RATINGS}, batch bigint").parquet(f"{out_dir}/ratings")
    last = rows.agg(F.max("batch")).first()[0] or 0
    newest = F.max_by(F.struct("userID", "itemID", "rating", "SIDO"), "batch").alias("r")
    return (rows.where(F.col("batch") >= _whole_since(last)).groupBy("row_id", "region_id").agg(newest)
            .select("row_id", "region_id", "r.*"))
