"""Streaming versions of ingest, preparation, place counts, hourly request counts
and request answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import traveler_id
from tripwise.operators import requests as req
from tripwise.plans.preparation import visit_problem
from tripwise.session import unsorted_writes
from tripwise.sources.tables import PREPARE_COLUMNS, REQUEST_SCHEMA, VISIT_SCHEMA, conform
from tripwise.streaming.preparation import current_ratings, update_ratings

INGEST_COLUMNS = ("row_id", "region_id", "TRAVEL_ID", "VISIT_AREA_NM", "VISIT_START_YMD",
                  "LOTNO_ADDR", "VISIT_AREA_TYPE_CD", "DGSTFN", "REVISIT_INTENTION",
                  "RCMDTN_INTENTION")


def stream_table(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                 files_per_trigger: int = 1_000) -> DataFrame:
    """A folder of Parquet files as a stream with a declared schema.

    Files are taken in arrival order, at most ``files_per_trigger`` per micro-batch.
    The schema of the files present is checked first, so a missing or
    mistyped column fails the job instead of streaming nulls.
    """
    reader = spark.read
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
        stream = stream.option("pathGlobFilter", file_glob)
    conform(reader.parquet(source_dir), schema)
    return stream.parquet(source_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(visits: DataFrame, out_dir: str) -> None:
    """Split a visit stream into valid rows and a quarantine, exactly once.

    Two file-sink queries share the source; each sink's commit log makes its
    output exactly-once across restarts from ``<out_dir>/_checkpoints``.
    """
    tagged = visits.withColumn("problem", visit_problem())
    with unsorted_writes(visits.sparkSession):  # each query keeps the settings it started with
        valid = (tagged.where(F.col("problem").isNull()).drop("problem")
                 .writeStream.format("parquet").partitionBy("region_id")
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/visits")
                 .trigger(availableNow=True).start(f"{out_dir}/visits"))
        quarantine = (tagged.where(F.col("problem").isNotNull())
                      .writeStream.format("parquet").partitionBy("region_id")
                      .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
                      .trigger(availableNow=True).start(f"{out_dir}/quarantine"))
    _run(valid)
    _run(quarantine)


def stream_ingest_visit_log(spark: SparkSession, source_dir: str, out_dir: str,
                            file_glob: str | None = None) -> DataFrame:
    """Ingest the visit files under ``source_dir``; returns the valid-visit table."""
    visits = stream_table(spark, source_dir, VISIT_SCHEMA, file_glob)
    ingest_stream(visits, out_dir)
    return spark.read.parquet(f"{out_dir}/visits").select(*INGEST_COLUMNS)


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


def stream_place_visit_counts(spark: SparkSession, source_dir: str, out_dir: str,
                              file_glob: str | None = None) -> DataFrame:
    """Running visit and traveller counts per raw place name.

    Each micro-batch is reduced to (region, name, traveller) partials and
    written under its batch id (a rerun of a batch replaces its folder).
    The counts are an aggregate over the partials, so distinct travellers
    stay exact without holding a set per place in streaming state.
    """
    visits = stream_table(spark, source_dir, VISIT_SCHEMA, file_glob)
    partials_dir = f"{out_dir}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.where(F.col("VISIT_AREA_NM").isNotNull())
                   .withColumn("userID", traveler_id("TRAVEL_ID"))
                   .groupBy("region_id", "VISIT_AREA_NM", "userID")
                   .agg(F.count(F.lit(1)).alias("visits"),
                        F.min("VISIT_START_YMD").alias("first_date"),
                        F.max("VISIT_START_YMD").alias("last_date")))
        partial.write.mode("overwrite").parquet(_batch_dir(partials_dir, batch_id))

    _run(visits.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/partials")
         .trigger(availableNow=True).start())
    return place_visit_counts(spark.read.parquet(partials_dir))


def place_visit_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("region_id", "VISIT_AREA_NM").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.count_distinct("userID").alias("travellers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))


def stream_hourly_request_counts(spark: SparkSession, source_dir: str, out_dir: str,
                                 file_glob: str | None = None,
                                 lateness: str = "3 days") -> DataFrame:
    """Hourly request counts per region label, late requests in their own hour.

    A watermark of ``lateness`` bounds the state: an hour is final once
    requests more than ``lateness`` later have arrived.  Each batch's
    updated counts go to a changelog under its batch id; the table is the
    latest count of every (label, hour).
    """
    requests = stream_table(spark, source_dir, REQUEST_SCHEMA, file_glob)
    counts = (requests.withWatermark("requested_at", lateness)
              .groupBy("region", F.window("requested_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_requests"),
                   F.sum(F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), 1)
                         .otherwise(0)).cast("long").alias("n_default_user")))
    log_dir = f"{out_dir}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("region", F.col("w.start").alias("hour"), "n_requests", "n_default_user",
                      F.lit(batch_id).cast("long").alias("version"))
         .write.mode("overwrite").parquet(_batch_dir(log_dir, batch_id)))

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/changes")
         .trigger(availableNow=True).start())
    changes = spark.read.parquet(log_dir)
    latest = changes.groupBy("region", "hour").agg(
        F.max_by(F.struct("n_requests", "n_default_user"), "version").alias("c"))
    return latest.select("region", "hour", "c.n_requests", "c.n_default_user")


def stream_answer_requests(spark: SparkSession, source_dir: str, ratings: DataFrame,
                           model_tables, out_dir: str, file_glob: str | None = None) -> DataFrame:
    """Answer requests as they arrive against fixed ratings and models.

    Each micro-batch is answered with the batch job's logic and written
    under its batch id, keyed by request_id.
    """
    model, users, items = model_tables
    requests = stream_table(spark, source_dir, REQUEST_SCHEMA, file_glob)
    answers_dir = f"{out_dir}/answers"
    rating_regions = ratings.select("region_id").distinct()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = req.resolve_requests(batch, model, rating_regions)
        answered = req.answer_requests(resolved, ratings, model, users, items)
        answered.write.mode("overwrite").parquet(_batch_dir(answers_dir, batch_id))

    _run(requests.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/answers")
         .trigger(availableNow=True).start())
    return spark.read.parquet(answers_dir).select("request_id", "recommendations", "error")


def stream_prepare_ratings(spark: SparkSession, source_dir: str, out_dir: str,
                           file_glob: str | None = None, files_per_trigger: int = 1_000) -> DataFrame:
    """Keep the ratings table current as visit rows stream in.

    Name support and modal names depend on every row of a region.  Each
    micro-batch adds its rows to stored counts and rewrites only the earlier
    ratings that they change; see ``preparation``.
    """
    visits = stream_table(spark, source_dir, VISIT_SCHEMA, file_glob, files_per_trigger).select(*PREPARE_COLUMNS)
    _run(visits.writeStream.foreachBatch(lambda batch, batch_id: update_ratings(batch, batch_id, f"{out_dir}/prepared_log"))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/prepared_log")
         .trigger(availableNow=True).start())
    return current_ratings(spark, f"{out_dir}/prepared_log")
