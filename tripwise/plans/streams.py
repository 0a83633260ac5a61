"""Streaming jobs over the survey tables folder.

Each reads its table in ``data_dir`` as a stream and keeps its outputs
and checkpoints in the job's folder, so a rerun resumes instead of redoing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.plans import inputs
from tripwise.session import job_dir
from tripwise.sources import store
from tripwise.sources.tables import table_path
from tripwise.streaming import jobs


def _source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder to watch for a table's files and a pattern for their names.

    A table is a folder of part files, or a single file among those of other tables.
    """
    path = table_path(data_dir, table)
    return (path, None) if inputs.is_folder(spark, path) else (data_dir, f"{table}.parquet")


def stream_ingest_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid visits of the streamed log; problem rows go to a quarantine folder."""
    out = job_dir(spark, "stream_ingest_visit_log", data_dir)
    source, pattern = _source(spark, data_dir, "visit_area_info")
    return jobs.stream_ingest_visit_log(spark, source, out, pattern)


def stream_place_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running visit and traveller counts per raw place name."""
    out = job_dir(spark, "stream_place_visit_counts", data_dir)
    source, pattern = _source(spark, data_dir, "visit_area_info")
    return jobs.stream_place_visit_counts(spark, source, out, pattern)


def stream_prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table maintained from the streamed visit log."""
    out = job_dir(spark, "stream_prepare_ratings", data_dir)
    source, pattern = _source(spark, data_dir, "visit_area_info")
    return jobs.stream_prepare_ratings(spark, source, out, pattern)


def stream_hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request counts per region label from the request stream."""
    out = job_dir(spark, "stream_hourly_request_counts", data_dir)
    source, pattern = _source(spark, data_dir, "recommend_requests")
    return jobs.stream_hourly_request_counts(spark, source, out, pattern)


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to streamed requests against the stored ratings and models."""
    out = job_dir(spark, "stream_answer_requests", data_dir)
    ratings_dir = f"{out}/ratings"
    store.write_ratings(inputs.ratings(spark, data_dir), ratings_dir)
    ratings = store.read_ratings(spark, ratings_dir)
    source, pattern = _source(spark, data_dir, "recommend_requests")
    return jobs.stream_answer_requests(spark, source, ratings, inputs.model(spark, data_dir),
                                       out, pattern)
