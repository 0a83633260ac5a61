"""Streaming jobs: several micro-batches, a stop and a restart, and the final
tables equal the batch results."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tripwise.operators.prepare import prepare_ratings
from tripwise.plans.preparation import visit_problem
from tripwise.sources.tables import VISIT_SCHEMA, REQUEST_SCHEMA, conform
from tripwise.streaming import jobs, preparation


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The sf0.001 visit log and requests cut into row_id-ordered files."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = {}
    for table, key, schema in (("visit_area_info", "row_id", VISIT_SCHEMA),
                               ("recommend_requests", "request_id", REQUEST_SCHEMA)):
        df = conform(spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet"), schema)
        staged = f"{base}/{table}_all"
        df.repartitionByRange(6, key).sortWithinPartitions(key).write.parquet(staged)
        files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
        parts[table] = (df, staged, files)
    return base, parts


def _arrive(staged, files, target):
    """Copy files in order; the file source orders arrivals by modification time."""
    import time

    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f"{staged}/{f}", f"{target}/{f}")
        stamp = time.time() + _arrive.counter
        _arrive.counter += 1
        os.utime(f"{target}/{f}", (stamp, stamp))


_arrive.counter = 0


def _two_runs(landing, table, run_job):
    base, parts = landing
    df, staged, files = parts[table]
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    half = len(files) // 2
    _arrive(staged, files[:half], src)
    run_job(src, out)            # first run stops after the files present
    _arrive(staged, files[half:], src)
    result = run_job(src, out)   # restart from the checkpoint
    return df, result


def test_ingest_restart_keeps_every_valid_row_once(spark, landing):
    df, result = _two_runs(landing, "visit_area_info",
                           lambda s, o: jobs.stream_ingest_visit_log(spark, s, o))
    want = df.withColumn("problem", visit_problem()).where("problem IS NULL").select(*jobs.INGEST_COLUMNS)
    assert rows(result.toPandas(), jobs.INGEST_COLUMNS) == rows(want.toPandas(), jobs.INGEST_COLUMNS)


def test_prepare_restart_equals_batch_preparation(spark, landing):
    df, result = _two_runs(landing, "visit_area_info",
                           lambda s, o: jobs.stream_prepare_ratings(spark, s, o))
    cols = ["row_id", "region_id", "userID", "itemID", "rating", "SIDO"]
    assert rows(result.toPandas(), cols) == rows(prepare_ratings(df).toPandas(), cols)


def test_prepare_rewrites_only_changed_ratings(spark, landing, monkeypatch):
    """Six batches, the tables written whole at every fourth; the second batch is run again after a stop."""
    monkeypatch.setattr(preparation, "MERGE_EVERY", 4)
    df, staged, files = landing[1]["visit_area_info"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen, before = [], {}
    for number, file in enumerate(files):
        seen.append(f"{staged}/{file}")
        for _ in range(2 if number == 1 else 1):
            preparation.update_ratings(spark.read.schema(df.schema).parquet(seen[-1]), number, out)
        want = {r["row_id"]: tuple(r) for r in prepare_ratings(spark.read.schema(df.schema).parquet(*seen)).collect()}
        columns = ["row_id", "region_id", "userID", "itemID", "rating", "SIDO"]
        now = preparation.current_ratings(spark, out).select(*columns).collect()
        assert len(now) == len(want) and {r["row_id"]: tuple(r) for r in now} == want
        written = {r[0] for r in spark.read.parquet(f"{out}/ratings/batch={number}").select("row_id").collect()}
        changed = {row for row in want if before.get(row) != want[row]}
        assert written == (set(want) if number == 4 else changed)
        before = want


def test_place_counts_restart_equal_batch_counts(spark, landing):
    df, result = _two_runs(landing, "visit_area_info",
                           lambda s, o: jobs.stream_place_visit_counts(spark, s, o))
    from tripwise.functions import traveler_id

    want = (df.where(F.col("VISIT_AREA_NM").isNotNull())
            .groupBy("region_id", "VISIT_AREA_NM")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct(traveler_id("TRAVEL_ID")).alias("travellers"),
                 F.min("VISIT_START_YMD").alias("first_date"),
                 F.max("VISIT_START_YMD").alias("last_date")))
    cols = want.columns
    assert rows(result.toPandas(), cols) == rows(want.toPandas(), cols)


def test_hourly_counts_restart_equal_batch_counts(spark, landing):
    df, result = _two_runs(landing, "recommend_requests",
                           lambda s, o: jobs.stream_hourly_request_counts(spark, s, o))
    want = (df.groupBy("region", F.date_trunc("hour", "requested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), 1).otherwise(0))
                 .cast("long").alias("n_default_user")))
    cols = ["region", "hour", "n_requests", "n_default_user"]
    assert rows(result.toPandas(), cols) == rows(want.toPandas(), cols)


def test_answers_restart_equal_batch_answers(spark, landing, data_root):
    from tripwise.operators import requests as req
    from tripwise.plans import inputs

    ratings = inputs.ratings(spark, f"{data_root}/sf0.001")
    model = inputs.model(spark, f"{data_root}/sf0.001")
    df, result = _two_runs(landing, "recommend_requests",
                           lambda s, o: jobs.stream_answer_requests(spark, s, ratings, model, o))
    resolved = req.resolve_requests(df, model[0], ratings.select("region_id"))
    want = req.answer_requests(resolved, ratings, *model)
    cols = ["request_id", "recommendations", "error"]
    assert rows(result.toPandas(), cols) == rows(want.toPandas(), cols)


def test_jobs_read_tables_stored_as_folders(spark, data_root):
    """All streaming jobs over tables of several part files, as Spark writes them."""
    from tripwise.plans import streams

    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("visit_area_info", "recommend_requests", "svd_model", "svd_users", "svd_items"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(
            f"{data}/{table}.parquet")
    for name in ("stream_ingest_visit_log", "stream_place_visit_counts", "stream_prepare_ratings",
                 "stream_hourly_request_counts", "stream_answer_requests"):
        job = getattr(streams, name)
        got = job(spark, data)
        want = job(spark, f"{data_root}/sf0.001").select(*got.columns)
        assert got.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
