"""Shared inputs of the jobs: the prepared ratings, splits and model tables.

The ratings table is derived from the visit log once and stored in the
job output folder, keyed by the paths, sizes and modification times of the
log's files.  Jobs over the same log read the stored table (a Parquet scan with
partition pruning) instead of preparing the log again; a changed log gets
a new table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.prepare import prepare_ratings
from tripwise.operators.splits import holdout_split
from tripwise.session import job_dir, unsorted_writes
from tripwise.sources import store
from tripwise.sources.tables import read_model, read_requests, read_visits, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def _complete(spark: SparkSession, path: str) -> bool:
    """True when a plain overwrite of ``path`` committed (its _SUCCESS marker exists)."""
    fs, _ = _fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")))


def file_signature(spark: SparkSession, path: str) -> str:
    """Short hash of a table's files: their paths, lengths and modification times."""
    fs, hpath = _fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        found, files = fs.listFiles(hpath, True), []
        while found.hasNext():
            files.append(found.next())
    else:
        files = [fs.getFileStatus(hpath)]
    text = "|".join(sorted(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}" for f in files))
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:16]


def _built(spark: SparkSession, path: str) -> str | None:
    """The first complete table among the folders in ``path``, if there is one."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    folders = sorted(f.getPath().toString() for f in fs.listStatus(hpath) if f.isDirectory())
    return next((f for f in folders if _complete(spark, f)), None)


def latest_release(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete model release in ``path``, if there is one.

    Releases are named by time, and a release is complete once its ``svd_model``
    table is, which is written last.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    folders = sorted((f.getPath().toString() for f in fs.listStatus(hpath) if f.isDirectory()), reverse=True)
    return next((f for f in folders if _complete(spark, table_path(f, "svd_model"))), None)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings of every region (one row per kept visit)."""
    source = table_path(data_dir, "visit_area_info")
    entry = f"{job_dir(spark, 'ratings', data_dir)}/{file_signature(spark, source)}"
    target = _built(spark, entry)
    if target is None:
        # Each build has a folder of its own, which counts once its marker is
        # there; jobs that start together never touch each other's files.
        # Static mode: dynamic partition overwrite writes no marker.
        target = f"{entry}/{uuid.uuid4().hex}"
        with unsorted_writes(spark):
            (prepare_ratings(read_visits(spark, data_dir)).write
             .option("partitionOverwriteMode", "static")
             .partitionBy("region_id").parquet(target))
    return store.read_ratings(spark, target)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with their holdout flag."""
    return holdout_split(ratings(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir).where(~F.col("holdout"))


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir).where(F.col("holdout"))


def model(spark: SparkSession, data_dir: str):
    """The stored regional models: ``(model, users, items)``."""
    return read_model(spark, data_dir)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir)
