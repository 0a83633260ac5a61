"""Session helpers: recommended settings, checkpoint and output folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small
# shuffle partitions, turns joins against small aggregates into broadcast
# joins after measuring them, and splits skewed join partitions (one theme
# park holds a tenth of all visits).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Files that a task writes at once in ``unsorted_writes``.
OPEN_FILES = 32
OUTPUT_DIR_KEY = "tripwise.output.dir"
#: Folders of the tables that ``stored`` wrote in this run.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "tripwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering it if needed.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as given.  On a single machine a folder under the SQL warehouse is used
    where the setting is absent; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    target = configured or f"{_warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs keep the tables they write."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    return (configured or f"{_warehouse(spark)}/tripwise").rstrip("/")


def source_key(data_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs stay apart."""
    import hashlib

    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Fixed per-job (and per-input) folder; reruns replace what they wrote before."""
    base = f"{output_root(spark)}/{job}"
    return f"{base}/{source_key(data_dir)}" if data_dir else base


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def unsorted_writes(spark: SparkSession):
    """Writes of partitioned tables that hold no rows back.

    Otherwise a task sorts all its rows by partition first, in memory that grows
    with them.  Here it keeps a file open for each partition, and sorts only
    rows of further partitions than ``OPEN_FILES``.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def fresh_dir(spark: SparkSession) -> str:
    """A new path beneath the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` once to a fresh folder beneath the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives lost executors
    and tells the optimizer the table's size.  What was shuffled for it is removed
    at once and not only when Spark's driver next collects garbage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.options(**options).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _written[written] = path
    return written


def discard(df: DataFrame) -> None:
    """Remove the files of a table that ``stored`` wrote in this run and that nothing reads any more."""
    path = _written.pop(df, None)
    if path:
        jvm = df.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
