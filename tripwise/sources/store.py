"""Stored tables: ratings, models, recommendations and holdout lists.

Every table is Parquet partitioned by ``region_id``.  A job replaces either the
whole table or the regions it names, including those that no longer have rows,
and leaves every other region's files untouched.  A write that stops halfway can
leave old partitions deleted and new ones missing; a rerun writes them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.session import unsorted_writes
from tripwise.sources.tables import RATINGS_SCHEMA, conform


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", regions=None,
                      whole: bool = False, **options) -> None:
    """Replace the partitions of ``regions``; those without rows in ``df`` are emptied.

    Without ``regions``, the partitions of the regions present in ``df`` are
    replaced, or with ``whole`` the whole table.
    """
    def save(rows: DataFrame, mode: str, to: str, *by: str) -> None:
        with unsorted_writes(rows.sparkSession):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
             .options(**options).partitionBy(*by).format(fmt).save(to))

    if regions is None:
        save(df, "static" if whole else "dynamic", path, "region_id")
        return
    # The write itself counts each region's rows, so the input is computed once.
    regions, written = list(regions), Observation()
    df = df.where(F.col("region_id").isin(regions))
    save(df.observe(written, F.count("*").alias("all"), *(
        F.count_if(F.col("region_id") == r).alias(str(i)) for i, r in enumerate(regions))), "dynamic", path, "region_id")
    empty = {r for i, r in enumerate(regions) if not written.get.get(str(i))}
    for region in (stored_regions(df.sparkSession, path, fmt) if empty else set()) & empty:
        save(df.where("false").drop("region_id"), "static", f"{path}/region_id={region}")


def read_partitioned(spark: SparkSession, path: str, regions=None, fmt: str = "parquet",
                     **options) -> DataFrame:
    """Read a region-partitioned table; ``regions`` prunes partitions."""
    df = spark.read.options(**options).format(fmt).load(path)
    if regions:
        df = df.where(F.col("region_id").isin(list(regions)))
    return df


def stored_regions(spark: SparkSession, path: str, fmt: str = "parquet") -> set[str]:
    """Regions a stored table holds; empty when the table does not exist yet."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException:
        return set()
    return {r[0] for r in df.select("region_id").distinct().collect()}


def write_ratings(ratings: DataFrame, path: str, regions=None, whole: bool = False) -> None:
    write_partitioned(conform(ratings, RATINGS_SCHEMA), path, regions=regions, whole=whole)


def read_ratings(spark: SparkSession, path: str, regions=None) -> DataFrame:
    return conform(read_partitioned(spark, path, regions), RATINGS_SCHEMA)


# CSV: headed UTF-8; a quote inside a value is doubled; an empty string is
# written as "" and read back as "", while null stays an unquoted empty field.
# The writer trims leading and trailing white space unless told not to.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "emptyValue": '""', "nullValue": "", "quoteAll": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On reading, Spark maps every value equal to nullValue to null, a quoted ""
# included.  A quoted empty string is therefore read as a marker first and
# turned back into "" afterwards.
EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
                    "multiLine": "true", "emptyValue": EMPTY_MARK, "nullValue": "",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "mode": "FAILFAST"}


def write_ratings_csv(ratings: DataFrame, path: str, whole: bool = False) -> None:
    """Ratings as headed UTF-8 CSV, one folder per region.

    Doubles are written with ``repr``-exact text (Spark prints the shortest
    string that reads back to the same double).
    """
    write_partitioned(conform(ratings, RATINGS_SCHEMA), path, fmt="csv", whole=whole, **CSV_OPTIONS)


def read_ratings_csv(spark: SparkSession, path: str, regions=None) -> DataFrame:
    """Read ratings CSV by header name, then cast each column to its type.

    Every column is read as a string first: an explicit CSV schema binds by
    position, not by header.
    """
    raw = (spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false")
           .csv(path))
    if regions:
        raw = raw.where(F.col("region_id").isin(list(regions)))
    fields = {f.name: f.dataType for f in RATINGS_SCHEMA.fields}
    missing = [c for c in fields if c not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    def restore(c, t):
        col = F.col(c)
        if isinstance(t, T.StringType):
            col = F.when(col == F.lit(EMPTY_MARK), F.lit("")).otherwise(col)
        return col.cast(t).alias(c)

    return raw.select([restore(c, t) for c, t in fields.items()])


def write_model(model: DataFrame, users: DataFrame, items: DataFrame, path: str, regions=None,
                whole: bool = False) -> None:
    """Store a model as user terms, place terms and, once those are complete, a region table."""
    write_partitioned(users, f"{path}/users", regions=regions, whole=whole)
    write_partitioned(items, f"{path}/items", regions=regions, whole=whole)
    write_partitioned(model, f"{path}/model", regions=regions, whole=whole)


def read_model(spark: SparkSession, path: str, regions=None):
    return (read_partitioned(spark, f"{path}/model", regions),
            read_partitioned(spark, f"{path}/users", regions),
            read_partitioned(spark, f"{path}/items", regions))

