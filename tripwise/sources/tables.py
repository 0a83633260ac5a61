"""Typed readers for the survey tables.

Every reader selects the columns it needs by name, so Parquet scans read
only those columns, and fails when a declared column is missing or has an
incompatible type.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.session import stored

VISIT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("TRAVEL_ID", T.StringType()),
    T.StructField("VISIT_ORDER", T.IntegerType()),
    T.StructField("VISIT_AREA_NM", T.StringType()),
    T.StructField("VISIT_START_YMD", T.DateType()),
    T.StructField("VISIT_END_YMD", T.DateType()),
    T.StructField("ROAD_NM_ADDR", T.StringType()),
    T.StructField("LOTNO_ADDR", T.StringType()),
    T.StructField("X_COORD", T.DoubleType()),
    T.StructField("Y_COORD", T.DoubleType()),
    T.StructField("VISIT_AREA_TYPE_CD", T.IntegerType()),
    T.StructField("REVISIT_YN", T.StringType()),
    T.StructField("VISIT_CHC_REASON_CD", T.IntegerType()),
    T.StructField("RESIDENCE_TIME_MIN", T.IntegerType()),
    T.StructField("DGSTFN", T.DoubleType()),
    T.StructField("REVISIT_INTENTION", T.DoubleType()),
    T.StructField("RCMDTN_INTENTION", T.DoubleType()),
])

# Columns the rating preparation uses.
PREPARE_COLUMNS = ("row_id", "region_id", "TRAVEL_ID", "VISIT_AREA_NM", "LOTNO_ADDR",
                   "VISIT_AREA_TYPE_CD", "DGSTFN", "REVISIT_INTENTION", "RCMDTN_INTENTION")

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("userID", T.StringType()),
    T.StructField("itemID", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("SIDO", T.StringType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("region_id", T.StringType()),
    T.StructField("mu", T.DoubleType()),
    T.StructField("n_factors", T.IntegerType()),
    T.StructField("n_epochs", T.IntegerType()),
    T.StructField("lr_all", T.DoubleType()),
    T.StructField("reg_all", T.DoubleType()),
    T.StructField("reg_bu", T.DoubleType()),
    T.StructField("reg_bi", T.DoubleType()),
    T.StructField("rating_min", T.DoubleType()),
    T.StructField("rating_max", T.DoubleType()),
])

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return isinstance(actual, T.StringType)
    if isinstance(declared, (T.DateType, T.TimestampType)):
        return isinstance(actual, (T.DateType, T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, _NUMERIC):
        return isinstance(actual, _NUMERIC)
    return actual == declared


def conform(df: DataFrame, schema: T.StructType, columns=None) -> DataFrame:
    """Select ``columns`` of ``schema`` by name and cast them to the declared types.

    Raises ``ValueError`` naming every missing or incompatible column.
    """
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in wanted if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    bad = [f.name for f in wanted if not _compatible(present[f.name], f.dataType)]
    if bad:
        raise ValueError(f"columns with incompatible types: {bad}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_visits(spark: SparkSession, data_dir: str, columns=PREPARE_COLUMNS) -> DataFrame:
    """The raw visit log, declared columns only."""
    return conform(read_table(spark, data_dir, "visit_area_info"), VISIT_SCHEMA, columns)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "recommend_requests"), REQUEST_SCHEMA)


def read_model(spark: SparkSession, data_dir: str):
    """The stored regional models as ``(model, users, items)``.

    ``users``/``items`` are renamed to the ratings vocabulary
    (``userID``/``itemID``) and made unique per region: the item table may
    hold identical copies of a row, which would otherwise multiply joins.
    """
    model = conform(read_table(spark, data_dir, "svd_model"), MODEL_SCHEMA)
    users = (read_table(spark, data_dir, "svd_users")
             .select("region_id", F.col("user_id").alias("userID"), "bias", "factors")
             .dropDuplicates(["region_id", "userID"]))
    items = (read_table(spark, data_dir, "svd_items")
             .select("region_id", F.col("item_id").alias("itemID"), "bias", "factors")
             .dropDuplicates(["region_id", "itemID"]))
    return model, users, items


# Per-region CSV exports are named tn_visit_area_info_<region>.csv.
VISIT_CSV_REGION = r"tn_visit_area_info_([A-Za-z]+)\.csv$"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of one headed CSV file as text columns, with ``row_no`` from 1 in file order.

    The file is read in blocks by many tasks, also where quoted values have
    line breaks.  Whether a block begins inside quotes, and how many records lie
    before it, follows from the quotes and lines counted in each block.  Lines
    end with LF or CRLF, and blank lines between records are skipped.
    """
    text = (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_block_start").alias("block")))
    first = text.where("block = 0").select("value").first()
    if first is None:
        raise ValueError(f"no header in {path}")
    header = next(csv.reader([first["value"].lstrip("\ufeff").rstrip("\r")]))

    so_far = Window.partitionBy("block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    filled = ~F.col("value").isin("", "\r")
    # A line begins a record if the quotes before it are even, or odd where the block begins inside quotes.
    lines = stored(text.withColumn("line", F.monotonically_increasing_id()).withColumn("quotes", quotes)
                   .withColumn("inside", (F.sum("quotes").over(so_far) - F.col("quotes")) % 2)
                   .withColumn("begun", F.array(*(F.count(F.when(filled & (F.col("inside") == side), 1)).over(so_far)
                                                  for side in (0, 1)))))
    starts, side, before = [], 0, 0
    for b in lines.groupBy("block").agg(F.sum("quotes").alias("quotes"),
                                        F.max(F.col("begun")[0]).alias("even"),
                                        F.max(F.col("begun")[1]).alias("odd")).orderBy("block").collect():
        starts.append((b["block"], side, before))
        before += b["odd"] if side else b["even"]
        side = (side + b["quotes"]) % 2
    starts = spark.createDataFrame(starts, "block bigint, side int, before bigint")  # a row for each file block
    lines = (lines.join(starts, "block")
             .withColumn("open", F.col("inside") != F.col("side"))
             .withColumn("row_no", F.col("before") + F.get("begun", F.col("side")) - 1))
    part = F.col("open") | (F.col("quotes") % 2 == 1)
    joined = (lines.where(part).groupBy("row_no")
              .agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
              .select("row_no", F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("value")))
    records = lines.where(~part & filled).select("row_no", "value").unionByName(joined).where("row_no > 0")
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = F.from_csv(F.regexp_replace("value", r"\r\z", ""), schema, options)
    return records.select("row_no", fields.alias("f")).select(
        "row_no", *[F.col(f"f.c{i}").alias(name or f"_c{i}") for i, name in enumerate(header)])


def read_visit_csv(spark: SparkSession, paths, columns=PREPARE_COLUMNS,
                   null_tokens=("",), row_numbers: bool = False) -> DataFrame:
    """The visit log from headed UTF-8 CSV exports, one file per region.

    Columns are bound by header name (an explicit CSV schema would bind by
    position), read as text and cast with ``try_cast`` so a malformed value
    becomes null instead of failing the job.  ``region_id`` comes from the
    file name when the file has no such column; ``row_id`` must be a column
    of the file (an unnamed leading index column is accepted as ``row_id``).
    ``null_tokens`` lists the texts read as null; a number that is NaN is null
    too.  ``row_numbers`` adds each record's position in its file, ``row_no``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)

    def one(path):
        # Each export has its own header, and exports may order columns differently.
        df = read_csv_records(spark, path).withColumn("_file", F.lit(path))
        if "row_id" not in df.columns and "_c0" in df.columns:
            df = df.withColumnRenamed("_c0", "row_id")
        return df

    frames = [one(p) for p in paths]
    raw = frames[0]
    for df in frames[1:]:
        raw = raw.unionByName(df, allowMissingColumns=True)
    if "region_id" not in raw.columns:
        raw = raw.withColumn("region_id", F.upper(F.regexp_extract("_file", VISIT_CSV_REGION, 1)))
    wanted = [f for f in VISIT_SCHEMA.fields if f.name in columns]
    missing = [f.name for f in wanted if f.name not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")

    def typed(f):
        c = F.col(f.name)
        for token in null_tokens:
            c = F.when(c == F.lit(token), F.lit(None)).otherwise(c)
        c = c.try_cast(f.dataType)
        return (F.when(~F.isnan(c), c) if f.dataType == T.DoubleType() else c).alias(f.name)

    return raw.select(*(["row_no"] if row_numbers else []), *[typed(f) for f in wanted])


def read_region_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All regional CSV exports of a folder as one typed table.

    ``row_no`` is a record's position in its file.  Fails if a file lacks a
    column; empty values and NaN are null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "tn_visit_area_info_*.csv").load(folder)
    paths = sorted(r["path"] for r in files.select("path").collect())  # a file for each region
    columns = [f.name for f in VISIT_SCHEMA.fields if f.name != "row_id"]
    for_each = [read_visit_csv(spark, path, columns, row_numbers=True) for path in paths]
    if not for_each:
        raise ValueError(f"no regional exports in {folder}")
    return reduce(DataFrame.unionByName, for_each).select("region_id", "row_no", *columns[1:])
