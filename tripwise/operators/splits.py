"""Holdout split, cross-validation folds and dense id indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import hash_bucket

SEED = 42
HOLDOUT_PERCENT = 20


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Rows that can be trained on or scored: a rating and a user."""
    return ratings.where(F.col("rating").isNotNull() & F.col("userID").isNotNull())


def in_holdout(seed: int = SEED, percent: int = HOLDOUT_PERCENT) -> Column:
    """Whether a rated row belongs to the holdout of ``holdout_split``."""
    return (hash_bucket(f"{seed}:", "row_id") % 100) < percent


def holdout_split(ratings: DataFrame, seed: int = SEED,
                  percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Flag a seeded ``percent``% of rated rows as holdout.

    A row is held out when the first 8 hex digits of ``md5('<seed>:' ||
    row_id)`` modulo 100 are below ``percent``.  The flag depends on the row
    alone, never on partitioning, so every run and cluster agrees.
    """
    return rated_rows(ratings).withColumn("holdout", in_holdout(seed, percent))


def assign_folds(rated: DataFrame, seed: int = SEED, ks=(3, 5, 10)) -> DataFrame:
    """Add ``fold_<k>`` columns: ``md5('<seed>:fold:' || row_id)`` modulo k."""
    g = hash_bucket(f"{seed}:fold:", "row_id")
    out = rated
    for k in ks:
        out = out.withColumn(f"fold_{k}", (g % k).cast("int"))
    return out


def dense_index(keys: DataFrame, order_cols, group_cols=(), out: str = "idx",
                num_partitions: int | None = None) -> DataFrame:
    """Number distinct keys 0..n-1 within each group, without a global sort task.

    Keys are range-partitioned and sorted; each row's position inside its
    partition comes from ``monotonically_increasing_id``; a small table of
    per-partition counts gives each group's offset.  The tagged keys are
    checkpointed first, so the numbering is fixed even if a task reruns.
    """
    order_cols = list(order_cols)
    group_cols = list(group_cols)
    spark = keys.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gcols = group_cols or [F.lit(0).alias("_g")]
    gnames = group_cols or ["_g"]
    tagged = (keys.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .select("*", *([] if group_cols else gcols))
              .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *gnames).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*gnames).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # The offsets have a row for each group at least, so they are not broadcast
    # by hint; the partition in the key keeps a large group spread out.
    return (tagged.join(offsets.select("_pid", *gnames, "_off", "_first"), ["_pid", *gnames])
            .withColumn(out, (F.col("_off") + F.col("_pos") - F.col("_first")).cast("long"))
            .drop("_mid", "_pid", "_pos", "_off", "_first", *([] if group_cols else ["_g"])))


def index_ratings(train: DataFrame, group_cols=("region_id",)) -> DataFrame:
    """Dense 0..n-1 indexes for the users and places of each group's training rows.

    Output: group columns, kind ('user' or 'item'), id, idx, n_rows.
    """
    group_cols = list(group_cols)
    users = (train.groupBy(*group_cols, F.col("userID").alias("id"))
             .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("user")))
    items = (train.groupBy(*group_cols, F.col("itemID").alias("id"))
             .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("item")))
    keys = users.unionByName(items)
    indexed = dense_index(keys, [*group_cols, "kind", "id"], [*group_cols, "kind"])
    return indexed.select(*group_cols, "kind", "id", F.col("idx").cast("int").alias("idx"), "n_rows")
