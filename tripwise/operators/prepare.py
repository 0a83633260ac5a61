"""From the raw visit log to ratings.

Step order matters: support is counted after the type filter and before
names are reconciled, so a spelling seen once is dropped rather than merged.

Skew: one theme park holds about a tenth of all visits.  Counting is done
with ``groupBy`` (partial aggregation before the shuffle), never with a
window over the name, and the counts are joined back as a hash table.  The
visits stream past it unsorted, so a task's memory depends on the distinct names
and not on the visits; adaptive execution splits the hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import composite_rating, province, traveler_id

TOURIST_TYPES = (1, 8)  # type codes 1 to 8 are tourist sites


def filter_visit_types(visits: DataFrame, low: int = TOURIST_TYPES[0],
                       high: int = TOURIST_TYPES[1]) -> DataFrame:
    """Keep visits whose type code is within ``[low, high]``; null codes go."""
    return visits.where(F.col("VISIT_AREA_TYPE_CD").between(low, high))


def name_support(visits: DataFrame, key: str = "VISIT_AREA_NM") -> DataFrame:
    """Rows per (region, name), null names excluded."""
    return (visits.where(F.col(key).isNotNull())
            .groupBy("region_id", key).agg(F.count(F.lit(1)).alias("name_rows")))


def filter_min_support(visits: DataFrame, key: str = "VISIT_AREA_NM",
                       min_rows: int = 2) -> DataFrame:
    """Keep rows whose name has at least ``min_rows`` rows in its region.

    Rows, not travellers, are counted, and names compare as exact strings.
    Adds ``name_rows``.
    """
    support = name_support(visits, key).where(F.col("name_rows") >= min_rows)
    return visits.join(support.hint("shuffle_hash"), ["region_id", key], "inner")


def address_name_counts(supported: DataFrame) -> DataFrame:
    """Rows per (region, non-null address, name)."""
    return (supported.where(F.col("LOTNO_ADDR").isNotNull())
            .groupBy("region_id", "LOTNO_ADDR", "VISIT_AREA_NM")
            .agg(F.count(F.lit(1)).alias("name_rows")))


def modal_name_per_address(supported: DataFrame) -> DataFrame:
    """Commonest name at each non-null address; ties go to the smallest name.

    Strings order by code point (Spark compares UTF-8 bytes), so the
    tie-break is deterministic.  Columns: region_id, LOTNO_ADDR, itemID,
    name_rows, address_rows, n_names.
    """
    return modal_from_counts(address_name_counts(supported))


def modal_from_counts(counts: DataFrame) -> DataFrame:
    """Modal name per address from rows per (region, address, name)."""
    return (counts.groupBy("region_id", "LOTNO_ADDR").agg(
        F.min_by(F.struct(F.col("VISIT_AREA_NM").alias("itemID"),
                          F.col("name_rows")),
                 F.struct(-F.col("name_rows"), F.col("VISIT_AREA_NM"))).alias("m"),
        F.sum("name_rows").alias("address_rows"),
        F.count(F.lit(1)).alias("n_names"))
        .select("region_id", "LOTNO_ADDR", F.col("m.itemID").alias("itemID"),
                F.col("m.name_rows").alias("name_rows"), "address_rows", "n_names"))


def canonicalize_names(supported: DataFrame, modal: DataFrame | None = None) -> DataFrame:
    """Replace each name by the modal name of its address.

    A null address keeps its own name.  Adds ``itemID`` and ``renamed``.
    """
    modal = modal if modal is not None else modal_name_per_address(supported)
    m = modal.select("region_id", "LOTNO_ADDR", F.col("itemID").alias("_modal"))
    return (supported.join(m.hint("shuffle_hash"), ["region_id", "LOTNO_ADDR"], "left")
            .withColumn("itemID", F.coalesce(F.col("_modal"), F.col("VISIT_AREA_NM")))
            .withColumn("renamed", F.col("_modal").isNotNull()
                        & (F.col("_modal") != F.col("VISIT_AREA_NM")))
            .drop("_modal"))


def to_ratings(canonical: DataFrame) -> DataFrame:
    """Project to the ratings schema; repeated visits stay separate rows."""
    return canonical.select(
        "row_id", "region_id",
        traveler_id("TRAVEL_ID").alias("userID"),
        "itemID",
        composite_rating().alias("rating"),
        province("LOTNO_ADDR").alias("SIDO"))


def prepare_ratings(visits: DataFrame, min_rows: int = 2) -> DataFrame:
    """Visit log to ratings: type filter, support, reconciliation, projection.

    Name support and modal names both come from one small table of rows per
    (region, address, name), so the log is aggregated once; the visit rows
    are then joined to the (small) support and modal-name tables.
    """
    typed = filter_visit_types(visits)
    counts = (typed.where(F.col("VISIT_AREA_NM").isNotNull())
              .groupBy("region_id", "LOTNO_ADDR", "VISIT_AREA_NM")
              .agg(F.count(F.lit(1)).alias("name_rows")))
    support = (counts.groupBy("region_id", "VISIT_AREA_NM")
               .agg(F.sum("name_rows").alias("name_rows"))
               .where(F.col("name_rows") >= min_rows))
    supported_counts = (counts.where(F.col("LOTNO_ADDR").isNotNull())
                        .join(support.select("region_id", "VISIT_AREA_NM"),
                              ["region_id", "VISIT_AREA_NM"], "left_semi"))
    modal = modal_from_counts(supported_counts)
    supported = typed.join(support.hint("shuffle_hash"), ["region_id", "VISIT_AREA_NM"], "inner")
    return to_ratings(canonicalize_names(supported, modal))


def shared_address_names(supported: DataFrame) -> DataFrame:
    """Every name used at addresses that carry two or more distinct names.

    ``modal`` marks the name reconciliation picks; ``rank`` orders names at
    the address by rows descending, then name.  The window is per address,
    which holds few names.
    """
    from pyspark.sql import Window

    counts = address_name_counts(supported)
    w = Window.partitionBy("region_id", "LOTNO_ADDR")
    ranked = (counts
              .withColumn("n_names", F.count(F.lit(1)).over(w))
              .where(F.col("n_names") >= 2)
              .withColumn("rank", F.row_number().over(
                  w.orderBy(F.desc("name_rows"), F.asc("VISIT_AREA_NM"))).cast("int")))
    return ranked.select("region_id", "LOTNO_ADDR", "VISIT_AREA_NM", "name_rows",
                         (F.col("rank") == 1).alias("modal"), "rank")
