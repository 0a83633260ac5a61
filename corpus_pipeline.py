"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written and read again as the next stage's documents.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import language_id, packing, secret_scan, simhash
from tripwise.llm.queries import vocabulary
from tripwise.session import stored
from tripwise.sources.tables import table_path

MIN_SCORE = 0.5
LAST_IDS = 1 << 62  # documents without a doc_id are numbered from here


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear.

    The languages are learned from the documents' own labels.
    """
    model = language_id.fit(docs)
    rest = F.struct(*(name for name in docs.columns if name != "text")).alias("rest")
    found = language_id.identify(docs.select("text", rest), model)
    return found.where((F.col("detected.lang") != language_id.UNKNOWN)
                       & (F.col("detected.score") >= MIN_SCORE)).select("text", "rest.*").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Repeated rows with that doc_id count as copies.  A document without a
    doc_id is known by a hash of its text, behind all that have one.
    """
    hashed = F.xxhash64("text").bitwiseAND(F.lit(LAST_IDS - 1)).bitwiseOR(F.lit(LAST_IDS))
    named = docs.select(F.coalesce("doc_id", hashed).alias("doc_id"), "text", F.struct("*").alias("own"))
    groups = simhash.near_duplicates(named, shingle=3, max_bits=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    return named.drop("text").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("own.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in each text by a mark; all documents stay."""
    masked = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 1,024."""
    return packing.pack(packing.cut_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
