"""The operators applied to whole tables, one result row per document, vector or page.

Each job has the signature ``job(spark, data_dir)`` and reads the tables
``documents``, ``embeddings`` or ``pages`` there.  Long results such as texts,
spans and token ids are also reduced to digests, so that two runs can be
compared cheaply.  Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import (ann, bpe, embedding_dedup, hard_negatives, html_extract, language_id, packing, pii,
                          resampling, secret_scan, simhash, token_counts, token_store)
from tripwise.session import fresh_dir
from tripwise.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of some kinds of ``found(doc_id, spans)``, a digest of their spans, and all spans as text."""
    base = F.filter("spans", lambda s: s.kind.isin(kinds))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = _table(spark, data_dir, "documents")
    return _span_digests(docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("spans")),
                         ["assign", "access", "hex"])


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, among those of its label."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.93)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest measures the accuracy."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language_id.fit(docs.where("NOT held_out"))
    return (language_id.identify(docs.select("doc_id", "text", "held_out"), model)
            .select("doc_id", "held_out", F.col("detected.lang").alias("lang_pred"), "detected.score"))


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to a compressed store and read them back."""
    path = fresh_dir(spark)
    docs = _table(spark, data_dir, "documents")
    token_store.write_tokens(token_store.tokenize(docs, vocabulary("word_bpe_49k.json"), end=1), path)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(packing.cut_pieces(docs, vocabulary("byte_bpe_50k.json"), capacity=1024, end=2), 1024)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extract.main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    return _span_digests(docs.select("doc_id", pii.personal_data(F.col("text")).alias("spans")),
                         ["email", "ip", "card", "phone"])


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of its ids and of the decoded text."""
    path = vocabulary("byte_bpe_50k.json")

    def digests(texts: pd.Series) -> pd.DataFrame:
        coder = bpe.load(path)
        names = [str(i) for i in range(len(coder.pieces))]
        rows = []
        for text in texts:
            ids_hash, text_hash, count = sha256(), sha256(), 0

            def ids():
                nonlocal count
                for some in coder.encode(text):
                    if some:
                        ids_hash.update(("," * bool(count) + ",".join(map(names.__getitem__, some))).encode())
                        count += len(some)
                        yield some

            for part in coder.decode(ids()):
                text_hash.update(part.encode())
            rows.append((count, ids_hash.hexdigest(), text_hash.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    udf = F.pandas_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return _table(spark, data_dir, "documents").select("doc_id", udf("text").alias("d")).select("doc_id", "d.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a sequence of 1,024 tokens."""
    return _table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), vocabulary("byte_bpe_50k.json")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > 1024)


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one has a changed label, so that labels overlap."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn for its likeness to the benchmark, with the weight of every document."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
