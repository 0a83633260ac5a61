"""The corpus pipeline on small documents with made-up credentials."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_root):
    base = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("text IS NOT NULL").limit(60)
    clean = [tuple(r) for r in base.collect()]
    key = "password = hunter2hunter2"  # made up for this test
    copy = clean[0]
    added = [(90_001, copy[1], *copy[2:]), (90_002, "12 34", None, "s", 5), (90_003, None, None, None, None),
             (90_004, clean[1][1] + " " + " ".join(reversed(clean[2][1].split())) + " " + key, "en", "s", 9)]
    docs = spark.createDataFrame(clean + added, base.schema)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language identification"](spark, docs, "")
    assert {r["doc_id"] for r in docs.select("doc_id").subtract(known.select("doc_id")).collect()} == {90_002, 90_003}
    single = stages["near-duplicate removal"](spark, known, "")
    assert single.where("doc_id = 90001").count() == 0
    masked = stages["secret masking"](spark, single, "")
    text = masked.where("doc_id = 90004").first()["text"]
    assert "hunter2" not in text and "[SECRET]" in text
    assert known.columns == single.columns == masked.columns == docs.columns
    unnamed = known.where("doc_id <> 90001").withColumn("doc_id", F.expr("if(doc_id % 2 = 0, NULL, doc_id)"))
    unnamed = unnamed.unionByName(unnamed).withColumn("detected", F.lit(1)).withColumn("own", F.lit(2))
    again = stages["near-duplicate removal"](spark, stages["language identification"](spark, unnamed, ""), "")
    assert again.columns == unnamed.columns and again.count() == single.count()
    packed = stages["packing"](spark, masked, "")
    assert packed.select("doc_id").distinct().count() == single.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
