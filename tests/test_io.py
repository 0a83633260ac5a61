"""Stored tables: CSV round trips and per-region replacement."""

import os
import tempfile
import unicodedata

from pyspark.sql.readwriter import DataFrameWriter

from tripwise.sources import store


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "row_id long, region_id string, userID string, itemID string, "
                                       "rating double, SIDO string")


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up names exercising quoting, spacing and Unicode forms.
    nfd = unicodedata.normalize("NFD", "누리별랜드")
    rows = [
        (1, "E", "e000001", "누리별랜드", 4.333333333333333, "경기"),
        (2, "E", "", nfd, None, None),
        (3, "F", None, '  two  spaces, "quoted" ', 1.0 / 3.0, "서울특별시"),
        (4, "F", "f000002", "축제 " * 120, 5.0, "  "),
        (5, "G", "g000003", "line\nbreak", 0.1 + 0.2, ""),
    ]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    store.write_ratings_csv(_ratings(spark, rows), out)
    folders = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert folders == ["region_id=E", "region_id=F", "region_id=G"]
    back = {r["row_id"]: tuple(r) for r in store.read_ratings_csv(spark, out).collect()}
    assert back == {r[0]: r for r in rows}


def test_partition_overwrite_replaces_only_written_regions(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ratings"
    store.write_ratings(_ratings(spark, [(1, "E", "a", "x", 1.0, None), (2, "F", "b", "y", 2.0, None)]),
                        out)
    before = sorted(os.listdir(f"{out}/region_id=E"))
    store.write_ratings(_ratings(spark, [(3, "F", "c", "z", 3.0, None)]), out)
    assert sorted(os.listdir(f"{out}/region_id=E")) == before
    rows = sorted(tuple(r) for r in store.read_ratings(spark, out).collect())
    assert rows == [(1, "E", "a", "x", 1.0, None), (3, "F", "c", "z", 3.0, None)]
    assert store.stored_regions(spark, out) == {"E", "F"}
    assert store.stored_regions(spark, out + "-missing") == set()


def test_visit_csv_reader_binds_by_name_and_tags_regions(spark):
    from tripwise.operators.prepare import prepare_ratings
    from tripwise.sources.tables import read_visit_csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up exports; columns deliberately in a different order per file.
    with open(f"{folder}/tn_visit_area_info_E.csv", "w", encoding="utf-8") as f:
        f.write("row_id,VISIT_AREA_NM,TRAVEL_ID,LOTNO_ADDR,VISIT_AREA_TYPE_CD,DGSTFN,"
                "REVISIT_INTENTION,RCMDTN_INTENTION\n"
                '1,"궁, ""본관""",e_e000001,서울 종로구 1,1,5,4,3\n'
                '2,"궁, ""본관""",e_e000002,서울 종로구 1,2,4,,4\n'
                "3,식당,e_e000003,서울 종로구 2,x,3,3,3\n")
    with open(f"{folder}/tn_visit_area_info_F.csv", "w", encoding="utf-8") as f:
        f.write("TRAVEL_ID,row_id,VISIT_AREA_NM,LOTNO_ADDR,VISIT_AREA_TYPE_CD,DGSTFN,"
                "REVISIT_INTENTION,RCMDTN_INTENTION\n"
                "f_f000001,10,해변,강원 강릉시 1,3,5,5,5\n")
    visits = read_visit_csv(spark, [f"{folder}/tn_visit_area_info_E.csv",
                                    f"{folder}/tn_visit_area_info_F.csv"])
    got = {r["row_id"]: (r["region_id"], r["TRAVEL_ID"], r["VISIT_AREA_NM"], r["VISIT_AREA_TYPE_CD"],
                         r["REVISIT_INTENTION"]) for r in visits.collect()}
    assert got == {1: ("E", "e_e000001", '궁, "본관"', 1, 4.0), 2: ("E", "e_e000002", '궁, "본관"', 2, None),
                   3: ("E", "e_e000003", "식당", None, 3.0), 10: ("F", "f_f000001", "해변", 3, 5.0)}
    ratings = {r["row_id"]: r["rating"] for r in prepare_ratings(visits).collect()}
    assert ratings == {1: 4.0, 2: 4.0}


def test_derived_ratings_are_built_once_per_input(spark, data_root):
    from tripwise.plans import inputs

    first = inputs.ratings(spark, f"{data_root}/sf0.001")
    files = sorted(first.inputFiles())
    again = inputs.ratings(spark, f"{data_root}/sf0.001")
    assert sorted(again.inputFiles()) == files
    assert first.count() == again.count() > 0


def test_regions_without_rows_are_emptied(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ratings"
    both = _ratings(spark, [(1, "E", "a", "x", 1.0, None), (2, "F", "b", "y", 2.0, None)])
    only_e = both.where("region_id = 'E'")
    store.write_ratings(both, out)
    store.write_ratings(only_e, out, ["F"])  # F is processed but has no rows any more
    assert [r["row_id"] for r in store.read_ratings(spark, out).collect()] == [1]
    store.write_ratings(both, out)
    store.write_ratings(only_e, out, whole=True)
    assert [r["row_id"] for r in store.read_ratings(spark, out).collect()] == [1]


def test_ingest_rerun_drops_old_quarantine_rows(spark, data_root):
    from tripwise.plans.preparation import ingest_visits
    from tripwise.sources.tables import VISIT_SCHEMA, conform

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    visits = conform(spark.read.parquet(f"{data_root}/sf0.001/visit_area_info.parquet"), VISIT_SCHEMA)
    tagged = ingest_visits(visits, f"{out}/visits", f"{out}/quarantine")
    bad = tagged.where("region_id = 'G' AND problem IS NOT NULL").select("row_id")
    assert bad.count()
    ingest_visits(visits.join(bad, "row_id", "left_anti"), f"{out}/visits", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/quarantine").where("region_id = 'G'").count() == 0


def test_changed_part_file_gives_new_ratings(spark, data_root):
    import os
    import shutil

    from tripwise.plans import inputs

    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    visits = spark.read.parquet(f"{data_root}/sf0.001/visit_area_info.parquet")
    visits.repartition(2).write.parquet(f"{data}/visit_area_info.parquet")
    first = inputs.ratings(spark, data)
    assert sorted(first.inputFiles()) == sorted(inputs.ratings(spark, data).inputFiles())
    part = next(f for f in os.listdir(f"{data}/visit_area_info.parquet") if f.startswith("part-"))
    path = f"{data}/visit_area_info.parquet/{part}"
    shutil.copy(path, f"{data}/copy")
    shutil.copy(f"{data}/copy", path)
    os.utime(path, (1, 1))
    assert not set(first.inputFiles()) & set(inputs.ratings(spark, data).inputFiles())
    assert first.count()  # the earlier table is still whole


def test_csv_records_with_line_breaks_across_file_blocks(spark):
    import csv
    import random

    from tripwise.sources.tables import read_csv_records

    rng = random.Random(4)
    signs = ['a', '"', '\n', ',', ' ', '\r\n', '한', '\n\n', '""']
    rows = [["".join(rng.choices(signs, k=rng.randrange(9))), str(i)] for i in range(3_000)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/made_up.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([["text", "id"], *rows])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = read_csv_records(spark, path).orderBy("row_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r["row_no"] for r in read] == list(range(1, len(rows) + 1))
    assert [[r["text"] or "", r["id"]] for r in read] == rows


def test_regions_are_written_without_sorting(spark, monkeypatch):
    from tripwise.session import OPEN_FILES

    key, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save
    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **b: (seen.append(spark.conf.get(key)), save(self, *a, **b)))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ratings"
    store.write_ratings(_ratings(spark, [(1, "E", "a", "x", 4.0, None), (2, "F", "a", "x", 4.0, None)]), out, whole=True)
    assert seen == [str(OPEN_FILES)] and spark.conf.get(key) == before
    assert store.read_ratings(spark, out).count() == 2
