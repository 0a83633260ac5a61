"""Hand-worked cases: preparation, scoring, evaluation, province majority,
requests and string functions.  All rows are made up for the tests."""

import pytest

from tripwise.functions import province, traveler_id
from tripwise.operators import evaluation as ev
from tripwise.operators import requests as req
from tripwise.operators.prepare import canonicalize_names, filter_min_support, prepare_ratings
from tripwise.operators.scoring import top_k_unseen
from tripwise.plans.serving import narrow_to_majority

VISIT_COLS = ("row_id long, region_id string, TRAVEL_ID string, VISIT_AREA_NM string, "
              "LOTNO_ADDR string, VISIT_AREA_TYPE_CD int, DGSTFN double, "
              "REVISIT_INTENTION double, RCMDTN_INTENTION double")


def test_preparation(spark):
    rows = [
        (1, "E", "e_u1", "Palace", "Seoul Jongno 1", 1, 5.0, 4.0, 3.0),
        (2, "E", "e_u2", "Palace", "Seoul Jongno 1", 8, 5.0, None, 4.0),
        (3, "E", "e_u3", "Old Palace", "Seoul Jongno 1", 2, 3.0, 3.0, 3.0),
        (4, "E", "e_u1", "Park B", "Gyeonggi Suwon 2", 3, 2.0, 2.0, 2.0),
        (5, "E", "e_u2", "Park B", "Gyeonggi Suwon 2", 3, 4.0, 4.0, 4.0),
        (6, "E", "e_u3_x", "Park A", "Gyeonggi Suwon 2", 3, 5.0, 5.0, 5.0),
        (7, "E", "e_u1", "Park A", "Gyeonggi Suwon 2", 3, None, None, None),
        (8, "E", "e_u4", "Park B", None, 4, 1.0, 2.0, 3.0),
        (9, "E", "u5", "Palace", "Incheon Jung 3", 5, 4.0, 4.0, 4.0),
        (10, "E", "e_u1", "Cafe", "Seoul Mapo 4", 9, 5.0, 5.0, 5.0),
        (11, "E", "e_u2", "Cafe", "Seoul Mapo 4", 1, 5.0, 5.0, 5.0),
        (12, "E", "e_u1", None, "Seoul Mapo 5", 1, 3.0, 3.0, 3.0),
        (13, "E", "e_u2", None, "Seoul Mapo 5", 1, 3.0, 3.0, 3.0),
    ]
    got = {r["row_id"]: (r["userID"], r["itemID"], r["rating"], r["SIDO"])
           for r in prepare_ratings(spark.createDataFrame(rows, VISIT_COLS)).collect()}
    assert got == {
        1: ("u1", "Palace", 4.0, "Seoul"),
        2: ("u2", "Palace", 4.5, "Seoul"),
        4: ("u1", "Park A", 2.0, "Gyeonggi"),
        5: ("u2", "Park A", 4.0, "Gyeonggi"),
        6: ("u3", "Park A", 5.0, "Gyeonggi"),
        7: ("u1", "Park A", None, "Gyeonggi"),
        8: ("u4", "Park B", 2.0, None),
        9: (None, "Palace", 4.0, "Incheon"),
    }


@pytest.mark.parametrize("user_block,item_block", [(1024, 4096), (1, 2)])
def test_scoring_and_ranking(spark, user_block, item_block):
    model = spark.createDataFrame([("E", 4.0, 1.0, 5.0)],
                                  "region_id string, mu double, rating_min double, rating_max double")
    users = spark.createDataFrame([("E", "u1", 0.5, [1.0, 0.0]), ("E", "u2", -1.0, [0.0, 2.0])],
                                  "region_id string, userID string, bias double, factors array<float>")
    items = spark.createDataFrame(
        [("E", "A", 0.0, [0.0, 0.0]), ("E", "B", 0.25, [0.5, 0.0]), ("E", "C", 0.5, [1.0, 0.5]),
         ("E", "D", -0.5, [0.0, -1.0])],
        "region_id string, itemID string, bias double, factors array<float>")
    catalog = spark.createDataFrame([("E", i) for i in "ABCDZ"], "region_id string, itemID string")
    targets = spark.createDataFrame(
        [("E", "u1", ["A"]), ("E", "u2", ["B", "C", "D", "Z"]), ("E", "new", [])],
        "region_id string, userID string, seen array<string>")
    ranked = top_k_unseen(targets, catalog, model, users, items, 5, user_block, item_block)
    got = {}
    for r in ranked.orderBy("userID", "rank").collect():
        got.setdefault(r["userID"], []).append(r["itemID"])
    assert got == {"u1": ["B", "C", "Z", "D"], "u2": ["A"], "new": ["C", "B", "A", "Z", "D"]}
    scores = {(r["userID"], r["itemID"]): r["score"] for r in ranked.collect()}
    assert scores[("u1", "B")] == 5.0 and scores[("u2", "A")] == 3.0
    assert scores[("new", "B")] == pytest.approx(4.25)


def _case_c(spark):
    rows = [(1, "E", "u1", "A", 5.0, 4.5), (2, "E", "u1", "B", 5.0, 3.0),
            (3, "E", "u1", "C", 5.0, 5.0), (4, "E", "u2", "A", 2.0, 4.5),
            (5, "E", "u2", "A", 2.0, 4.5), (6, "E", "u3", "D", 5.0, 3.5),
            (7, "E", "u4", "B", 4.0, 4.0), (8, "E", "u4", "C", 4.0, 3.0)]
    preds = spark.createDataFrame(rows, "row_id long, region_id string, userID string, "
                                        "itemID string, true_rating double, predicted_rating double")
    prov = spark.createDataFrame([("E", "A", "Seoul"), ("E", "B", "Seoul"), ("E", "C", "Gyeonggi"),
                                  ("E", "D", None)], "region_id string, itemID string, SIDO string")
    return preds, ev.holdout_labels(preds, prov)


def test_evaluation(spark):
    preds, labels = _case_c(spark)
    truth = ev.relabel_truth_by_majority(labels)
    est = ev.relabel_estimate_by_majority(labels)
    t = {r["row_id"]: (r["true_rec"], r["true_rec_major"], r["est_rec"]) for r in truth.collect()}
    assert [t[i] for i in range(1, 9)] == [(1, 1, 1), (1, 1, 0), (1, 0, 1), (0, 0, 1), (0, 0, 1),
                                           (1, 0, 0), (0, 0, 0), (0, 0, 0)]
    p = {r["row_id"]: r["pred_rec"] for r in est.collect()}
    assert [p[i] for i in range(1, 9)] == [1, 0, 0, 1, 1, 0, 0, 0]
    err = ev.rating_errors(preds).collect()[0]
    assert err["rmse"] == pytest.approx(1.581139, abs=1e-6) and err["mae"] == pytest.approx(1.25)
    assert ev.relevant_user_share(truth).collect()[0]["share"] == pytest.approx(0.25)
    assert ev.recall_at_k(truth, 5).collect()[0]["recall"] == pytest.approx(0.125)
    top = ev.holdout_top_k(labels, 5)
    lists = {}
    for r in top.orderBy("userID", "rank").collect():
        lists.setdefault(r["userID"], []).append(r["itemID"])
    assert lists == {"u1": ["C", "A"], "u2": ["A", "A"]}


def test_majority_province_filter(spark):
    rows = [("u1", 1, "A", "Seoul"), ("u1", 2, "B", "Seoul"), ("u1", 3, "C", "Gyeonggi"),
            ("u1", 4, "D", None), ("u2", 1, "D", None), ("u3", 1, "C", "Gyeonggi"),
            ("u3", 2, "A", "Seoul"), ("u4", 1, "M", "Seoul"), ("u4", 1, "M", "Gyeonggi"),
            ("u4", 2, "A", "Seoul")]
    df = spark.createDataFrame([("E",) + r for r in rows],
                               "region_id string, userID string, rank int, itemID string, SIDO string")
    got = sorted((r["userID"], r["itemID"], r["SIDO"]) for r in narrow_to_majority(df).collect())
    assert got == [("u1", "A", "Seoul"), ("u1", "B", "Seoul"), ("u2", "D", None),
                   ("u3", "C", "Gyeonggi"), ("u4", "A", "Seoul"), ("u4", "M", "Seoul")]


def test_requests(spark):
    requests = spark.createDataFrame(
        [(1, "E_capital", "u1"), (2, "E_capital", None), (3, "E_capital", ""), (4, "E", "u1"),
         (5, "F_east", "u1"), (6, "G_west", "u1"), (7, " E_capital", "u1")],
        "request_id long, region string, user_id string")
    models = spark.createDataFrame([("E",), ("F",)], "region_id string")
    data = spark.createDataFrame([("E",)], "region_id string")
    got = {r["request_id"]: (r["region_id"], r["user"], r["error"])
           for r in req.resolve_requests(requests, models, data).collect()}
    assert got == {1: ("E", "u1", None), 2: ("E", "e000004", None), 3: ("E", "e000004", None),
                   4: (None, "u1", "Invalid region"),
                   5: ("F", "u1", "Data for region F not found."),
                   6: ("G", "u1", "Model for region G not found."),
                   7: (None, "u1", "Invalid region")}


def test_string_functions(spark):
    trips = spark.createDataFrame([("a_b_c",), ("a_",), ("abc",), (None,), (" e_e000123",)], "t string")
    assert [r[0] for r in trips.select(traveler_id("t")).collect()] == ["b", "", None, None, "e000123"]
    addrs = spark.createDataFrame([("  서울 중구",), ("경기\u3000수원",), ("인천\u00a0중구",), ("  ",),
                                   ("",), (None,), ("서울특별시 중구",)], "a string")
    assert [r[0] for r in addrs.select(province("a")).collect()] == \
        ["서울", "경기", "인천", None, None, None, "서울특별시"]


def test_unseen_pairs_small_blocks_equal_brute_force(spark):
    import itertools
    import random

    from tripwise.operators.catalog import unseen_pairs

    rnd = random.Random(5)
    rows = []
    for region in ("E", "F"):
        for k in range(300):
            rows.append((len(rows), region, f"u{rnd.randrange(40)}", f"p{rnd.randrange(25)}",
                         rnd.choice([None, 3.0, 4.0]), None))
    rows.append((len(rows), "E", None, "p99", 4.0, None))  # a place only a null user saw
    ratings = spark.createDataFrame(rows, "row_id long, region_id string, userID string, "
                                          "itemID string, rating double, SIDO string")
    got = {tuple(r) for r in unseen_pairs(ratings, user_block=3, item_block=4).collect()}
    want = set()
    for region in ("E", "F"):
        users = {r[2] for r in rows if r[1] == region and r[2] is not None}
        items = {r[3] for r in rows if r[1] == region}
        seen = {(r[2], r[3]) for r in rows if r[1] == region}
        want |= {(region, u, i) for u, i in itertools.product(users, items) if (u, i) not in seen}
    assert got == want


def test_visits_are_not_sorted_to_be_joined(spark):
    visits = spark.createDataFrame([], "row_id long, region_id string, TRAVEL_ID string, VISIT_AREA_NM string, LOTNO_ADDR string, "
                                       "VISIT_AREA_TYPE_CD int, DGSTFN double, REVISIT_INTENTION double, RCMDTN_INTENTION double")
    for rows in (prepare_ratings(visits), canonicalize_names(filter_min_support(visits))):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line and ("Inner" in line or "LeftOuter" in line)]
        assert len(joins) >= 2 and all("ShuffledHashJoin" in line for line in joins)
