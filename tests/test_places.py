"""Place names, similar places, new travellers and popularity against brute force on whole small tables."""

import random
import tempfile
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tripwise.operators.scoring import round_half_up
from tripwise.plans import evaluation, inputs, serving, training

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_similar_places(spark, data_root, scale):
    items = pd.read_parquet(f"{data_root}/{scale}/svd_items.parquet").drop_duplicates(["region_id", "item_id"])
    want = {}
    for region, own in items.groupby("region_id"):
        vectors = {i: np.array(v, float) for i, v in zip(own["item_id"], own["factors"]) if np.any(v)}
        vectors = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
        for i, v in vectors.items():
            others = sorted((-round(float(v @ w), 6), j) for j, w in vectors.items() if j != i)
            want |= {(region, i, rank): (j, -s) for rank, (s, j) in enumerate(others[:5], 1)}
    found = serving.similar_places(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len(want)
    for r in found:
        place, similarity = want[r["region_id"], r["item_id"], r["rank"]]
        assert r["similar_id"] == place and r["similarity"] == pytest.approx(similarity, abs=1e-5)


def _tables(spark, data):
    model, users, items = (t.toPandas() for t in inputs.model(spark, data))
    return inputs.ratings(spark, data).toPandas(), model.set_index("region_id"), users, items


@pytest.mark.parametrize("scale", SCALES)
def test_new_travellers(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    ratings, model, users, items = _tables(spark, data)
    known = set(zip(users["region_id"], users["userID"]))
    terms = {(r.region_id, r.itemID): (r.bias, np.array(r.factors, float)) for r in items.itertuples()}
    places = ratings.groupby("region_id")["itemID"].agg(set)
    want = {}
    for (region, user), own in ratings[ratings["region_id"].isin(model.index)].groupby(["region_id", "userID"]):
        rated = [(r.rating, *terms[region, r.itemID]) for r in own.dropna(subset=["rating"]).itertuples()
                 if (region, r.itemID) in terms]
        if (region, user) in known or not rated:
            continue
        m = model.loc[region]
        x = np.array([[1, *q] for _, _, q in rated])
        y = np.array([r - m["mu"] - b for r, b, _ in rated])
        penalty = len(rated) * np.diag([m["reg_bu"]] + [m["reg_all"]] * (x.shape[1] - 1))
        taste = np.linalg.pinv(x.T @ x + penalty) @ x.T @ y
        none = (0.0, np.zeros(len(taste) - 1))
        scores = []
        for place in places[region] - set(own["itemID"]):
            b, q = terms.get((region, place), none)
            scores.append((-round(float(np.clip(m["mu"] + b + taste @ [1, *q], m["rating_min"], m["rating_max"])), 6),
                           place))
        want |= {(region, user, rank): (place, -s) for rank, (s, place) in enumerate(sorted(scores)[:5], 1)}
    found = serving.recommend_new_travellers(spark, data).collect()
    assert len(found) == len(want) > 0
    for r in found:
        place, score = want[r["region_id"], r["userID"], r["rank"]]
        assert r["itemID"] == place and r["score"] == pytest.approx(score, abs=1e-5)


@pytest.mark.parametrize("scale", SCALES)
def test_model_beside_popularity(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    ratings, model, _, _ = _tables(spark, data)
    split = inputs.split(spark, data).select("row_id", "holdout").toPandas()
    held, train = set(split["row_id"][split["holdout"]]), set(split["row_id"][~split["holdout"]])
    found = {(r["region_id"], r["recommender"]): r for r in evaluation.compare_with_popularity(spark, data).collect()}
    regions = set()
    for region, own in ratings[ratings["region_id"].isin(model.index)].groupby("region_id"):
        visits = Counter({i: 0 for i in own["itemID"]})
        visits.update(own["itemID"][own["row_id"].isin(train)])
        order = sorted(visits, key=lambda i: (-visits[i], i))
        shares, listed = [], set()
        for _, rows in own.groupby("userID"):
            seen = set(rows["itemID"][~rows["row_id"].isin(held)])
            targets = set(rows["itemID"]) - seen
            if targets:
                top = [i for i in order if i not in seen][:5]
                listed |= set(top)
                shares.append(len(targets & set(top)) / len(targets))
        if shares:
            regions.add(region)
            r = found[region, "popular"]
            assert (r["users"], r["places"]) == (len(shares), len(listed))
            assert r["recall"] == pytest.approx(np.mean(shares))
            assert r["hit_share"] == pytest.approx(np.mean([s > 0 for s in shares]))
            assert found[region, "model"]["users"] == len(shares)
    assert set(found) == {(region, name) for region in regions for name in ("model", "popular")}


def test_rounding_equals_that_of_columns(spark):
    rng = random.Random(3)
    values = [rng.randrange(1, 5_000_000) / 1e6 + 5e-7 for _ in range(2_000)] + [-0.0000005, 0.1, 5.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(F.round("v", 6)).collect()
    assert round_half_up(np.array(values)).tolist() == [r[0] for r in rows]
