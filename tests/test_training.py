"""Training jobs on the smallest tables, with a small grid where the whole one would take hours."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripwise.plans import inputs, training


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"


def test_bias_model_equals_exact_solution(spark, data_root):
    data = f"{data_root}/sf0.001"
    got = {(r["region_id"], r["kind"], r["id"]): r["bias"] for r in training.fit_bias_model(spark, data).collect()}
    train = inputs.training(spark, data).select("region_id", "userID", "itemID", "rating").toPandas()
    for region, rows in train.groupby("region_id"):
        users, u = np.unique(rows["userID"], return_inverse=True)
        items, i = np.unique(rows["itemID"], return_inverse=True)
        n, mu = len(users) + len(items), rows["rating"].mean()
        design = np.zeros((len(rows), n))
        design[np.arange(len(rows)), u] = 1
        design[np.arange(len(rows)), len(users) + i] = 1
        exact = np.linalg.solve(design.T @ design + 0.02 * np.eye(n), design.T @ (rows["rating"] - mu))
        assert got[region, "global", ""] == pytest.approx(mu)
        for k, value in zip([("user", x) for x in users] + [("item", x) for x in items], exact):
            assert got[(region, *k)] == pytest.approx(value, abs=1e-4)


def test_bias_only_baseline_and_top_places(spark, data_root):
    data = f"{data_root}/sf0.001"
    errors = training.baseline_errors(spark, data).collect()
    held = {r["region_id"]: r["count"] for r in inputs.holdout(spark, data).groupBy("region_id").count().collect()}
    assert {r["region_id"]: r["n_holdout"] for r in errors} == held
    assert all(0 < r["mae_bias"] <= r["rmse_bias"] < 2 for r in errors)
    top = training.bias_model_top5(spark, data)
    assert top.groupBy("region_id", "userID").count().agg(F.max("count")).first()[0] <= 5
    seen = inputs.ratings(spark, data).select("region_id", "userID", "itemID")
    assert top.join(seen, ["region_id", "userID", "itemID"], "left_semi").count() == 0
