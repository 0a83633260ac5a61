"""Model fitting against brute-force solutions on small made-up ratings."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripwise.operators.splits import dense_index, index_ratings


def _ratings(seed=7, regions=("E", "F"), n_users=60, n_items=12, n_rows=500):
    rng = np.random.default_rng(seed)
    rows = []
    for region in regions:
        ub = rng.normal(0, 0.5, n_users)
        ib = rng.normal(0, 0.5, n_items)
        for _ in range(n_rows):
            u, i = int(rng.integers(n_users)), int(rng.integers(n_items))
            r = float(np.clip(np.round(3.5 + ub[u] + ib[i] + rng.normal(0, 0.3)), 1, 5))
            rows.append((region, f"u{u}", f"p{i}", r))
    # A user and a place seen once, alone together: a weakly tied component.
    rows += [("E", "lonely", "remote", 5.0), ("F", "u1", "p1", 2.0)]
    return rows


def _exact(rows, region, lam):
    data = [r for r in rows if r[0] == region]
    users = sorted({r[1] for r in data})
    items = sorted({r[2] for r in data})
    ui = {u: k for k, u in enumerate(users)}
    ii = {i: len(users) + k for k, i in enumerate(items)}
    y = np.array([r[3] for r in data])
    mu = y.mean()
    n = len(users) + len(items)
    a = np.eye(n) * lam
    b = np.zeros(n)
    for (_, u, i, r) in data:
        cols = (ui[u], ii[i])
        for p in cols:
            b[p] += r - mu
            for q in cols:
                a[p, q] += 1
    x = np.linalg.solve(a, b)
    return mu, {("user", u): x[ui[u]] for u in users} | {("item", i): x[ii[i]] for i in items}


def test_dense_index_is_gapless_per_group(spark):
    rows = _ratings()
    df = spark.createDataFrame(rows, "region_id string, userID string, itemID string, rating double")
    idx = index_ratings(df).collect()
    groups = {}
    for r in idx:
        groups.setdefault((r["region_id"], r["kind"]), []).append(r["idx"])
    for key, values in groups.items():
        assert sorted(values) == list(range(len(values))), key
    counts = {(r["region_id"], r["kind"], r["id"]): r["n_rows"] for r in idx}
    assert counts[("E", "user", "lonely")] == 1
    keys = spark.createDataFrame([(k,) for k in "zyxwvutsrq"], "k string")
    ordered = sorted((r["k"], r["idx"]) for r in dense_index(keys, ["k"], num_partitions=3).collect())
    assert [i for _, i in ordered] == list(range(10))
