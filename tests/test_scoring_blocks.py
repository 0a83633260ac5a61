"""Ranking by blocks on made-up models: equal to brute force, with fewer blocks read and fewer copies made."""

import numpy as np
import pytest

from tripwise.operators import scoring

MODEL = "region_id string, mu double, rating_min double, rating_max double"


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(12)
    model = spark.createDataFrame([("E", 3.0, 1.0, 5.0), ("F", 3.5, 1.0, 5.0)], MODEL)
    users = [(r, f"u{n:03}", float(rng.normal(0, 0.2)), rng.normal(0, 0.2, 3).tolist()) for r in "EF" for n in range(150)]
    items = [(r, f"p{n:03}", float(rng.normal(0, 0.6)), rng.normal(0, 0.2, 3).tolist())
             for r, count in (("E", 200), ("F", 9)) for n in range(count)]
    seen = [(r, f"u{n:03}", [f"p{i:03}" for i in rng.choice(200, n % 60, replace=False)]) for r in "EF" for n in range(160)]
    terms = "region_id string, {} string, bias double, factors array<double>"
    return (spark.createDataFrame(seen, "region_id string, userID string, seen array<string>"),
            spark.createDataFrame([i[:2] for i in items] + [("E", "unknown")], "region_id string, itemID string"), model,
            spark.createDataFrame(users, terms.format("userID")), spark.createDataFrame(items, terms.format("itemID")))


def _brute_force(targets, catalog, model, users, items, k):
    scale = {r[0]: r[1:] for r in model.collect()}
    u, i = ({(r[0], r[1]): (r[2], np.array(r[3])) for r in t.collect()} for t in (users, items))
    places, none, out = catalog.collect(), (0.0, np.zeros(3)), set()
    for region, user, seen in targets.collect():
        mu, low, high = scale[region]
        bias, own = u.get((region, user), none)
        scores = []
        for r, item in places:
            if r == region and item not in seen:
                b, q = i.get((r, item), none)
                scores.append((-round(min(high, max(low, mu + bias + b + own @ q)), 6), item))
        out |= {(region, user, rank, item) for rank, (_, item) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_blocks_that_cannot_reach_the_best_places_are_skipped(tables, monkeypatch):
    opened, plain = [], scoring.open_blocks

    def counted(*args):
        found = plain(*args)
        opened.append(found.count())
        return found

    monkeypatch.setattr(scoring, "open_blocks", counted)
    monkeypatch.setattr(scoring, "CELLS", 500)
    want = _brute_force(*tables, 5)
    for user_block, item_block in ((40, 10), (None, 4_096)):
        ranked = scoring.top_k_unseen(*tables, 5, user_block, item_block).collect()
        assert {tuple(r)[:4] for r in ranked} == want and len(ranked) == len(want)
    assert len(opened) == 1 and 0 < opened[0] < 0.4 * 160 * 20


def test_more_users_mean_larger_blocks_not_more_copies(spark, monkeypatch):
    monkeypatch.setattr(scoring, "USER_BLOCK", 10)
    copies = []
    for count in (1_000, 10_000):
        users = spark.range(count).selectExpr("'E' AS region_id", "string(id) AS userID", "array('a') AS seen")
        places = spark.range(7).selectExpr("'E' AS region_id", "string(id) AS itemID")
        copies.append(scoring.assign_blocks(users, places, "userID", "itemID")[1].count() / 7)
    assert copies[1] <= 1.1 * copies[0]


def test_best_columns_equal_a_full_sort():
    rng = np.random.default_rng(3)
    for _ in range(500):
        count, width, k = rng.integers(1, 6), rng.integers(1, 300), rng.integers(1, 8)
        # Many scores are equal, beyond the scale or left out.
        scores = rng.normal(3, rng.choice([1e-5, 1, 3]), (count, width)).round(rng.choice([2, 6, 7, 9]))
        scores[rng.random((count, width)) < rng.choice([0, 0.3, 0.95, 1])] = -np.inf
        open_ = scores > -np.inf
        clipped = np.clip(scores, 1, 5)
        key = np.where(open_, scoring.round_half_up(clipped), -np.inf)
        order = np.argsort(-key, axis=1, kind="stable")[:, :k]
        want = [(row, column, clipped[row, column]) for row in range(count) for column in order[row] if open_[row, column]]
        assert list(zip(*scoring.best_columns(scores, k, 1.0, 5.0))) == want
