"""Checks for queries whose results are not exactly determined."""

from pyspark.sql import functions as F

from tripwise.plans import inputs, training


def test_train_and_recommend_all_properties(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    recs = training.train_and_recommend_all(spark, data_dir).toPandas()
    ratings = inputs.ratings(spark, data_dir).toPandas()
    catalogue = set(zip(ratings.region_id, ratings.itemID))
    seen = set(zip(ratings.region_id, ratings.userID, ratings.itemID))
    assert len(recs) > 0
    for r in recs.itertuples():
        assert (r.region_id, r.itemID) in catalogue
        assert (r.region_id, r.userID, r.itemID) not in seen
        assert 1.0 <= r.score <= 5.0 and 1 <= r.rank <= 5
    for (_, _), g in recs.groupby(["region_id", "userID"]):
        g = g.sort_values("rank")
        keys = list(zip(-g.score.round(6), g.itemID))
        assert keys == sorted(keys)
        provinces = set(g.SIDO.dropna())
        assert len(provinces) <= 1
    users = ratings.dropna(subset=["userID"])
    per_region_items = ratings.groupby("region_id").itemID.nunique()
    visited = users.groupby(["region_id", "userID"]).itemID.nunique()
    with_unseen = {k for k, n in visited.items() if n < per_region_items[k[0]]}
    assert with_unseen <= set(zip(recs.region_id, recs.userID))
