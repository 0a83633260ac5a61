"""Travellers that a stored model doesn't know, fitted to its places."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_taste(places: np.ndarray, counts: np.ndarray, targets: np.ndarray, reg_bias: float,
              reg_factors: float) -> np.ndarray:
    """Bias and factors of one traveller, by ridge regression on the factors of rated places.

    ``targets`` are mean ratings less what the model expects of anyone.  The
    penalties count once for each rating; of several solutions the shortest is taken.
    """
    design = np.hstack([np.ones((len(places), 1)), places]) * np.sqrt(counts)[:, None]
    penalty = np.full(design.shape[1], reg_factors)
    penalty[0] = reg_bias
    design = np.vstack([design, np.diag(np.sqrt(penalty * counts.sum()))])
    wanted = np.concatenate([targets * np.sqrt(counts), np.zeros(len(penalty))])
    return np.linalg.lstsq(design, wanted, rcond=None)[0]


def fit_new_travellers(rated: DataFrame, model: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """User terms ``(region_id, userID, bias, factors)`` for travellers without any in ``users``.

    Only ratings of places in ``items`` count; a traveller without such ratings
    gets no row.  Repeated visits are summed first, so a group holds at most
    one row for each place of its region.
    """
    scale = model.select("region_id", "mu", "reg_bu", "reg_all")
    visits = (rated.join(users, ["region_id", "userID"], "left_anti")
              .groupBy("region_id", "userID", "itemID")
              .agg(F.count("*").alias("n"), F.avg("rating").alias("rating"))
              .join(items.select("region_id", "itemID", "bias", "factors"), ["region_id", "itemID"])
              .join(F.broadcast(scale), "region_id")
              .select("region_id", "userID", "n", "factors", "reg_bu", "reg_all",
                      (F.col("rating") - F.col("mu") - F.col("bias")).alias("target")))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        places = np.array(rows["factors"].tolist(), np.float64).reshape(len(rows), -1)
        taste = fit_taste(places, rows["n"].to_numpy(np.float64), rows["target"].to_numpy(),
                          first["reg_bu"], first["reg_all"])
        return pd.DataFrame({"region_id": [first["region_id"]], "userID": [first["userID"]],
                             "bias": [taste[0]], "factors": [taste[1:]]})

    return visits.groupBy("region_id", "userID").applyInPandas(
        fit, "region_id string, userID string, bias double, factors array<double>")
