WITH p AS (@predictions),
ratings AS (@prepared_ratings),
last_prov AS (SELECT region_id, itemID, arg_max_null(SIDO, row_id) AS SIDO FROM ratings GROUP BY ALL),
h AS (SELECT * FROM p WHERE holdout),
means AS (SELECT region_id, avg(true_rating) AS mt, avg(predicted_rating) AS mp FROM h GROUP BY ALL)
SELECT h.row_id, h.region_id, h.userID, h.itemID, h.true_rating, h.predicted_rating, l.SIDO,
       CASE WHEN round(h.true_rating, 6) > round(m.mt, 6) THEN 1 ELSE 0 END AS true_rec,
       CASE WHEN round(h.predicted_rating, 6) > round(m.mp, 6) THEN 1 ELSE 0 END AS est_rec
FROM h JOIN means m USING (region_id) LEFT JOIN last_prov l USING (region_id, itemID)
