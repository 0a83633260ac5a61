WITH p AS (@predictions)
SELECT region_id, count(*) AS n_rows, sqrt(avg((predicted_rating - true_rating) ^ 2)) AS rmse,
       avg(abs(predicted_rating - true_rating)) AS mae
FROM p WHERE holdout GROUP BY ALL
