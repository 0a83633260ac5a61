WITH p AS (@predictions)
SELECT region_id, count(*) AS n_rows, avg(true_rating) AS mean_true, avg(predicted_rating) AS mean_predicted
FROM p WHERE holdout GROUP BY ALL
