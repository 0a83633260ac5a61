WITH p AS (@predictions)
SELECT region_id, userID, itemID, any_value(predicted_rating) AS predicted_rating,
       avg(true_rating) AS true_mean, count(*) AS n_visits
FROM p GROUP BY ALL
