WITH ratings AS (@prepared_ratings)
SELECT region_id, userID, itemID, avg(rating) AS rating, count(*) AS n_visits
FROM ratings WHERE userID IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
