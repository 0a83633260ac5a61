WITH ratings AS (@prepared_ratings)
SELECT region_id, itemID, count(*) AS n_rows, count(rating) AS n_rated, count(DISTINCT userID) AS n_users
FROM ratings GROUP BY ALL
