WITH ratings AS (@prepared_ratings)
SELECT region_id, itemID, SIDO, count(*) AS n_rows FROM ratings GROUP BY ALL
