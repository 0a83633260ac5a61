WITH ratings AS (@prepared_ratings)
SELECT region_id, itemID, arg_max_null(SIDO, row_id) AS SIDO, max(row_id) AS last_row_id
FROM ratings GROUP BY ALL
