WITH stale AS (@stale_ratings), fresh AS (@prepared_ratings)
SELECT * FROM stale WHERE region_id <> 'G'
UNION ALL
SELECT * FROM fresh WHERE region_id = 'G'
