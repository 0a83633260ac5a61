WITH ratings AS (@prepared_ratings)
SELECT *, (('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::UBIGINT % 100) < 20 AS holdout
FROM ratings WHERE rating IS NOT NULL AND userID IS NOT NULL
