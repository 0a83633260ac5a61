WITH ratings AS (@prepared_ratings),
users AS (SELECT DISTINCT region_id, userID FROM ratings WHERE userID IS NOT NULL),
counts AS (
  SELECT region_id, userID, SIDO, count(*) AS n, min(row_id) AS first_row
  FROM ratings WHERE userID IS NOT NULL AND SIDO IS NOT NULL GROUP BY ALL
), per AS (
  SELECT * FROM counts
  QUALIFY row_number() OVER (PARTITION BY region_id, userID ORDER BY n DESC, first_row, SIDO) = 1
)
SELECT u.region_id, u.userID, p.SIDO, coalesce(p.n, 0) AS n_rows
FROM users u LEFT JOIN per p USING (region_id, userID)
