WITH top AS (@top5_scored),
ratings AS (@prepared_ratings),
prov AS (SELECT DISTINCT region_id, itemID, SIDO FROM ratings),
att AS (SELECT t.region_id, t.userID, t.rank, t.itemID, p.SIDO, t.score
        FROM top t JOIN prov p USING (region_id, itemID)),
major AS (
  SELECT region_id, userID, SIDO AS majority FROM (
    SELECT region_id, userID, SIDO, count(*) AS n, min(rank) AS best
    FROM att WHERE SIDO IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY region_id, userID ORDER BY n DESC, best, SIDO) = 1
)
SELECT a.region_id, a.userID, a.rank, a.itemID, a.SIDO, a.score
FROM att a LEFT JOIN major m USING (region_id, userID)
WHERE m.majority IS NULL OR a.SIDO = m.majority
