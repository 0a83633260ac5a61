WITH lab AS (@labels),
major AS (
  SELECT region_id, userID, SIDO AS majority FROM (
    SELECT region_id, userID, SIDO, count(*) AS n, min(row_id) AS first_row
    FROM lab WHERE est_rec = 1 AND SIDO IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY region_id, userID ORDER BY n DESC, first_row, SIDO) = 1
)
SELECT row_id, region_id, userID, SIDO, est_rec,
       CASE WHEN est_rec = 1 AND SIDO = major.majority THEN 1 ELSE 0 END AS pred_rec
FROM lab LEFT JOIN major USING (region_id, userID)
