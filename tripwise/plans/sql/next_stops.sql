WITH ratings AS (@prepared_ratings),
stops AS (
  SELECT r.region_id, r.itemID, lead(r.itemID) OVER (
           PARTITION BY r.region_id, r.userID, v.VISIT_START_YMD ORDER BY v.VISIT_ORDER, r.row_id) AS next_id
  FROM ratings r JOIN visit_area_info v USING (row_id) WHERE r.userID IS NOT NULL
), moves AS (
  SELECT region_id, itemID, next_id, count(*) AS moves FROM stops WHERE next_id <> itemID GROUP BY ALL
)
SELECT region_id, itemID,
       (row_number() OVER (PARTITION BY region_id, itemID ORDER BY moves DESC, next_id))::INT AS rank,
       next_id, moves, moves / sum(moves) OVER (PARTITION BY region_id, itemID) AS share
FROM moves QUALIFY rank <= 5
