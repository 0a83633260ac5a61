WITH lab AS (@labels),
top AS (
  SELECT region_id, userID, itemID,
         row_number() OVER (PARTITION BY region_id, userID ORDER BY round(predicted_rating, 6) DESC, row_id) AS rank
  FROM lab WHERE est_rec = 1
  QUALIFY rank <= 5
)
SELECT region_id, userID, list(itemID ORDER BY rank) AS recommendation FROM top GROUP BY ALL
