WITH lab AS (@labels)
SELECT region_id, userID, rank::INT AS rank, row_id, itemID, predicted_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, userID
                               ORDER BY round(predicted_rating, 6) DESC, row_id) AS rank
  FROM lab WHERE est_rec = 1)
WHERE rank <= 5
