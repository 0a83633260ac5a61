WITH recommended AS (@recommend_all_users),
rated AS (SELECT * FROM (@prepared_ratings) WHERE userID IS NOT NULL AND rating IS NOT NULL),
usual AS (SELECT region_id, userID, avg(rating) AS usual FROM rated GROUP BY ALL),
liked AS (
  SELECT region_id, userID, itemID AS because FROM rated JOIN usual USING (region_id, userID)
  GROUP BY ALL HAVING round(avg(rating), 6) >= round(any_value(usual), 6)
), items AS (
  SELECT DISTINCT region_id, item_id, factors::DOUBLE[] AS q FROM svd_items
  WHERE list_dot_product(factors::DOUBLE[], factors::DOUBLE[]) > 0
), near AS (
  SELECT r.region_id, r.userID, r.itemID, l.because, list_cosine_similarity(a.q, b.q) AS similarity
  FROM (SELECT DISTINCT region_id, userID, itemID FROM recommended) r JOIN liked l USING (region_id, userID)
  JOIN items a ON a.region_id = r.region_id AND a.item_id = r.itemID
  JOIN items b ON b.region_id = r.region_id AND b.item_id = l.because
), best AS (
  SELECT * FROM near WHERE round(similarity, 6) > 0
  QUALIFY row_number() OVER (PARTITION BY region_id, userID, itemID
                             ORDER BY round(similarity, 6) DESC, because) = 1
)
SELECT r.region_id, r.userID, r.itemID, b.because, b.similarity
FROM recommended r LEFT JOIN best b USING (region_id, userID, itemID)
