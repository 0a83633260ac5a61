WITH ratings AS (@prepared_ratings),
items AS (SELECT DISTINCT region_id, item_id, bias, factors FROM svd_items),
users AS (SELECT DISTINCT region_id, userID FROM ratings WHERE userID IS NOT NULL),
catalog AS (SELECT DISTINCT region_id, itemID FROM ratings),
pairs AS (
  SELECT u.region_id, u.userID, c.itemID FROM users u JOIN catalog c USING (region_id)
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.region_id = u.region_id
                    AND r.userID = u.userID AND r.itemID = c.itemID)
), scored AS (
  SELECT p.region_id, p.userID, p.itemID,
         greatest(m.rating_min, least(m.rating_max,
           m.mu + coalesce(su.bias, 0) + coalesce(i.bias, 0)
           + coalesce(list_dot_product(su.factors::DOUBLE[], i.factors::DOUBLE[]), 0))) AS score
  FROM pairs p JOIN svd_model m ON p.region_id = m.region_id
  LEFT JOIN svd_users su ON su.region_id = p.region_id AND su.user_id = p.userID
  LEFT JOIN items i ON i.region_id = p.region_id AND i.item_id = p.itemID
)
SELECT region_id, userID, rank::INT AS rank, itemID, score FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, userID ORDER BY round(score, 6) DESC, itemID) AS rank
  FROM scored) WHERE rank <= 5
