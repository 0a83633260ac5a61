WITH r AS (@resolved_requests),
ratings AS (@prepared_ratings),
items AS (SELECT DISTINCT region_id, item_id, bias, factors FROM svd_items),
targets AS (SELECT DISTINCT region_id, "user" FROM r WHERE error IS NULL),
catalog AS (SELECT DISTINCT region_id, itemID FROM ratings),
pairs AS (
  SELECT t.region_id, t."user", c.itemID FROM targets t JOIN catalog c USING (region_id)
  WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.region_id = t.region_id
                    AND x.userID = t."user" AND x.itemID = c.itemID)
), scored AS (
  SELECT p.region_id, p."user", p.itemID,
         greatest(m.rating_min, least(m.rating_max,
           m.mu + coalesce(su.bias, 0) + coalesce(i.bias, 0)
           + coalesce(list_dot_product(su.factors::DOUBLE[], i.factors::DOUBLE[]), 0))) AS score
  FROM pairs p JOIN svd_model m ON p.region_id = m.region_id
  LEFT JOIN svd_users su ON su.region_id = p.region_id AND su.user_id = p."user"
  LEFT JOIN items i ON i.region_id = p.region_id AND i.item_id = p.itemID
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_id, "user" ORDER BY round(score, 6) DESC, itemID) AS rank
  FROM scored QUALIFY rank <= 5
), lists AS (
  SELECT region_id, "user", list(itemID ORDER BY rank) AS recommendations FROM ranked GROUP BY ALL
)
SELECT r.request_id, r.region, r."user",
       CASE WHEN r.error IS NULL THEN coalesce(l.recommendations, []::VARCHAR[]) END AS recommendations,
       r.error
FROM r LEFT JOIN lists l USING (region_id, "user")
