WITH ratings AS (@prepared_ratings),
items AS (SELECT DISTINCT region_id, item_id, bias FROM svd_items),
catalog AS (SELECT DISTINCT region_id, itemID FROM ratings),
scored AS (
  SELECT c.region_id, c.itemID,
         greatest(m.rating_min, least(m.rating_max, m.mu + coalesce(i.bias, 0))) AS score
  FROM catalog c JOIN svd_model m USING (region_id)
  LEFT JOIN items i ON i.region_id = c.region_id AND i.item_id = c.itemID
)
SELECT region_id, rank::INT AS rank, itemID, score FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY round(score, 6) DESC, itemID) AS rank
  FROM scored) WHERE rank <= 5
