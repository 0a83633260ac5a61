WITH ratings AS (@prepared_ratings),
items AS (SELECT DISTINCT region_id, item_id FROM svd_items),
catalog AS (SELECT DISTINCT region_id, itemID FROM ratings),
travellers AS (SELECT DISTINCT region_id, userID FROM ratings WHERE userID IS NOT NULL)
SELECT m.region_id,
  (SELECT count(*) FROM catalog c WHERE c.region_id = m.region_id) AS items,
  (SELECT count(*) FROM catalog c WHERE c.region_id = m.region_id
     AND NOT EXISTS (SELECT 1 FROM items i WHERE i.region_id = c.region_id AND i.item_id = c.itemID)) AS cold_items,
  (SELECT count(*) FROM items i WHERE i.region_id = m.region_id
     AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.region_id = i.region_id AND c.itemID = i.item_id)) AS model_only_items,
  (SELECT count(*) FROM travellers t WHERE t.region_id = m.region_id) AS users,
  (SELECT count(*) FROM travellers t WHERE t.region_id = m.region_id
     AND NOT EXISTS (SELECT 1 FROM svd_users u WHERE u.region_id = t.region_id AND u.user_id = t.userID)) AS cold_users,
  (SELECT count(*) FROM svd_users u WHERE u.region_id = m.region_id
     AND NOT EXISTS (SELECT 1 FROM travellers t WHERE t.region_id = u.region_id AND t.userID = u.user_id)) AS model_only_users
FROM svd_model m
