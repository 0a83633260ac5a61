WITH split AS (@rated_split),
items AS (SELECT DISTINCT region_id, item_id, bias, factors FROM svd_items)
SELECT s.row_id, s.region_id, s.userID, s.itemID, s.rating AS true_rating,
       greatest(m.rating_min, least(m.rating_max,
         m.mu + coalesce(u.bias, 0) + coalesce(i.bias, 0)
         + coalesce(list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]), 0))) AS predicted_rating,
       s.holdout
FROM split s JOIN svd_model m ON s.region_id = m.region_id
LEFT JOIN svd_users u ON u.region_id = s.region_id AND u.user_id = s.userID
LEFT JOIN items i ON i.region_id = s.region_id AND i.item_id = s.itemID
