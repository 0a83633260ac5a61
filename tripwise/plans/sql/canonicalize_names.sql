WITH ratings AS (@prepared_ratings)
SELECT r.row_id, r.region_id, v.VISIT_AREA_NM, r.itemID
FROM ratings r JOIN visit_area_info v ON r.row_id = v.row_id
WHERE v.LOTNO_ADDR IS NOT NULL AND r.itemID <> v.VISIT_AREA_NM
