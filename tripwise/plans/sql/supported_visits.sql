SELECT * FROM visit_area_info
WHERE VISIT_AREA_TYPE_CD BETWEEN 1 AND 8 AND VISIT_AREA_NM IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY region_id, VISIT_AREA_NM) >= 2
