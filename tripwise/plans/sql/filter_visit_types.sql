SELECT row_id, region_id, VISIT_AREA_TYPE_CD FROM visit_area_info
WHERE VISIT_AREA_TYPE_CD BETWEEN 1 AND 8
