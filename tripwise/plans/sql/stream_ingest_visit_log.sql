WITH t AS (@visit_problems)
SELECT row_id, region_id, TRAVEL_ID, VISIT_AREA_NM, VISIT_START_YMD, LOTNO_ADDR, VISIT_AREA_TYPE_CD,
       DGSTFN, REVISIT_INTENTION, RCMDTN_INTENTION
FROM t WHERE problem IS NULL
