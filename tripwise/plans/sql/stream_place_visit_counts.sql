SELECT region_id, VISIT_AREA_NM, count(*) AS visits,
       count(DISTINCT CASE WHEN strpos(TRAVEL_ID, '_') > 0 THEN string_split(TRAVEL_ID, '_')[2] END) AS travellers,
       min(VISIT_START_YMD) AS first_date, max(VISIT_START_YMD) AS last_date
FROM visit_area_info WHERE VISIT_AREA_NM IS NOT NULL GROUP BY ALL
