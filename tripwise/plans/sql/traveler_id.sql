SELECT row_id,
       CASE WHEN strpos(TRAVEL_ID, '_') > 0 THEN string_split(TRAVEL_ID, '_')[2] END AS userID
FROM visit_area_info
