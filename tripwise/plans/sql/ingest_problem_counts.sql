WITH tagged AS (
  SELECT region_id,
    CASE WHEN TRAVEL_ID IS NULL OR strpos(TRAVEL_ID, '_') = 0 OR string_split(TRAVEL_ID, '_')[2] = '' THEN 'no_traveller'
         WHEN VISIT_AREA_NM IS NULL
              OR regexp_replace(VISIT_AREA_NM, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') = '' THEN 'no_place'
         WHEN VISIT_AREA_TYPE_CD IS NULL THEN 'no_type'
         WHEN DGSTFN IS NULL AND REVISIT_INTENTION IS NULL AND RCMDTN_INTENTION IS NULL THEN 'no_score'
         WHEN DGSTFN < 1 OR DGSTFN > 5 OR REVISIT_INTENTION < 1 OR REVISIT_INTENTION > 5
              OR RCMDTN_INTENTION < 1 OR RCMDTN_INTENTION > 5 THEN 'score_out_of_range'
         ELSE 'valid' END AS outcome
  FROM visit_area_info
)
SELECT region_id, outcome, count(*) AS n_rows FROM tagged GROUP BY ALL
