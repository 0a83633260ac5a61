-- Prepared ratings: type filter, name support, modal name per address, projection.
WITH typed AS (
  SELECT * FROM visit_area_info WHERE VISIT_AREA_TYPE_CD BETWEEN 1 AND 8
), supported AS (
  SELECT * FROM typed
  WHERE VISIT_AREA_NM IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY region_id, VISIT_AREA_NM) >= 2
), name_counts AS (
  SELECT region_id, LOTNO_ADDR, VISIT_AREA_NM, count(*) AS n
  FROM supported WHERE LOTNO_ADDR IS NOT NULL
  GROUP BY ALL
), modal AS (
  SELECT region_id, LOTNO_ADDR, VISIT_AREA_NM AS modal_name
  FROM name_counts
  QUALIFY row_number() OVER (PARTITION BY region_id, LOTNO_ADDR ORDER BY n DESC, VISIT_AREA_NM ASC) = 1
)
SELECT s.row_id, s.region_id,
       CASE WHEN strpos(s.TRAVEL_ID, '_') > 0 THEN string_split(s.TRAVEL_ID, '_')[2] END AS userID,
       coalesce(m.modal_name, s.VISIT_AREA_NM) AS itemID,
       (coalesce(DGSTFN, 0) + coalesce(REVISIT_INTENTION, 0) + coalesce(RCMDTN_INTENTION, 0))
         / nullif((DGSTFN IS NOT NULL)::INT + (REVISIT_INTENTION IS NOT NULL)::INT
                  + (RCMDTN_INTENTION IS NOT NULL)::INT, 0) AS rating,
       nullif(regexp_extract(s.LOTNO_ADDR,
         '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), '') AS SIDO
FROM supported s LEFT JOIN modal m ON s.region_id = m.region_id AND s.LOTNO_ADDR = m.LOTNO_ADDR
