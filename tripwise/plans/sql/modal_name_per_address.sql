WITH supported AS (@supported_visits),
counts AS (
  SELECT region_id, LOTNO_ADDR, VISIT_AREA_NM, count(*) AS name_rows
  FROM supported WHERE LOTNO_ADDR IS NOT NULL GROUP BY ALL
)
SELECT region_id, LOTNO_ADDR, VISIT_AREA_NM AS itemID, name_rows,
       sum(name_rows) OVER (PARTITION BY region_id, LOTNO_ADDR) AS address_rows,
       count(*) OVER (PARTITION BY region_id, LOTNO_ADDR) AS n_names
FROM counts
QUALIFY row_number() OVER (PARTITION BY region_id, LOTNO_ADDR ORDER BY name_rows DESC, VISIT_AREA_NM) = 1
