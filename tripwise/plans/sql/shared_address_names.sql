WITH supported AS (@supported_visits),
counts AS (
  SELECT region_id, LOTNO_ADDR, VISIT_AREA_NM, count(*) AS name_rows
  FROM supported WHERE LOTNO_ADDR IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_id, LOTNO_ADDR ORDER BY name_rows DESC, VISIT_AREA_NM) AS rank,
         count(*) OVER (PARTITION BY region_id, LOTNO_ADDR) AS n_names
  FROM counts
)
SELECT region_id, LOTNO_ADDR, VISIT_AREA_NM, name_rows, rank = 1 AS modal, rank::INT AS rank
FROM ranked WHERE n_names >= 2
