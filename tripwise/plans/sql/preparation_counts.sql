WITH ratings AS (@prepared_ratings),
split AS (@rated_split),
v AS (SELECT region_id, count(*) AS visits,
             count(*) FILTER (WHERE VISIT_AREA_TYPE_CD BETWEEN 1 AND 8) AS tourist_rows
      FROM visit_area_info GROUP BY ALL),
renamed AS (SELECT r.region_id, count(*) AS renamed_rows FROM ratings r JOIN visit_area_info v USING (row_id)
            WHERE v.LOTNO_ADDR IS NOT NULL AND r.itemID <> v.VISIT_AREA_NM GROUP BY ALL),
r AS (SELECT region_id, count(*) AS rating_rows, count(*) FILTER (WHERE rating IS NULL) AS null_ratings,
             count(*) FILTER (WHERE userID IS NULL) AS null_users, count(DISTINCT userID) AS users,
             count(DISTINCT itemID) AS items FROM ratings GROUP BY ALL),
h AS (SELECT region_id, count(*) FILTER (WHERE holdout) AS holdout_rows FROM split GROUP BY ALL)
SELECT v.region_id, v.visits, v.tourist_rows, coalesce(r.rating_rows, 0) AS rating_rows,
       coalesce(renamed.renamed_rows, 0) AS renamed_rows, coalesce(r.null_ratings, 0) AS null_ratings,
       coalesce(r.null_users, 0) AS null_users, coalesce(r.users, 0) AS users, coalesce(r.items, 0) AS items,
       coalesce(h.holdout_rows, 0) AS holdout_rows
FROM v LEFT JOIN r USING (region_id) LEFT JOIN renamed USING (region_id) LEFT JOIN h USING (region_id)
