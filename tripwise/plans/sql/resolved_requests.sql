WITH ratings AS (@prepared_ratings),
labels(region, region_id) AS (VALUES ('E_capital', 'E'), ('F_east', 'F'), ('G_west', 'G'), ('H_jeju', 'H')),
data AS (SELECT DISTINCT region_id FROM ratings)
SELECT q.request_id, q.region, l.region_id,
       CASE WHEN q.user_id IS NULL OR q.user_id = '' THEN 'e000004' ELSE q.user_id END AS "user",
       CASE WHEN l.region_id IS NULL THEN 'Invalid region'
            WHEN l.region_id NOT IN (SELECT region_id FROM svd_model) THEN 'Model for region ' || l.region_id || ' not found.'
            WHEN l.region_id NOT IN (SELECT region_id FROM data) THEN 'Data for region ' || l.region_id || ' not found.'
       END AS error
FROM recommend_requests q LEFT JOIN labels l ON q.region = l.region
