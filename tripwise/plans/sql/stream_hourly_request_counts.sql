SELECT region, date_trunc('hour', requested_at) AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS n_default_user
FROM recommend_requests GROUP BY ALL
