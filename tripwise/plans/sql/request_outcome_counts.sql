WITH a AS (@answers)
SELECT region,
       CASE WHEN error IS NOT NULL THEN error WHEN len(recommendations) > 0 THEN 'ok' ELSE 'empty' END AS outcome,
       count(*) AS n_requests, count(DISTINCT "user") AS n_users
FROM a GROUP BY ALL
