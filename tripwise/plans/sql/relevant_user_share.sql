WITH r AS (@relabelled),
u AS (SELECT region_id, userID, max(true_rec_major) AS rel FROM r GROUP BY ALL)
SELECT region_id, count(*) AS users, avg(rel)::DOUBLE AS share FROM u GROUP BY ALL
