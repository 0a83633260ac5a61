WITH r AS (@relabelled),
o AS (SELECT *, row_number() OVER (PARTITION BY region_id, userID
                 ORDER BY round(predicted_rating, 6) DESC, row_id) AS rk FROM r),
u AS (SELECT region_id, userID,
             sum(CASE WHEN rk <= 5 AND est_rec = 1 AND true_rec_major = 1 THEN 1 ELSE 0 END) AS hits,
             sum(true_rec_major) AS relevant
      FROM o GROUP BY ALL)
SELECT region_id, count(*) AS users,
       avg(CASE WHEN relevant > 0 THEN hits::DOUBLE / relevant ELSE 0 END) AS recall
FROM u GROUP BY ALL
