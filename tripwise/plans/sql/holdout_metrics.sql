WITH lab AS (@labels),
r AS (@relabelled),
lists AS (@holdout_lists),
errs AS (SELECT region_id, sqrt(avg((predicted_rating - true_rating) ^ 2)) AS rmse,
                avg(abs(predicted_rating - true_rating)) AS mae,
                avg(true_rating) AS mean_true, avg(predicted_rating) AS mean_predicted
         FROM lab GROUP BY ALL),
share AS (SELECT region_id, avg(rel)::DOUBLE AS share
          FROM (SELECT region_id, userID, max(true_rec_major) AS rel FROM r GROUP BY ALL) GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY region_id, userID
                 ORDER BY round(predicted_rating, 6) DESC, row_id) AS rk FROM r),
u AS (SELECT region_id, userID,
             sum(CASE WHEN rk <= 5 AND est_rec = 1 AND true_rec_major = 1 THEN 1 ELSE 0 END) AS hits,
             sum(true_rec_major) AS relevant FROM o GROUP BY ALL),
rec AS (SELECT region_id, avg(CASE WHEN relevant > 0 THEN hits::DOUBLE / relevant ELSE 0 END) AS recall
        FROM u GROUP BY ALL),
listed AS (SELECT region_id, count(*) AS listed_users FROM lists GROUP BY ALL)
SELECT e.region_id, e.rmse, e.mae, e.mean_true, e.mean_predicted, s.share, c.recall,
       coalesce(l.listed_users, 0) AS listed_users
FROM errs e JOIN share s USING (region_id) JOIN rec c USING (region_id) LEFT JOIN listed l USING (region_id)
