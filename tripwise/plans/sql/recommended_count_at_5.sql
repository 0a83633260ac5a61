WITH r AS (@relabelled),
o AS (SELECT *, row_number() OVER (PARTITION BY region_id, userID
                 ORDER BY true_rec_major DESC, round(predicted_rating, 6) DESC, row_id) AS rank FROM r)
SELECT region_id, userID, sum(CASE WHEN rank <= 5 THEN est_rec ELSE 0 END)::INT AS n_recommended,
       count(*) AS n_rows
FROM o GROUP BY ALL
