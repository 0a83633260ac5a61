WITH r AS (@relabelled)
SELECT row_id, region_id, userID,
       row_number() OVER (PARTITION BY region_id, userID
                          ORDER BY true_rec_major DESC, round(predicted_rating, 6) DESC, row_id)::INT AS rank
FROM r
