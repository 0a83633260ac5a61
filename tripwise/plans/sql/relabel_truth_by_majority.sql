WITH r AS (@relabelled)
SELECT row_id, region_id, userID, SIDO, true_rec, true_rec_major FROM r
