WITH split AS (@rated_split)
SELECT row_id, region_id, holdout FROM split
