SELECT row_id,
       (coalesce(DGSTFN, 0) + coalesce(REVISIT_INTENTION, 0) + coalesce(RCMDTN_INTENTION, 0))
         / nullif((DGSTFN IS NOT NULL)::INT + (REVISIT_INTENTION IS NOT NULL)::INT
                  + (RCMDTN_INTENTION IS NOT NULL)::INT, 0) AS rating,
       (DGSTFN IS NOT NULL)::INT + (REVISIT_INTENTION IS NOT NULL)::INT
         + (RCMDTN_INTENTION IS NOT NULL)::INT AS n_scores
FROM visit_area_info
