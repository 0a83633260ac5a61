WITH r AS (@resolved_requests)
SELECT request_id, region_id, "user", error FROM r
