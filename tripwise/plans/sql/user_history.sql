WITH r AS (@resolved_requests),
ratings AS (@prepared_ratings),
pairs AS (SELECT DISTINCT region_id, "user" FROM r WHERE region_id IS NOT NULL)
SELECT DISTINCT p.region_id, p."user", t.itemID
FROM pairs p JOIN ratings t ON t.region_id = p.region_id AND t.userID = p."user"
