WITH top AS (@top5_scored),
ratings AS (@prepared_ratings),
prov AS (SELECT DISTINCT region_id, itemID, SIDO FROM ratings)
SELECT t.region_id, t.userID, t.rank, t.itemID, p.SIDO
FROM top t JOIN prov p USING (region_id, itemID)
