WITH split AS (@rated_split),
g AS (SELECT row_id, region_id, ('0x' || substr(md5('42:fold:' || row_id::VARCHAR), 1, 8))::UBIGINT AS g FROM split)
SELECT row_id, region_id, (g % 3)::INT AS fold_3, (g % 5)::INT AS fold_5, (g % 10)::INT AS fold_10 FROM g
