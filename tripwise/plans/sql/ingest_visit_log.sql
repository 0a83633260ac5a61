WITH t AS (@visit_problems)
SELECT row_id, region_id, problem FROM t
