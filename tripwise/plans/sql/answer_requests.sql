WITH a AS (@answers)
SELECT request_id, recommendations, error FROM a
