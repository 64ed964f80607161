SELECT result_id, race_id, driver_id, finish_position, points_scored FROM fct_race_results
WHERE finish_position IS NOT NULL
