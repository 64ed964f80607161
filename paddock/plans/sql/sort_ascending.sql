SELECT season_year, race_round, finish_position, result_id, race_id, driver_id
FROM fct_race_results
