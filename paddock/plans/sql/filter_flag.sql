SELECT result_id, race_id, driver_id, season_year, circuit_id FROM fct_race_results WHERE is_winner
