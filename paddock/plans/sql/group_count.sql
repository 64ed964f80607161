SELECT circuit_id, driver_name, count(*) AS wins FROM fct_race_results WHERE is_winner
GROUP BY circuit_id, driver_name
