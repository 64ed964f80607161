SELECT driver_id, round(sum(points_scored), 1) AS points FROM fct_race_results GROUP BY driver_id
