SELECT driver_id, round(avg(points_scored), 2) AS avg_points FROM fct_race_results
GROUP BY driver_id
