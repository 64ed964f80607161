SELECT driver_id, round(avg(points_scored), 1) AS avg_1, round(avg(points_scored), 2) AS avg_2
FROM fct_race_results GROUP BY driver_id
