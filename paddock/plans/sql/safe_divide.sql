SELECT driver_id, sum(points_scored) / nullif(count(DISTINCT race_id), 0) AS points_per_race
FROM fct_race_results GROUP BY driver_id
