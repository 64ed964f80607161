SELECT driver_id, count(*) AS classified_starts,
       round(avg(grid_position - finish_position), 2) AS avg_gain,
       max(grid_position - finish_position) AS best_gain,
       min(grid_position - finish_position) AS worst_gain
FROM fct_race_results
WHERE driver_id IS NOT NULL AND finish_position IS NOT NULL AND grid_position > 0
GROUP BY driver_id
