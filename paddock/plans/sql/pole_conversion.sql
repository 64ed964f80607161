SELECT driver_id, count(*) FILTER (WHERE is_pole_position) AS poles,
       count(*) FILTER (WHERE is_pole_position AND is_winner) AS pole_wins,
       round(CAST(count(*) FILTER (WHERE is_pole_position AND is_winner) AS DOUBLE)
             / count(*) FILTER (WHERE is_pole_position) * 100, 1) AS conversion_pct
FROM fct_race_results WHERE driver_id IS NOT NULL GROUP BY driver_id
HAVING count(*) FILTER (WHERE is_pole_position) > 0
