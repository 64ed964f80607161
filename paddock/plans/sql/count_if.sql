SELECT driver_id, count(*) FILTER (WHERE is_winner) AS wins,
       count(*) FILTER (WHERE is_podium) AS podiums,
       count(*) FILTER (WHERE is_pole_position) AS poles
FROM fct_race_results GROUP BY driver_id
