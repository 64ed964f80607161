SELECT driver_id, min(season_year) AS first_season, max(season_year) AS last_season,
       min(finish_position) AS best_finish_position
FROM fct_race_results GROUP BY driver_id
