SELECT driver_id, count(DISTINCT season_year) AS seasons, count(DISTINCT race_id) AS races,
       count(DISTINCT constructor_id) AS teams
FROM fct_race_results GROUP BY driver_id
