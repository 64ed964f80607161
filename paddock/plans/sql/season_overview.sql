SELECT season_year, count(DISTINCT race_id) AS races, count(*) AS entries,
       count(DISTINCT driver_id) FILTER (WHERE is_winner) AS distinct_winners,
       count(DISTINCT constructor_id) FILTER (WHERE is_winner) AS distinct_winning_teams,
       round(CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT race_id), 0), 2) AS avg_field
FROM fct_race_results WHERE season_year IS NOT NULL GROUP BY season_year
