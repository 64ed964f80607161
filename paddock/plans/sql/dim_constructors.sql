SELECT constructor_id, constructor_name, constructor_nationality,
       min(season_year) AS debut_year, max(season_year) AS last_year,
       count(DISTINCT season_year) AS active_seasons,
       count(DISTINCT race_id) AS total_race_entries,
       count(*) FILTER (WHERE is_winner) AS total_wins,
       count(*) FILTER (WHERE is_podium) AS total_podiums,
       count(*) FILTER (WHERE is_pole_position) AS total_poles,
       round(sum(points_scored), 1) AS total_points,
       round(CAST(count(*) FILTER (WHERE is_winner) AS DOUBLE)
             / nullif(count(DISTINCT race_id), 0) * 100, 1) AS win_rate_pct,
       count(DISTINCT driver_id) AS total_drivers,
       CASE WHEN count(driver_name) > 0 THEN array_to_string(
           list_slice(list_sort(list_distinct(list(driver_name))), 1, 15), ', ')
       END AS notable_drivers
FROM fct_race_results
GROUP BY constructor_id, constructor_name, constructor_nationality
