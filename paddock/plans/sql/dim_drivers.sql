SELECT driver_id, driver_name, driver_code, driver_nationality, date_of_birth,
       min(season_year) AS debut_year, max(season_year) AS last_year,
       count(DISTINCT season_year) AS active_seasons, count(DISTINCT race_id) AS total_races,
       count(*) FILTER (WHERE is_winner) AS total_wins,
       count(*) FILTER (WHERE is_podium) AS total_podiums,
       count(*) FILTER (WHERE is_pole_position) AS total_poles,
       count(*) FILTER (WHERE is_points_finish) AS total_points_finishes,
       count(*) FILTER (WHERE is_dnf) AS total_dnfs,
       round(sum(points_scored), 1) AS total_points,
       round(avg(points_scored), 2) AS avg_points_per_race,
       round(CAST(count(*) FILTER (WHERE is_winner) AS DOUBLE)
             / nullif(count(DISTINCT race_id), 0) * 100, 1) AS win_rate_pct,
       round(CAST(count(*) FILTER (WHERE is_podium) AS DOUBLE)
             / nullif(count(DISTINCT race_id), 0) * 100, 1) AS podium_rate_pct,
       min(finish_position) AS best_finish_position,
       count(DISTINCT constructor_id) AS num_constructors,
       CASE WHEN count(constructor_name) > 0 THEN array_to_string(
           list_slice(list_sort(list_distinct(list(constructor_name))), 1, 10), ', ')
       END AS constructors_driven_for
FROM fct_race_results
WHERE finish_position IS NOT NULL
GROUP BY driver_id, driver_name, driver_code, driver_nationality, date_of_birth
